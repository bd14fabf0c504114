"""Approximate summaries with stated error bounds.

* ``sample_rate_for_itemsets`` / ``hash_sample``: keep a pseudo-random share
  of the transactions, chosen by a seeded hash of their id, large enough that
  every itemset's support is estimated within ``eps * N`` with probability
  ``1 - delta`` (Bernstein's inequality with a union bound over all sets of
  at most ``max_size`` items).  The filter runs at the scan, so everything
  after it handles only the sample.

* ``sketch_size``: the number of counters for Spark's built-in
  frequent-items sketch (``approx_top_k``, mergeable summaries in the sense
  of Agarwal et al., "Mergeable summaries", PODS 2012) so that count errors
  stay below a share ``eps`` of the summarised weight.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rate_for_itemsets(n: float, max_weight: float, n_items: int, max_size: int,
                             eps: float, delta: float) -> float:
    """Share of transactions to keep so that all estimated supports of sets
    of 1 to ``max_size`` of ``n_items`` items are within ``eps * n`` of the
    truth with probability at least ``1 - delta``.

    A transaction stands for up to ``max_weight`` rows.  For one set,
    Bernstein's inequality gives a failure probability of at most
    ``2 exp(-q eps^2 n / (2 w (1 + eps / 3)))``; the union over all
    ``sum_k C(n_items, k)`` sets fixes q.  Returns 1.0 when the bound asks
    for (nearly) everything.
    """
    if n <= 0:
        return 1.0
    sets = sum(math.comb(max(n_items, 1), k) for k in range(1, max_size + 1))
    log_term = math.log(2.0 * sets / delta)
    q = 2.0 * max_weight * (1.0 + eps / 3.0) * log_term / (eps * eps * n)
    return min(1.0, q)


#: Counters that a frequent-items sketch can have: the largest power of two below a million.
LARGEST_SKETCH = 1 << 19


def hash_sample(df: DataFrame, key: str, rate: float, seed: int = 17) -> DataFrame:
    """Rows whose ``key`` hashes below ``rate`` (all rows of a key together)."""
    unit = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 62)).cast("double") / F.lit(float(1 << 62)))
    return df.filter(unit < F.lit(float(rate)))


def sketch_size(eps: float) -> int:
    """Counters for a frequent-items sketch whose count error stays below
    ``eps`` of the stream's weight: the frequent-items sketch errs by at most
    about 3.5 / counters of it, so the next power of two above 3.5 / eps."""
    need = 3.5 / float(eps)
    size = 1
    while size < need:
        size *= 2
    if size > LARGEST_SKETCH:
        raise ValueError(f"eps must be at least {3.5 / LARGEST_SKETCH:.1e}: a sketch has at most {LARGEST_SKETCH} counters")
    return size
