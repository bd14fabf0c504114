"""Set algebra on array columns.

Itemsets are ``ARRAY<INT>`` (or ``ARRAY<BIGINT>``) columns.  The canonical form
is sorted and duplicate-free, so two sets are equal exactly when their arrays
are equal, which lets Spark group and join on them directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical(c: Column | str) -> Column:
    """Sorted, duplicate-free form of an item list."""
    return F.array_sort(F.array_distinct(_col(c)))


def contains_all(superset: Column | str, subset: Column | str) -> Column:
    """True when every item of ``subset`` is in ``superset`` (empty subset: true)."""
    sup = _col(superset)
    return F.forall(_col(subset), lambda x: F.array_contains(sup, x))


def itemset_union(a: Column | str, b: Column | str) -> Column:
    """Canonical union of two sets."""
    return F.array_sort(F.array_union(_col(a), _col(b)))


def itemset_difference(a: Column | str, b: Column | str) -> Column:
    """Items of ``a`` not in ``b``, in ``a``'s order and without repeats."""
    return F.array_except(_col(a), _col(b))


def subsets_between(c: Column | str, min_size: int, max_size: int, element_type: str = "int") -> Column:
    """All subsets of a canonical set with ``min_size <= size <= max_size``.

    Built with ``aggregate``: each item extends only the partial subsets that
    are still below ``max_size``, so the work is bounded by the output.  The
    empty subset is part of the result when ``min_size`` is 0.
    """
    if max_size is None:
        raise ValueError("max_size is required")
    if min_size < 0 or min_size > max_size:
        raise ValueError("need 0 <= min_size <= max_size")
    arr_t = f"array<{element_type}>"
    empty = F.array().cast(arr_t)
    start = F.array(empty).cast(f"array<{arr_t}>")
    grown = F.aggregate(
        _col(c),
        start,
        lambda acc, x: F.concat(
            acc,
            F.transform(
                F.filter(acc, lambda s: F.size(s) < F.lit(max_size)),
                lambda s: F.concat(s, F.array(x)),
            ),
        ),
    )
    return F.filter(grown, lambda s: F.size(s) >= F.lit(min_size))
