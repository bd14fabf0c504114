"""Exact decimal rendering of floating-point values.

``CAST(x AS STRING)`` follows the JVM's ``toString``, which switches to
scientific notation outside [1e-3, 1e7) and on older JVMs may print one digit
more than needed.  Text outputs here want the shortest plain decimal that
reads back as the same value, with at least one digit after the point
(``3.5``, ``4.0``, ``0.6666667``).  The expression below tries 1, 2, ... places
and keeps the first rendering that round-trips; every step is a built-in
expression, so it is evaluated in the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal(c: Column | str, float32: bool = False, max_places: int = 20) -> Column:
    """Shortest fixed-point text of a double (or, with ``float32``, of the
    value rounded to a 32-bit float) that parses back to the same value.

    Null, NaN and infinities fall back to ``CAST(... AS STRING)``.
    """
    col = F.col(c) if isinstance(c, str) else c
    kind = "float" if float32 else "double"
    value = col.cast(kind)
    exact = value.cast("double")  # widening a float to double is exact
    branches = None
    for places in range(1, max_places + 1):
        text = F.format_string(f"%.{places}f", exact)
        hit = text.cast(kind) == value
        branches = F.when(hit, text) if branches is None else branches.when(hit, text)
    # smaller values: the digits of the scientific form behind as many zeros as its exponent says
    pattern = r"^(-?)(\d)\.(\d+)E-(\d+)$"
    sign, first, rest, exponent = (F.regexp_extract(value.cast("string"), pattern, i) for i in range(1, 5))
    digits = F.concat(first, F.regexp_replace(rest, "^0$", ""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), exponent.cast("int") - 1), digits)
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(exact) < F.lit(float("inf")))
    return F.when(finite, branches.otherwise(small)).otherwise(value.cast("string"))
