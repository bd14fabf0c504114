"""String expressions: id trimming, token splitting and field validation.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as matched by the regex class \s in Java: space, tab, line feed,
# vertical tab, form feed and carriage return.
JAVA_WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped from both ends of identifiers: U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def trim_control(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (tabs and control
    characters included), the way identifiers are compared across tables.

    Spark's one-argument ``trim`` removes spaces only, so a tab-padded id
    would not match; the two-argument form with an explicit character set
    does it without a regular expression.
    """
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def whitespace_tokens(c: Column | str) -> Column:
    """Split on runs of white space, dropping empty tokens; null stays null."""
    return _non_empty(F.split(_col(c), JAVA_WHITESPACE + "+"))


def pipe_tokens(c: Column | str) -> Column:
    """Split a ``|``-separated list, keeping tokens exactly (case and inner
    spaces kept) and dropping empty ones."""
    return _non_empty(F.split(_col(c), r"\|"))


def split_dropping_trailing(c: Column | str, delimiter_regex: str) -> Column:
    """Split like ``String.split`` in Java: trailing empty fields are removed.

    Spark's ``split`` keeps them, so trailing delimiters are stripped first.
    A line made only of delimiters gives one empty field.
    """
    stripped = F.regexp_replace(_col(c), f"(?:{delimiter_regex})+$", "")
    return F.split(stripped, delimiter_regex)


def is_decimal_digits(c: Column | str) -> Column:
    """True for a non-empty run of ASCII digits (a non-negative integer)."""
    return _col(c).rlike(r"^[0-9]+$")
