"""Column expressions shared by the operators."""

from itemsight.functions.text import (
    JAVA_WHITESPACE,
    is_decimal_digits,
    pipe_tokens,
    split_dropping_trailing,
    trim_control,
    whitespace_tokens,
)
from itemsight.functions.itemsets import (
    canonical,
    contains_all,
    itemset_difference,
    itemset_union,
    subsets_between,
)
from itemsight.functions.numbers import shortest_decimal

__all__ = [
    "JAVA_WHITESPACE",
    "canonical",
    "contains_all",
    "is_decimal_digits",
    "itemset_difference",
    "itemset_union",
    "pipe_tokens",
    "shortest_decimal",
    "split_dropping_trailing",
    "subsets_between",
    "trim_control",
    "whitespace_tokens",
]
