"""Column expressions for splitting text into lines, words and tokens."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_divide,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression at every reference, and for every element inside a higher-order
    function. A named column does not reliably prevent this, since the optimizer may inline it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def split_into_lines(text: Column) -> Column:
    return split(text, "\n")


def split_into_words(text: Column) -> Column:
    """Split the text on ASCII whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def tokens_of(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, ignoring whitespace and punctuation."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the characters that match a regex character class, given without its brackets."""
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
