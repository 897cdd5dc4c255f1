"""Column expressions for cleaning and comparing strings.

Trimming only removes leading and trailing U+0020 spaces. Tabs and non-breaking spaces are preserved.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    like,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)

ColumnOrName = Column | str

# Digits with an optional sign, decimal point, exponent and surrounding spaces.
DECIMAL_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def has_text(text: ColumnOrName) -> Column:
    """Check that the value is neither null nor empty."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def empty_as_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def trimmed_or_null(text: ColumnOrName) -> Column:
    """Trim the value, returning null if the result is empty."""
    return empty_as_null(trim(text))


def first_non_null(*values: ColumnOrName) -> Column:
    """Return the first non-null value. Empty strings count as non-null."""
    return coalesce(*values)


def fill_default(value: ColumnOrName, default) -> Column:
    """Replace nulls with `default`."""
    return coalesce(value, lit(default))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check that the regular expression matches the entire value."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, returning null for any other input.

    A plain cast would also accept `NaN`, `Infinity`, `1.5d` and hexadecimal floats.
    """
    return when(
        is_full_match(text, DECIMAL_PATTERN), as_column(text).try_cast("double")
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def to_format_mask(text: ColumnOrName) -> Column:
    """Replace each digit with `9` and each uppercase letter with `A`, e.g. `A9A 9A9`."""
    return translate(text, string.digits + string.ascii_uppercase, "9" * 10 + "A" * 26)


def matches_format_mask(text: ColumnOrName, mask: ColumnOrName) -> Column:
    """Check text against a mask where `9` is a digit, `A` an uppercase letter and the rest literal."""
    # A non-constant LIKE pattern is recompiled for every row, so it is only evaluated for the
    # rare masks that contain a literal digit or uppercase letter.
    escaped_mask = regexp_replace(mask, r"([%_\\])", r"\\$1")
    literals_match = like(as_column(text), translate(escaped_mask, "9A", "__"))
    actual_mask = to_format_mask(text)
    return (actual_mask == as_column(mask)) | (
        (actual_mask == to_format_mask(mask)) & literals_match
    )


def phone_key(phone: ColumnOrName) -> Column:
    """Return a phone number's digits, or null if there are fewer than 7 or all are zero."""
    digits = extract_digits(phone)
    return when((length(digits) >= 7) & digits.rlike("[1-9]"), digits)


def site_key(url: ColumnOrName) -> Column:
    """Return a URL's lowercase host without `www.`, or null if the host contains no dot."""
    host = regexp_extract(ascii_lower(url), r"\A(?:https?://)?(?:www\.)?([^/?#]*)", 1)
    return when(host.contains("."), host)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or null if there are none."""
    names = [when(conditions[name], name) for name in sorted(conditions)]
    return empty_as_null(concat_ws(",", *names))
