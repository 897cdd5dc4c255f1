"""Strict parsing of JSON documents stored in string columns.

Feeds can return truncated bodies, HTML and error objects with HTTP status 200. The parsers here
return null for a malformed document, never a partial result.
"""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StringType, StructType

from tierlake.functions.text import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the contents of a valid JSON string, excluding the enclosing quotes.
_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'

# Matches JSON numbers that a parser may reformat: everything except plain integers.
_NON_CANONICAL_NUMBER = (
    r"(?=-0|-?[0-9]++[.eE])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def parse_document(text: ColumnOrName, data_type: str) -> Column:
    """Parse a JSON document as `data_type`, returning null if it is malformed or of another type."""
    # from_json stops after the first value, so wrap the document in a map between two sentinel keys.
    # The map has exactly those keys only if there is no trailing content or unbalanced closing
    # bracket. The keys are derived from the document's hash so that its content cannot spoof them.
    sentinel_key = xxhash64(text).cast("string")
    prefix = concat(lit('{"around":{"'), sentinel_key, lit('":['))
    suffix = concat(lit('],"'), sentinel_key, lit('.":[]}}'))
    wrapped = from_json(
        concat(prefix, text, suffix),
        f"around map<string, array<{data_type}>>, fault string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )

    def unwrap(result: Column) -> Column:
        envelope = result.parsed.around
        expected_keys = array(result.key, concat(result.key, lit(".")))
        values = get(map_values(envelope), 0)
        is_valid = result.parsed.fault.isNull() & (map_keys(envelope) == expected_keys)
        return when(is_valid & (size(values) == 1), get(values, 0))

    return _evaluate_once(
        struct(wrapped.alias("parsed"), sentinel_key.alias("key")), unwrap
    )


def quote_numbers(text: ColumnOrName, fields: Iterable[str]) -> Column:
    """Quote numeric values of the given fields to preserve their formatting, e.g. `12.50`.

    Quotes inside JSON strings are escaped, so only real keys match and validity is unaffected.
    """
    field_pattern = "|".join(map(re.escape, fields))
    # Most values are strings, so look ahead for a digit before checking the field name.
    key_suffix = rf'"(?=\s*+:\s*+-?[0-9])(?<="(?:{field_pattern})")\s*+:\s*+'
    return regexp_replace(text, f"({key_suffix})({_NON_CANONICAL_NUMBER})", '$1"$2"')


def parse_object_array(text: ColumnOrName, object_type: str) -> Column:
    """Parse an array of objects, or a single object as a one-element array; otherwise return null."""

    def parse_objects(document: Column) -> Column:
        as_array = parse_document(document, f"array<{object_type}>")
        as_object = parse_document(document, object_type)
        return coalesce(
            _evaluate_once(
                as_array, lambda objects: when(forall(objects, isnotnull), objects)
            ),
            _evaluate_once(as_object, lambda obj: when(obj.isNotNull(), array(obj))),
        )

    string_fields = [
        f.name for f in StructType.fromDDL(object_type) if f.dataType == StringType()
    ]
    return _evaluate_once(quote_numbers(text, string_fields), parse_objects)


def parse_array_elements(text: ColumnOrName) -> Column:
    """Parse a JSON array, returning each element as a string."""
    return parse_document(text, "array<string>")


def array_length(text: ColumnOrName) -> Column:
    """Return the number of elements in a JSON array."""
    # Skipping object contents is faster than converting them to strings, which only mixed arrays need.
    stub_structs = parse_document(text, "array<struct<unused: string>>")
    return coalesce(
        array_size(stub_structs), array_size(parse_array_elements(text))
    ).cast("long")


def outline(text: ColumnOrName) -> Column:
    """Reduce a document to its structure by emptying string values and truncating numbers.

    Keys, types and validity are preserved, so records with the same schema yield matching text.
    """
    key_pattern = rf'("{_STRING_CONTENT}"\s*+:)'
    value_pattern = f'("){_STRING_CONTENT}(")'
    number_pattern = r"(?<![0-9])(?:([1-9])[0-9]++)"
    # Keep everything from the start of an invalid string onward, so malformed input stays malformed.
    return regexp_replace(
        text,
        rf'(?s){key_pattern}|{value_pattern}|{number_pattern}|(".*+)',
        "$1$2$3$4$5",
    )


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value extracted as a string from the output of `outline`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_elements_as_objects(text: ColumnOrName, object_type: str) -> Column:
    """Parse the elements of a JSON array as `object_type`, mapping non-objects to null."""
    # An array of objects parses in one pass. Only mixed arrays fall back to per-element parsing.
    per_element = zip_with(
        parse_array_elements(text),
        parse_array_elements(outline(text)),
        lambda element, element_outline: when(
            element_outline.startswith("{"),
            from_json(element, object_type, _STRICT_JSON_OPTIONS),
        ),
    )
    return coalesce(parse_document(text, f"array<{object_type}>"), per_element)


def parse_array_records(
    text: ColumnOrName,
    fields: Iterable[str],
    type_overrides: Mapping[str, str] | None = None,
) -> Column:
    """Parse a JSON array into structs with the given fields, mapping non-objects to null.

    Unknown fields are ignored and missing fields are null. Values are read as strings, except for
    fields in `type_overrides`, which are read as the given type and are null on a type mismatch.
    """
    field_types = {**dict.fromkeys(fields, "string"), **(type_overrides or {})}
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in field_types.items()
    )
    quoted = quote_numbers(
        text, [name for name in field_types if name not in (type_overrides or {})]
    )
    return _evaluate_once(
        quoted,
        lambda document: _parse_elements_as_objects(document, f"struct<{fields_ddl}>"),
    )
