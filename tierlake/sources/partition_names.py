"""Encoding and decoding of string partition values as folder names.

A value that is unsafe as a folder name is replaced by its SHA-256 hash, and the original value is
stored in a separate column.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tierlake.functions.conditions import any_of
from tierlake.functions.text import empty_as_null

Partition = tuple[str | None, ...]

HASH_PREFIX = "sha256-"

# Escaping can triple a value's length, and `column=value` must fit in 255 bytes.
_MAX_PARTITION_VALUE_BYTES = 64

# The folder name under which Spark stores a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_string_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> list[str]:
    return [name for name in partition_by if schema[name].dataType == StringType()]


def _needs_hashing(column_name: str) -> Column:
    value = col(column_name)
    return (
        (octet_length(value) > _MAX_PARTITION_VALUE_BYTES)
        | value.contains("\0")
        | value.startswith(HASH_PREFIX)
    )


def encode_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Hash unsafe partition values, preserving the originals in `_exact_<name>` columns."""
    encoded_columns = {}
    for name in get_string_partition_columns(df.schema, partition_by):
        needs_hash = _needs_hashing(name)
        hashed = concat(lit(HASH_PREFIX), sha2(name, 256))
        encoded_columns[name] = when(needs_hash, hashed).otherwise(empty_as_null(name))
        encoded_columns[f"_exact_{name}"] = when(needs_hash, col(name))
    return df.withColumns(encoded_columns)


def get_encoded_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    names = get_string_partition_columns(schema, partition_by)
    return StructType(
        [*schema, *(StructField(f"_exact_{name}", StringType()) for name in names)]
    )


def decode_partition_values(
    encoded_df: DataFrame, partition_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Reverse `encode_partition_values`.

    Unhashed partitions are scanned separately so that partition pruning still applies to them.
    """
    names = get_string_partition_columns(encoded_df.schema, partition_by)
    is_hashed = any_of(
        isnotnull(name) & col(name).startswith(HASH_PREFIX) for name in names
    )
    decoded_columns = {name: coalesce(f"_exact_{name}", name) for name in names}
    unhashed_df = encoded_df.filter(~is_hashed).select(*columns)
    return unhashed_df.union(
        encoded_df.filter(is_hashed).withColumns(decoded_columns).select(*columns)
    )


def parse_partition_path(path: str) -> Partition:
    """Parse the stored partition values from a path such as `_write=v1-3f2a/country=Norland`."""
    values = [unquote(segment.split("=", 1)[1]) for segment in path.split("/")[1:]]
    return tuple(None if value == _NULL_PARTITION else value for value in values)
