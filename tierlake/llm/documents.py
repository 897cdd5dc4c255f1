"""Helpers for the input shared by all operators: document rows with a `doc_id` and a `text`.

Both columns are nullable, rows may be duplicated, and other columns may have any name. Each
operator works on its own projection and joins its results back on `VERSION_KEYS`, so input columns
never collide with intermediate ones. An output column replaces any input column of the same name.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tierlake.functions.conditions import all_of
from tierlake.operators.joins import broadcast_if_small, lookup_join
from tierlake.scratch import materialize

# The text hash distinguishes rows with duplicate or null ids.
VERSION_KEYS = ["doc_id", "text_hash"]


def sanitized_text() -> Column:
    """Return `text` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def _version_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def select_with_version(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select each document's `VERSION_KEYS`, followed by the given expressions."""
    return docs.select(
        *(column.alias(name) for name, column in _version_columns().items()), *columns
    )


def join_findings(docs: DataFrame, findings: DataFrame, *columns: Column) -> DataFrame:
    """Join `findings`, which has one row per version, onto the `select_with_version` projection."""
    return lookup_join(
        select_with_version(docs, *columns), findings, VERSION_KEYS, null_safe=True
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents with `rejected`, which is keyed by `doc_id` or by `VERSION_KEYS`."""
    rejected_keys = broadcast_if_small(materialize(rejected))
    doc_keys = [
        _version_columns()[name].alias(f"own_{name}") for name in rejected.columns
    ]
    keys_match = all_of(
        col(f"own_{name}").eqNullSafe(col(name)) for name in rejected.columns
    )
    return (
        docs.select(struct("*").alias("doc"), *doc_keys)
        .join(rejected_keys, keys_match, "anti")
        .select("doc.*")
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from a few config rows without starting a Python worker on an executor."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample close to, and at most, `max_rows` rows by hashing `key`, or return all rows if they fit.

    The key must be unique. The sample is deterministic regardless of partitioning.
    """
    sample_hash = pmod(xxhash64(key, lit("sample")), lit(1 << 52))
    sampled = df.filter(
        sample_hash < min(1.0, max_rows / max(df.count(), 1)) * (1 << 52)
    )
    return materialize(sampled.orderBy(sample_hash, key).limit(max_rows))
