"""Views over the archive, which stores raw records from daily loads with ingestion metadata.

In addition to its data fields, each record has a `record_id` (shared by exact duplicates), a
`feed_id`, a `load_date`, and `fetched_at` and `landed_at` timestamps.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from tierlake.breweries import BREWERIES
from tierlake.functions.conditions import all_of
from tierlake.functions.text import ColumnOrName, has_text
from tierlake.operators.cleaning import curated_column_exprs
from tierlake.operators.ranking import deduplicate_by_key, latest_by_key
from tierlake.operators.sieve import split_possible_duplicates, sparse_lookup_join
from tierlake.scratch import materialize
from tierlake.sources.tables import Table
from tierlake.spec import DatasetSpec

# Sort columns that order records from oldest to newest.
RECENCY_COLUMNS = ("fetched_at", "record_id")

# The UTC hour at which each daily load is curated.
CURATION_HOUR = 21

# Commit metadata key that lists the load dates already applied to a table.
APPLIED_LOADS_KEY = "applied_loads"


def get_applied_loads(table: Table) -> set[date]:
    return {date.fromisoformat(day) for day in table.marks.get(APPLIED_LOADS_KEY, [])}


def deduplicate_records(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns` and deduplicate on `record_id`, projecting first to minimize the shuffle."""
    return deduplicate_by_key(
        records.select("record_id", *columns), ["record_id"]
    ).drop("record_id")


def filter_duplicate_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows, including exact duplicates, whose key has multiple distinct `record_id`s.

    For most rows, only a hash of the key is shuffled. The actual keys are compared where a hash
    repeats, and full rows are rarely shuffled unless their key is duplicated.
    """
    has_multiple_ids = (F.min("record_id") < F.max("record_id")).alias("_several")
    candidates, _ = split_possible_duplicates(records.select("record_id", *keys), keys)
    duplicate_keys = materialize(
        candidates.groupBy(*keys).agg(has_multiple_ids).filter("_several").select(*keys)
    )
    return sparse_lookup_join(records, duplicate_keys, keys, "left_semi")


def distinct_dates(df: DataFrame, column: str = "load_date") -> list[date]:
    """Return a column's distinct dates, sorted. Dates are few enough to collect safely."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def date_array(dates: Sequence[date]) -> Column:
    quoted_dates = ", ".join(f'"{day}"' for day in dates)
    return from_json(lit(f"[{quoted_dates}]"), "array<date>")


def has_key(spec: DatasetSpec = BREWERIES) -> Column:
    """Return a predicate that all key columns of a cleaned row are non-null and non-empty."""
    return all_of(has_text(col(key).cast("string")) for key in spec.keys)


def latest_records(
    records: DataFrame,
    spec: DatasetSpec = BREWERIES,
    values: Sequence[str] | None = None,
    per: Sequence[str] = (),
    order: Sequence[str] = RECENCY_COLUMNS,
    few_repeats: bool = False,
) -> DataFrame:
    """Return the latest cleaned record for each key, optionally within each `per` group.

    Records without a key are dropped. The result contains `per`, the key, `values` (by default all
    other curated columns) and `order`. Only the key is cleaned before deduplication.
    Set `few_repeats` for materialized input with mostly unique keys, such as a single load, so
    that only possible duplicates are shuffled.
    """
    values = spec.value_names if values is None else values
    curated_exprs = curated_column_exprs(records, spec)
    key_exprs = {f"_key_{name}": curated_exprs[name] for name in spec.keys}
    keyed_df = records.withColumns(key_exprs).filter(
        all_of(col(key).cast("string") != "" for key in key_exprs)
    )
    group_keys = [*per, *key_exprs]
    if few_repeats:
        candidates_df, unique_df = split_possible_duplicates(keyed_df, group_keys)
        latest_df = latest_by_key(candidates_df, group_keys, order).unionByName(
            unique_df
        )
    else:
        latest_df = latest_by_key(keyed_df, group_keys, order)
    # Reuse the shuffle key columns as the output key, so joins on it need no extra shuffle.
    curated_exprs |= {name: col(key) for name, key in zip(spec.keys, key_exprs)}
    output_columns = [
        expr.alias(name)
        for name, expr in curated_exprs.items()
        if name in {*spec.keys, *values}
    ]
    return latest_df.select(*per, *output_columns, *order)


def load_snapshots(
    records: DataFrame,
    spec: DatasetSpec = BREWERIES,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Return a snapshot of each load: the latest cleaned record per `load_date` and key."""
    return latest_records(records, spec, values, per=["load_date"]).drop(
        *RECENCY_COLUMNS
    )
