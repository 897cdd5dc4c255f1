"""Named queries that run each operator of the daily job in isolation.

`sf_dir` is a directory of exports; see `tierlake.sources.exports`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from tierlake.breweries import ADDRESS_LINES, BREWERIES, RECORD_FIELDS, UNKNOWN
from tierlake.functions import text
from tierlake.operators import cleaning, counting, merge
from tierlake.plans.sandbox import CURATION_TIME
from tierlake.scratch import materialize
from tierlake.sources.archive import latest_records
from tierlake.sources.exports import read_export


def _read_raw_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_export(spark, sf_dir, "raw_breweries").select(
        "record_id", *RECORD_FIELDS
    )


def trim_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the string columns of the archived records."""
    string_columns = [
        name for name, data_type in RECORD_FIELDS.items() if data_type == "string"
    ]
    return cleaning.trim_strings(_read_raw_records(spark, sf_dir), string_columns)


def first_non_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coalesce each archived record's three address lines into a single address."""
    address = text.first_non_null(*(trim(line) for line in ADDRESS_LINES))
    return _read_raw_records(spark, sf_dir).select(
        "record_id", address.alias("address")
    )


def fill_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each archived record's country, filling missing values with a default."""
    country = text.fill_default(trim("country"), UNKNOWN)
    return _read_raw_records(spark, sf_dir).select(
        "record_id", country.alias("country")
    )


def coerce_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast each archived record's coordinates to doubles."""
    coordinate_columns = ["longitude", "latitude"]
    return cleaning.coerce_numeric(
        _read_raw_records(spark, sf_dir).select("record_id", *coordinate_columns),
        coordinate_columns,
    )


def stamp_run_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each archived record's id with the run timestamp."""
    ids_df = _read_raw_records(spark, sf_dir).select("record_id", "id")
    return cleaning.add_run_timestamp(ids_df, BREWERIES.stamp, CURATION_TIME)


def conform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the archived records to the curated table's schema."""
    return cleaning.clean(
        _read_raw_records(spark, sf_dir), BREWERIES, keep=["record_id"]
    )


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the archived records, ignoring `record_id`."""
    return cleaning.distinct_rows(_read_raw_records(spark, sf_dir).drop("record_id"))


def project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the curated columns needed for the summary."""
    curated_df = read_export(spark, sf_dir, "stored_breweries")
    return cleaning.project(curated_df, [*BREWERIES.group_by, BREWERIES.counted])


def count_by(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count curated ids by type and country."""
    df = project(spark, sf_dir)
    return counting.count_by(
        df, BREWERIES.group_by, BREWERIES.counted, BREWERIES.count_name
    )


def upsert_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest archived record for each id into the curated rows."""
    latest_df = latest_records(read_export(spark, sf_dir, "raw_breweries"))
    updates_df = latest_df.select(
        *BREWERIES.column_names, col("fetched_at").alias(BREWERIES.stamp)
    )
    target_df = read_export(spark, sf_dir, "stored_breweries")
    return merge.upsert_by_key(target_df, materialize(updates_df), "id")


def upsert_by_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert recomputed counts into the summary rows by type and country."""
    target_df = read_export(spark, sf_dir, "stored_counts")
    return merge.upsert_by_keys(target_df, count_by(spark, sf_dir), BREWERIES.group_by)
