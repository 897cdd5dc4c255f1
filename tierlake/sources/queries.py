"""Named queries for the sources and sinks. `sf_dir` is a folder of exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, octet_length

from tierlake.breweries import BREWERIES, DAILY_PAGE_SIZE
from tierlake.scratch import create_scratch_folder
from tierlake.sources import feeds, raw_folder, tables, upserts
from tierlake.sources.archive import latest_records
from tierlake.sources.exports import SCHEMAS, export_path, read_export, read_feed_log


def page_fetch_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each expected page of each run as ok, empty or failed, with the failure reason."""
    return feeds.classify_pages(read_feed_log(spark, sf_dir), DAILY_PAGE_SIZE).drop(
        "started_at"
    )


def page_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pages by status and reason. A run without a valid total counts as one failed page."""
    return feeds.triage_pages(
        feeds.classify_run_pages(read_feed_log(spark, sf_dir), DAILY_PAGE_SIZE)
    )[1]


def land_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the raw files, read them back and return the size and checksum of each."""
    folder = raw_folder.write_raw_pages(
        read_export(spark, sf_dir, "raw_files"), create_scratch_folder(spark)
    )
    byte_count = octet_length("body").cast("long").alias("byte_count")
    return folder.files().select(
        "feed_id", "page", byte_count, md5("body").alias("checksum")
    )


def json_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw folder's records without cleaning, with all fields as strings."""
    folder = raw_folder.write_raw_pages(
        read_export(spark, sf_dir, "raw_files"), create_scratch_folder(spark)
    )
    return raw_folder.read_json(spark, folder.path, BREWERIES.text_schema)


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the curated table from plain Parquet with its declared schema."""
    path = export_path(sf_dir, "stored_breweries")
    return tables.read_table(spark, path, SCHEMAS["stored_breweries"])


def write_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the curated table partitioned by country and read it back."""
    df = read_export(spark, sf_dir, "stored_breweries")
    return tables.write_partitioned(
        df, create_scratch_folder(spark), BREWERIES.partition_by
    ).read()


def write_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the quality log as an unpartitioned table and read it back."""
    df = read_export(spark, sf_dir, "quality_log")
    return tables.write_table(df, create_scratch_folder(spark)).read()


def create_or_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a table from the curated rows, upsert the latest raw records and read it back."""
    path = create_scratch_folder(spark)
    keys = BREWERIES.keys
    upserts.create_or_upsert(read_export(spark, sf_dir, "stored_breweries"), path, keys)
    latest_df = latest_records(read_export(spark, sf_dir, "raw_breweries"))
    updates_df = latest_df.select(
        *BREWERIES.column_names, col("fetched_at").alias(BREWERIES.stamp)
    )
    return upserts.create_or_upsert(updates_df, path, keys).read()
