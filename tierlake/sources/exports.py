"""Inputs for the named queries: a folder of data lake exports, one `NAME.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.breweries import BREWERIES
from tierlake.sources.feeds import FeedLog

SCHEMAS = {
    # One row per feed ingestion attempt, with its metadata response.
    "feed_runs": """
        run_id long, feed_id long, run_date date, attempt int, started_at timestamp,
        http_status int, body string""",
    # The response for each page of a run.
    "feed_pages": """
        run_id long, page int, fetched_at timestamp, elapsed_ms int, http_status int,
        body string, error_text string""",
    # The raw folder, one row per file.
    "raw_files": "feed_id long, page int, modified_at timestamp, body string",
    # The archive of ingested records. Rows that share a record_id are exact duplicates.
    "raw_breweries": f"""
        record_id long, feed_id long, load_date date, page int, fetched_at timestamp,
        landed_at timestamp, {BREWERIES.text_schema}""",
    # The curated table.
    "stored_breweries": """
        id string, name string, brewery_type string, address string, city string, state string,
        postal_code string, country string, longitude double, latitude double, phone string,
        website_url string, updated_at timestamp""",
    # The summary table.
    "stored_counts": "brewery_type string, country string, brewery_count long",
    # Country reference data, with bounding boxes and postal code formats.
    "countries": """
        country string, area string, min_longitude double, max_longitude double,
        min_latitude double, max_latitude double, postal_shape string""",
    # Rule configuration for the data quality job.
    "quality_rules": """
        rule_name string, kind string, field_name string, test_name string, args array<string>,
        blocking boolean, max_failed_share double""",
    # Results of previous data quality runs.
    "quality_log": """
        feed_id long, run_at timestamp, kind string, rule_name string, checked long, failed long""",
    # Manual review decisions on candidate duplicate pairs.
    "pair_reviews": """
        review_id long, left_id string, right_id string, queued_at timestamp, same_place boolean""",
}


def export_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read_export(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one exported table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        export_path(folder, table_name)
    )


def read_feed_log(spark: SparkSession, folder: str) -> FeedLog:
    """Read the exported runs and page responses as a replayable feed source."""
    return FeedLog(
        *(read_export(spark, folder, name) for name in ("feed_runs", "feed_pages"))
    )
