"""The streaming jobs exposed as named queries. `sf_dir` is a directory of exported tables.

Each query replays its input tables in arrival order, restarting the job from its checkpoint
between batches, and returns the job's output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tierlake.breweries import BREWERIES
from tierlake.scratch import create_scratch_folder
from tierlake.sources.archive import RECENCY_COLUMNS
from tierlake.sources.exports import read_export, read_feed_log
from tierlake.sources.tables import read_table
from tierlake.streaming import ingest, monitors
from tierlake.streaming.replay import replay


def _replay_stream(
    job: Callable[..., DataStreamWriter], *sources: tuple[DataFrame, str]
) -> DataFrame:
    spark = sources[0][0].sparkSession
    path = create_scratch_folder(spark)
    replay(partial(job, path=path), *sources)
    return read_table(spark, path)


def stream_pages_to_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records parsed from a stream of page responses, processing each page exactly once."""
    pages_df = read_export(spark, sf_dir, "feed_pages")
    records_df = _replay_stream(ingest.unpack_pages, (pages_df, "fetched_at"))
    lineage_columns = ["run_id", "page", "element_no", "fetched_at"]
    return records_df.select(
        *lineage_columns, "id", "brewery_type", "country", "longitude", "latitude"
    )


def stream_distinct_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated records from a stream of daily full loads."""
    records_df = read_export(spark, sf_dir, "raw_breweries")
    return _replay_stream(ingest.append_distinct_records, (records_df, "landed_at"))


def stream_curated_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the curated table built from a stream of raw records, handling late arrivals."""
    records_df = read_export(spark, sf_dir, "raw_breweries")
    return _replay_stream(ingest.upsert_curated, (records_df, "landed_at"))


def stream_summary_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current counts per type and country from a stream of raw records."""
    required_columns = [
        *BREWERIES.keys,
        *BREWERIES.group_by,
        *RECENCY_COLUMNS,
        "landed_at",
    ]
    records_df = read_export(spark, sf_dir, "raw_breweries").select(*required_columns)
    return _replay_stream(ingest.maintain_summary, (records_df, "landed_at"))


def stream_quality_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incrementally computed counts of incomplete and late records per fetch hour."""
    records_df = read_export(spark, sf_dir, "raw_breweries")
    return _replay_stream(monitors.watch_quality, (records_df, "landed_at"))


def stream_run_completion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each run delivered every page on time, from the run and page streams."""
    feed_log = read_feed_log(spark, sf_dir)
    status_df = _replay_stream(
        monitors.track_runs,
        (feed_log.runs, "started_at"),
        (feed_log.pages, "fetched_at"),
    )
    return status_df.drop("run_date")
