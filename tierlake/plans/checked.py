"""Daily jobs with a data quality step: post-refresh checks or a quality gate before curation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierlake.breweries import BREWERIES
from tierlake.functions.utc import run_time_on
from tierlake.plans.archiving import archive_files
from tierlake.plans.loads import replay_loads
from tierlake.plans.refresh import Lake, RefreshResult, refresh_lake
from tierlake.plans.summarize import curated_to_summary
from tierlake.quality.directory_checks import run_all_checks
from tierlake.quality.jobs import CHECK_HOUR, gate_loads, log_quality
from tierlake.sources.feeds import FeedSource
from tierlake.sources.raw_folder import RawFolder, get_latest_journal_entries
from tierlake.sources.tables import Table, read_table
from tierlake.spec import DatasetSpec


def run_daily_checks(
    spark: SparkSession,
    lake: Lake,
    archive_path: str,
    log_path: str,
    countries: DataFrame,
    load_date: date,
) -> Table:
    """Run and log all four check types for a day's load and the lake layers. Idempotent on retry."""
    paths = (archive_path, lake.curated, lake.summary)
    archive_df, curated_df, summary_df = (read_table(spark, path) for path in paths)
    load_df = archive_df.filter(col("load_date") == load_date)
    check_time = run_time_on(load_date, CHECK_HOUR)
    return log_quality(
        run_all_checks(
            load_df, archive_df, curated_df, summary_df, countries, check_time
        ),
        log_path,
    )


def refresh_then_check(
    spark: SparkSession,
    source: FeedSource,
    lake: Lake,
    archive_path: str,
    log_path: str,
    countries: DataFrame,
    run_time: datetime | None = None,
    **options,
) -> RefreshResult:
    """Refresh the lake, archive the landed pages as the day's load, and call `run_daily_checks`.

    `options` are passed to `refresh_lake`. Rule failures are only logged. Rerunning with the same
    `run_time` resumes a failed run without archiving or logging anything twice.
    """
    result = refresh_lake(spark, source, lake, run_time, **options)
    landed_pages = get_latest_journal_entries(result.journal).filter("landed")
    files = RawFolder(spark, lake.raw).files(among=landed_pages)
    archive_files(
        files,
        archive_path,
        result.at,
        result.spec,
        {"refreshed_at": result.at.isoformat()},
    )
    run_daily_checks(spark, lake, archive_path, log_path, countries, result.at.date())
    return result


def curate_with_quality_gate(
    records: DataFrame,
    rules: DataFrame,
    load_date: date,
    gate_path: str,
    log_path: str,
    curated_path: str,
    summary_path: str,
    spec: DatasetSpec = BREWERIES,
) -> Table:
    """Run the quality gate on a day's load, curate the published records, and update the summary.

    A listing whose records are quarantined or held keeps its previous values. Rerunning for the
    same date resumes a failed run and otherwise changes no rows.
    """
    load_df = records.filter(col("load_date") == load_date)
    gated_df = gate_loads(load_df, rules, gate_path, spec, log_path).read()
    curated_table = replay_loads(
        gated_df.filter("outcome = 'published'"),
        curated_path,
        load_date,
        load_date,
        spec,
    )
    if curated_table.exists:
        commit_metadata = {"gated_load": str(load_date)}
        curated_to_summary(
            records.sparkSession,
            curated_path,
            summary_path,
            spec,
            marks=commit_metadata,
        )
    return curated_table
