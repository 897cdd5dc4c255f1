"""Named queries that each run one of the lake's jobs in a sandbox and return its output.

`sf_dir` is a directory of exported datasets; see `tierlake.sources.exports`.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierlake.breweries import BREWERIES, DAILY_PAGE_SIZE
from tierlake.functions.utc import run_time_on, utc_date
from tierlake.operators.layout import ClusteredLayout, ZOrderLayout
from tierlake.operators.merge import diff_rows
from tierlake.plans import (
    archiving,
    curate,
    extract,
    file_reports,
    loads,
    maintenance,
    summarize,
)
from tierlake.plans.checked import (
    run_daily_checks,
    curate_with_quality_gate,
    refresh_then_check,
)
from tierlake.plans.consolidate import consolidate_listings
from tierlake.plans.refresh import refresh_lake
from tierlake.plans.sandbox import CURATION_TIME, REFRESH_TIME, create_sandbox_lake
from tierlake.scratch import create_scratch_folder
from tierlake.sources.archive import distinct_dates
from tierlake.sources.exports import export_path, read_export, read_feed_log
from tierlake.sources.raw_folder import RawFolder
from tierlake.sources.tables import Table, write_table

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 10_000
ZORDER_FILES = 16


def extract_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract all recorded runs, overwriting pages by file name, and list the raw files."""
    lake = create_sandbox_lake(spark, sf_dir, raw=True)
    extract.extract_to_raw(read_feed_log(spark, sf_dir), lake.raw, DAILY_PAGE_SIZE)
    return RawFolder(spark, lake.raw).inventory()


def extract_all_or_nothing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each feed with its latest complete run and list the raw files."""
    lake = create_sandbox_lake(spark, sf_dir, raw=True)
    extract.extract_complete_runs(
        read_feed_log(spark, sf_dir), lake.raw, DAILY_PAGE_SIZE
    )
    return RawFolder(spark, lake.raw).inventory()


def archive_raw_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the raw files and return the archived records without `record_id`."""
    files = read_export(spark, sf_dir, "raw_files")
    archive = archiving.archive_new_files(
        files, create_scratch_folder(spark), CURATION_TIME
    )
    return archive.read().drop("record_id")


def raw_to_curated_first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the curated table after its initial load from the raw folder."""
    lake = create_sandbox_lake(spark, sf_dir, raw=True)
    return curate.raw_to_curated(spark, lake.raw, lake.curated, CURATION_TIME).read()


def raw_to_curated_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the existing curated table after upserting the raw records into it."""
    lake = create_sandbox_lake(spark, sf_dir, raw=True, curated=True)
    return curate.raw_to_curated(spark, lake.raw, lake.curated, CURATION_TIME).read()


def curated_version_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the curated table before and after merging the raw records, ignoring timestamps."""
    lake = create_sandbox_lake(spark, sf_dir, raw=True, curated=True)
    before = Table.open(spark, lake.curated)
    after = curate.raw_to_curated(spark, lake.raw, lake.curated, CURATION_TIME)
    return diff_rows(
        before.read().drop(BREWERIES.stamp), after.read().drop(BREWERIES.stamp)
    )


def raw_scan_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every array element in the raw files with its quarantine reason, if any."""
    lake = create_sandbox_lake(spark, sf_dir, raw=True)
    validated_df = curate.quarantine_bad_records(
        spark, lake.raw, create_scratch_folder(spark)
    ).read()
    lineage_cols = ["feed_id", "page", "element_no"]
    return validated_df.select(
        *lineage_cols, "reason", "id", "postal_code", "longitude", "latitude"
    )


def curate_changed_files_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the curated table after merging only raw files newer than its latest timestamp."""
    lake = create_sandbox_lake(spark, sf_dir, curated=True)
    return curate.curate_changed_files(
        read_export(spark, sf_dir, "raw_files"), lake.curated
    ).read()


def curated_merge_new_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the curated table after a merge that adds `tap_count` through schema evolution."""
    lake = create_sandbox_lake(spark, sf_dir, curated=True)
    files = read_export(spark, sf_dir, "raw_files")
    table = curate.curate_with_new_fields(
        files, lake.curated, {"tap_count": "bigint"}, CURATION_TIME, allow_widening=True
    )
    return table.read().select("id", "name", "country", "tap_count", "updated_at")


def curated_merge_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the conflicting IDs of each archived load rejected by a strict merge."""
    lake = create_sandbox_lake(spark, sf_dir, curated=True)
    records = read_export(spark, sf_dir, "raw_breweries")
    statuses, conflicts_df = loads.merge_loads_strictly(records, lake.curated)
    for load_date, status in statuses.items():
        logger.info("The load of %s %s", load_date, status)
    return conflicts_df


def curated_merge_repaired(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the curated table after a merge that deduplicates it to one row per ID."""
    table = write_table(
        read_export(spark, sf_dir, "stored_breweries"), create_scratch_folder(spark)
    )
    records = read_export(spark, sf_dir, "raw_breweries")
    return loads.merge_with_repairs(records, table.path, CURATION_TIME).read()


def curated_replay_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the curated table after replaying the first archived load, then the remaining ones."""
    lake = create_sandbox_lake(spark, sf_dir, curated=True)
    records = read_export(spark, sf_dir, "raw_breweries")
    if load_dates := distinct_dates(records):
        loads.replay_loads(records, lake.curated, last=load_dates[0])
    return loads.replay_loads(records, lake.curated).read()


def curated_merge_changed_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the curated table after a merge that updates timestamps only on changed rows."""
    lake = create_sandbox_lake(spark, sf_dir, curated=True)
    records = read_export(spark, sf_dir, "raw_breweries")
    return loads.merge_changes_only(records, lake.curated, CURATION_TIME).read()


def curated_sync_with_deletes(
    spark: SparkSession, sf_dir: str, grace_loads: int = 3
) -> DataFrame:
    """Return the curated table after merging the latest load and deleting stale listings."""
    lake = create_sandbox_lake(spark, sf_dir, curated=True)
    records = read_export(spark, sf_dir, "raw_breweries")
    return loads.sync_with_deletes(records, lake.curated, grace_loads).read()


def merge_impact_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows per country that merging the archive would keep, update, insert or move."""
    return loads.preview_merge(
        read_export(spark, sf_dir, "raw_breweries"),
        read_export(spark, sf_dir, "stored_breweries"),
    )


def curated_read_by_area(
    spark: SparkSession, sf_dir: str, area: str = "Midmere"
) -> DataFrame:
    """Read the curated rows for one geographic area, using partition pruning on country."""
    table = Table.open(spark, create_sandbox_lake(spark, sf_dir, curated=True).curated)
    countries = read_export(spark, sf_dir, "countries")
    area_countries = countries.filter((col("area") == area) & (col("country") != ""))
    return table.read_partitions(table.partitions_of(area_countries))


def curated_to_summary_first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the brewery counts per type and country after the summary table's initial load."""
    curated_path = export_path(sf_dir, "stored_breweries")
    return summarize.curated_to_summary(
        spark, curated_path, create_scratch_folder(spark)
    ).read()


def curated_to_summary_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the existing summary table after upserting recomputed counts into it."""
    lake = create_sandbox_lake(spark, sf_dir, summary=True)
    curated_path = export_path(sf_dir, "stored_breweries")
    return summarize.curated_to_summary(spark, curated_path, lake.summary).read()


def summary_merge_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary table after two merges with null-safe key matching."""
    lake = create_sandbox_lake(spark, sf_dir, summary=True)
    curated_path = export_path(sf_dir, "stored_breweries")
    spec = replace(BREWERIES, null_safe_summary=True)
    summarize.curated_to_summary(spark, curated_path, lake.summary, spec)
    return summarize.curated_to_summary(spark, curated_path, lake.summary, spec).read()


def summary_replace_with_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the summary with recomputed counts and return the discrepancies per group."""
    lake = create_sandbox_lake(spark, sf_dir, summary=True)
    curated_path = export_path(sf_dir, "stored_breweries")
    return summarize.replace_summary_with_audit(spark, curated_path, lake.summary)


def summary_incremental_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update a summary incrementally and return each group's ID additions and removals per load.

    Earlier loads are backfilled in one run, then the latest is applied as a regular daily load.
    """
    records = read_export(spark, sf_dir, "raw_breweries")
    summary_path = create_scratch_folder(spark)
    if backfill_dates := distinct_dates(records)[:-1]:
        summarize.apply_loads_to_summary(records, summary_path, last=backfill_dates[-1])
    return summarize.apply_loads_to_summary(records, summary_path).side("moves").read()


def summary_daily_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each load's counts per type and country, with the delta from the previous load."""
    records = read_export(spark, sf_dir, "raw_breweries")
    return summarize.snapshot_daily_counts(records, create_scratch_folder(spark)).read()


def full_refresh_from_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary after running the full pipeline once on an empty lake."""
    lake = create_sandbox_lake(spark, sf_dir)
    return refresh_lake(
        spark, read_feed_log(spark, sf_dir), lake, REFRESH_TIME
    ).summary.read()


def daily_refresh_day_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary after running the full pipeline on an existing lake for each run date."""
    lake = create_sandbox_lake(spark, sf_dir, raw=True, curated=True, summary=True)
    feed_log = read_feed_log(spark, sf_dir)
    for day in distinct_dates(feed_log.runs, "run_date"):
        result = refresh_lake(
            spark, feed_log.on(day), lake, run_time_on(day, REFRESH_TIME.hour)
        )
        if logger.isEnabledFor(logging.INFO):
            logger.info(result.report())
    return Table.open(spark, lake.summary).read()


def daily_refresh_then_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh, archive and check each day, recheck the last day, and return the quality log."""
    lake = create_sandbox_lake(spark, sf_dir, raw=True, curated=True, summary=True)
    feed_log = read_feed_log(spark, sf_dir)
    countries = read_export(spark, sf_dir, "countries")
    archive_path = create_scratch_folder(spark)
    quality_log = write_table(
        read_export(spark, sf_dir, "quality_log").limit(0), create_scratch_folder(spark)
    )
    run_dates = distinct_dates(feed_log.runs, "run_date")
    for day in run_dates:
        run_time = run_time_on(day, REFRESH_TIME.hour)
        refresh_then_check(
            spark,
            feed_log.on(day),
            lake,
            archive_path,
            quality_log.path,
            countries,
            run_time,
        )
    if run_dates:
        quality_log = run_daily_checks(
            spark, lake, archive_path, quality_log.path, countries, run_dates[-1]
        )
    run_date = utc_date("run_at").alias("run_date")
    return quality_log.read().select(run_date, "kind", "rule_name", "checked", "failed")


def curate_through_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the curated table after merging each load's records that pass the quality gate."""
    lake = create_sandbox_lake(spark, sf_dir, curated=True, summary=True)
    records, rules = (
        read_export(spark, sf_dir, name) for name in ("raw_breweries", "quality_rules")
    )
    gate_path = create_scratch_folder(spark)
    log_path = create_scratch_folder(spark)
    for day in distinct_dates(records):
        curate_with_quality_gate(
            records, rules, day, gate_path, log_path, lake.curated, lake.summary
        )
    return Table.open(spark, lake.curated).read()


def refresh_keeps_clustering(
    spark: SparkSession, sf_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Return each group's file positions in both tables after layout-preserving daily merges."""
    spec = replace(
        BREWERIES,
        curated_layout=ClusteredLayout(["brewery_type"], rows_per_file),
        summary_layout=ZOrderLayout(BREWERIES.group_by, ZORDER_FILES),
    )
    lake = create_sandbox_lake(
        spark, sf_dir, spec, raw=True, curated=True, summary=True
    )
    feed_log = read_feed_log(spark, sf_dir)
    for day in distinct_dates(feed_log.runs, "run_date"):
        refresh_lake(
            spark, feed_log.on(day), lake, run_time_on(day, REFRESH_TIME.hour), spec
        )
    curated = Table.open(spark, lake.curated)
    summary = Table.open(spark, lake.summary)
    return file_reports.group_layouts(curated, "brewery_type", summary, spec.count_name)


def consolidate_duplicate_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the curated listings to one row per brewery, with the number of IDs it has."""
    curated, reviews = (
        read_export(spark, sf_dir, name)
        for name in ("stored_breweries", "pair_reviews")
    )
    return consolidate_listings(curated, reviews, create_scratch_folder(spark)).read()


def cluster_curated_by_type(
    spark: SparkSession, sf_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Cluster each country partition by brewery type and return each type's row position range."""
    curated_df = read_export(spark, sf_dir, "stored_breweries")
    table = maintenance.write_clustered(
        curated_df,
        create_scratch_folder(spark),
        BREWERIES.partition_by,
        ["brewery_type"],
        rows_per_file,
    )
    return file_reports.value_position_ranges(table, "brewery_type")


def zorder_summary(
    spark: SparkSession, sf_dir: str, n_files: int = ZORDER_FILES
) -> DataFrame:
    """Z-order the summary by type and country and return its rows with their file numbers."""
    summary_df = read_export(spark, sf_dir, "stored_counts")
    table = maintenance.write_zordered(
        summary_df,
        create_scratch_folder(spark),
        BREWERIES.group_by,
        n_files,
        split_ties=False,
    )
    return file_reports.with_file_number(table)


def zorder_curated_by_position(
    spark: SparkSession, sf_dir: str, n_files: int = ZORDER_FILES
) -> DataFrame:
    """Z-order the curated rows by coordinates and return each ID, location and file number."""
    curated_df = read_export(spark, sf_dir, "stored_breweries")
    coordinate_cols = ["longitude", "latitude"]
    table = maintenance.write_zordered(
        curated_df, create_scratch_folder(spark), coordinate_cols, n_files
    )
    return file_reports.with_file_number(table).select(
        "id", *coordinate_cols, "file_no"
    )
