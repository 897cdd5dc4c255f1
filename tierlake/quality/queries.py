"""Named queries for the data quality checks and monitors. `sf_dir` is the export directory."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.breweries import DAILY_PAGE_SIZE, RECORD_FIELDS
from tierlake.plans.sandbox import CURATION_TIME
from tierlake.quality import (
    deliveries,
    directory_checks,
    fetching,
    jobs,
    places,
    profiling,
    trends,
)
from tierlake.scratch import create_scratch_folder
from tierlake.sources.archive import deduplicate_records
from tierlake.sources.exports import read_export, read_feed_log
from tierlake.sources.tables import write_table


def check_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null and blank values in the required fields, per load."""
    return directory_checks.check_required_fields(
        read_export(spark, sf_dir, "raw_breweries")
    )


def check_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records with inconsistent related fields, per load and rule."""
    return directory_checks.check_related_fields(
        read_export(spark, sf_dir, "raw_breweries")
    )


def check_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values that fail range, allowed-value or pattern checks, per load and rule."""
    return directory_checks.check_plausible_values(
        read_export(spark, sf_dir, "raw_breweries"),
        read_export(spark, sf_dir, "countries"),
    )


def check_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check key uniqueness and referential integrity within and across the three layers."""
    table_names = ("raw_breweries", "stored_breweries", "stored_counts", "countries")
    return directory_checks.check_cross_layer_keys(
        *(read_export(spark, sf_dir, name) for name in table_names)
    )


def log_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four kinds of check, write the results to a new quality log and return it."""
    table_names = ("raw_breweries", "stored_breweries", "stored_counts", "countries")
    records, *other_tables = (read_export(spark, sf_dir, name) for name in table_names)
    results = directory_checks.run_all_checks(
        records, records, *other_tables, CURATION_TIME
    )
    return jobs.log_quality(results, create_scratch_folder(spark)).read()


def quality_monitor_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the configured rules and return the new quality log entries, per feed and load."""
    log_table = write_table(
        read_export(spark, sf_dir, "quality_log"), create_scratch_folder(spark)
    )
    records = read_export(spark, sf_dir, "raw_breweries")
    results, _ = jobs.monitor_loads(
        records, read_export(spark, sf_dir, "quality_rules"), log_table.path
    )
    return results


def quality_gate_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the blocking rules to mark each archived record as published, held or quarantined."""
    records = read_export(spark, sf_dir, "raw_breweries")
    rule_configs = read_export(spark, sf_dir, "quality_rules")
    outcomes = jobs.gate_loads(
        records, rule_configs, create_scratch_folder(spark)
    ).read()
    return outcomes.select("record_id", "feed_id", "outcome", "failed_rules")


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every raw field, per load."""
    records = read_export(spark, sf_dir, "raw_breweries")
    deduplicated = deduplicate_records(records, "load_date", *RECORD_FIELDS)
    return profiling.profile_columns(
        deduplicated, list(RECORD_FIELDS), by=["load_date"]
    )


def raw_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the fields and JSON types received each day with the declared schema."""
    return profiling.detect_schema_drift(read_export(spark, sf_dir, "feed_pages"))


def repeated_id_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each load's duplicate ids as exact copies, padding differences or conflicts."""
    return profiling.explain_duplicate_ids(read_export(spark, sf_dir, "raw_breweries"))


def country_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spelling variants that split a country across partitions and suggest corrections."""
    return places.find_misspelt_countries(
        read_export(spark, sf_dir, "stored_breweries"),
        read_export(spark, sf_dir, "countries"),
    )


def coordinate_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find listings far from their city's median coordinates, with the likely cause."""
    return places.find_misplaced_listings(
        read_export(spark, sf_dir, "stored_breweries")
    )


def run_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each run's expected record count with the records received."""
    return deliveries.reconcile_runs(read_feed_log(spark, sf_dir), DAILY_PAGE_SIZE)


def stale_raw_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stale raw page files and count their ids that are superseded or only in stale files."""
    return deliveries.find_stale_files(read_export(spark, sf_dir, "raw_files"))


def fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize page request failures, throttling, retries and latency, per hour."""
    return fetching.hourly_fetch_health(read_feed_log(spark, sf_dir))


def feed_availability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each feed's daily availability, time to first success and consecutive days down."""
    return fetching.daily_availability(read_export(spark, sf_dir, "feed_runs"))


def pages_to_refetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the pages that failed in each feed's latest run, with their last successful fetch."""
    return fetching.outstanding_pages(read_feed_log(spark, sf_dir), DAILY_PAGE_SIZE)


def feed_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days on which a feed's load is missing or its record count dropped or surged."""
    return deliveries.volume_alerts(read_export(spark, sf_dir, "raw_breweries"))


def type_mix_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift in each feed's brewery type distribution since its previous load."""
    drift = deliveries.category_drift(
        read_export(spark, sf_dir, "raw_breweries"), "brewery_type"
    )
    return drift.withColumnRenamed("new_categories", "new_types")


def quality_trend_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each logged check's failure rate with its baseline from the previous week."""
    return trends.detect_failure_spikes(read_export(spark, sf_dir, "quality_log"))


def quality_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group consecutive breaches of a rule into incidents."""
    return trends.find_incidents(
        read_export(spark, sf_dir, "quality_log"),
        read_export(spark, sf_dir, "quality_rules"),
    )


def quality_alert_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one notification per feed and day on which a rule was newly breached or recovered."""
    return trends.build_alert_digest(
        read_export(spark, sf_dir, "quality_log"),
        read_export(spark, sf_dir, "quality_rules"),
    )
