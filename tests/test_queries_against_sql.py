"""Tests that each named query returns the same rows as its reference SQL."""

import pytest

from tests.support import assert_matches_sql
from tierlake.analytics import queries as analytics
from tierlake.analytics import sql as analytics_sql
from tierlake.operators import queries as operators
from tierlake.operators import sql as operators_sql
from tierlake.plans import queries as plans
from tierlake.plans import sql as plans_sql
from tierlake.quality import queries as quality
from tierlake.quality import sql as quality_sql
from tierlake.sources import queries as sources
from tierlake.sources import sql as sources_sql
from tierlake.streaming import queries as streaming
from tierlake.streaming import sql as streaming_sql

EXPECTED_SQL = {
    plans.extract_to_raw: plans_sql.FILES_REPLACED_BY_NAME,
    plans.extract_all_or_nothing: plans_sql.FILES_OF_COMPLETE_RUNS,
    plans.archive_raw_files: plans_sql.ARCHIVED_RECORDS,
    plans.raw_to_curated_first_load: plans_sql.FIRST_CURATED_TABLE,
    plans.raw_to_curated_merge: plans_sql.MERGED_CURATED_TABLE,
    plans.curated_version_diff: plans_sql.VALUES_CHANGED_BY_MERGE,
    plans.raw_scan_with_quarantine: plans_sql.VALIDATED_ELEMENTS,
    plans.curate_changed_files_only: plans_sql.TABLE_WITH_CHANGED_FILES,
    plans.curated_merge_new_field: plans_sql.TABLE_WITH_TAP_COUNTS,
    plans.curated_merge_strict: plans_sql.CONFLICTS_PER_LOAD,
    plans.curated_merge_repaired: plans_sql.REPAIRED_TABLE,
    plans.curated_replay_loads: plans_sql.TABLE_AFTER_ALL_LOADS,
    plans.curated_merge_changed_only: plans_sql.TABLE_WITH_CHANGED_ROWS,
    plans.curated_sync_with_deletes: plans_sql.SYNCED_TABLE,
    plans.merge_impact_by_country: plans_sql.MERGE_EFFECTS_PER_COUNTRY,
    plans.curated_read_by_area: plans_sql.ROWS_OF_ONE_AREA,
    plans.curated_to_summary_first_load: operators_sql.IDS_PER_GROUP,
    plans.curated_to_summary_merge: operators_sql.RECOUNT_MERGED,
    plans.summary_merge_null_safe: plans_sql.NULL_SAFE_SUMMARY,
    plans.summary_replace_with_audit: plans_sql.SUMMARY_AUDIT,
    plans.summary_incremental_update: plans_sql.TRANSITIONS_PER_LOAD_AND_GROUP,
    plans.summary_daily_snapshots: plans_sql.COUNTS_PER_LOAD_AND_GROUP,
    plans.full_refresh_from_empty: plans_sql.SUMMARY_OF_LANDED_PAGES,
    plans.daily_refresh_day_by_day: plans_sql.SUMMARY_AFTER_DAILY_REFRESHES,
    plans.daily_refresh_then_quality: plans_sql.LOG_AFTER_DAILY_CHECKS,
    plans.curate_through_quality_gate: plans_sql.TABLE_OF_PUBLISHED_RECORDS,
    sources.page_fetch_report: sources_sql.PAGE_STATUSES,
    sources.page_triage: sources_sql.PAGES_PER_STATUS,
    sources.land_pages: sources_sql.FILE_CHECKSUMS,
    sources.json_scan: sources_sql.RAW_FOLDER_RECORDS,
    sources.table_scan: sources_sql.CURATED_ROWS,
    sources.write_partitioned: sources_sql.CURATED_ROWS_BY_COUNTRY,
    sources.write_table: sources_sql.QUALITY_LOG_ROWS,
    sources.create_or_upsert: operators_sql.LATEST_RECORDS_MERGED,
    operators.trim_strings: operators_sql.TRIMMED_RECORDS,
    operators.first_non_null: operators_sql.FIRST_ADDRESS_LINE,
    operators.fill_default: operators_sql.COUNTRY_OR_DEFAULT,
    operators.coerce_numeric: operators_sql.NUMERIC_COORDINATES,
    operators.stamp_run_time: operators_sql.IDS_WITH_RUN_TIMESTAMP,
    operators.conform: operators_sql.CONFORMED_RECORDS,
    operators.distinct_rows: operators_sql.DISTINCT_RECORDS,
    operators.project: operators_sql.SUMMARY_INPUT,
    operators.count_by: operators_sql.IDS_PER_GROUP,
    operators.upsert_by_key: operators_sql.LATEST_RECORDS_MERGED,
    operators.upsert_by_keys: operators_sql.RECOUNT_MERGED,
    quality.check_completeness: quality_sql.MISSING_REQUIRED_FIELDS,
    quality.check_consistency: quality_sql.INCONSISTENT_FIELDS,
    quality.check_accuracy: quality_sql.IMPLAUSIBLE_VALUES,
    quality.check_integrity: quality_sql.DUPLICATE_AND_ORPHAN_KEYS,
    quality.log_quality: quality_sql.LOG_OF_ALL_CHECKS,
    quality.quality_monitor_run: quality_sql.RULE_RESULTS,
    quality.quality_gate_publish: quality_sql.GATE_OUTCOMES,
    quality.column_profile: quality_sql.FIELD_PROFILES,
    quality.raw_schema_drift: quality_sql.OBSERVED_FIELDS_AND_TYPES,
    quality.repeated_id_report: quality_sql.DUPLICATE_IDS,
    quality.coordinate_outliers: quality_sql.LISTINGS_FAR_FROM_THEIR_CITY,
    quality.run_reconciliation: quality_sql.RUN_RECONCILIATION,
    quality.stale_raw_files: quality_sql.STALE_FILES,
    quality.fetch_health: quality_sql.REQUESTS_PER_HOUR,
    quality.feed_availability: quality_sql.AVAILABILITY_PER_FEED_AND_DAY,
    quality.pages_to_refetch: quality_sql.PAGES_FAILED_IN_LATEST_RUNS,
    quality.feed_volume_alerts: quality_sql.VOLUME_PER_FEED_AND_DAY,
    quality.type_mix_drift: quality_sql.TYPE_DISTRIBUTION_DRIFT,
    quality.quality_trend_alerts: quality_sql.RESULTS_VS_WEEKLY_BASELINE,
    quality.quality_incidents: quality_sql.INCIDENTS,
    quality.quality_alert_digest: quality_sql.BREACH_CHANGES_PER_FEED_AND_DAY,
    analytics.load_change_feed: analytics_sql.CHANGES_BETWEEN_LOADS,
    analytics.listing_history: analytics_sql.LISTING_VERSIONS,
    analytics.listing_best_known_values: analytics_sql.LAST_KNOWN_VALUES,
    analytics.listing_presence: analytics_sql.PRESENCE_IN_LOADS,
    analytics.type_transitions: analytics_sql.TYPE_CHANGES,
    analytics.summary_location_rollup: analytics_sql.COUNTS_PER_PLACE_AND_TYPE,
    analytics.summary_type_mix: analytics_sql.TYPES_PER_COUNTRY,
    analytics.top_cities_per_country: analytics_sql.LARGEST_CITIES,
    streaming.stream_pages_to_records: streaming_sql.RESPONSE_RECORDS,
    streaming.stream_distinct_records: operators_sql.DISTINCT_RECORDS,
    streaming.stream_curated_upsert: streaming_sql.LATEST_RECORD_PER_ID,
    streaming.stream_summary_counts: streaming_sql.ID_COUNTS_BY_LATEST_GROUP,
    streaming.stream_quality_windows: streaming_sql.VIOLATIONS_PER_HOUR,
    streaming.stream_run_completion: streaming_sql.RUNS_COMPLETED_IN_TIME,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql_on_exports(spark, exports, query):
    assert_matches_sql(query(spark, exports), EXPECTED_SQL[query], exports)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql_on_edge_cases(spark, awkward_exports, query):
    assert_matches_sql(
        query(spark, awkward_exports), EXPECTED_SQL[query], awkward_exports
    )
