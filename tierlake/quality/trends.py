"""Trend analysis of the quality log: failure spikes, incidents and alert digests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    sort_array,
    unix_date,
    when,
)

from tierlake.functions.text import empty_as_null
from tierlake.functions.utc import utc_date
from tierlake.operators.joins import lookup_join
from tierlake.operators.ranking import latest_by_key, range_partition_and_sort
from tierlake.quality.rules import flag_breaches

CHECK_KEY = ["feed_id", "rule_name"]


def _completed_results(quality_log: DataFrame) -> DataFrame:
    """Return the results of checks that completed and evaluated at least one record."""
    results = quality_log.select(*CHECK_KEY, "run_at", "checked", "failed")
    return results.filter((col("checked") > 0) & isnotnull("failed"))


def _latest_daily_results(quality_log: DataFrame) -> DataFrame:
    """Return the latest completed result for each check and UTC `run_date`."""
    results = _completed_results(quality_log).withColumn("run_date", utc_date("run_at"))
    return latest_by_key(results, [*CHECK_KEY, "run_date"], ["run_at"])


def detect_failure_spikes(
    quality_log: DataFrame,
    lookback_days: int = 7,
    min_days: int = 3,
    min_failed: int = 5,
    spike_factor: float = 2.0,
) -> DataFrame:
    """Compare each check's latest daily failure rate with its trailing `lookback_days` baseline."""
    baseline_window = (
        Window.partitionBy(*CHECK_KEY)
        .orderBy(unix_date("run_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = _latest_daily_results(quality_log).withColumns(
        {
            "failed_share": col("failed") / col("checked"),
            "baseline_days": count("*").over(baseline_window).cast("int"),
            "baseline_share": F.sum("failed").over(baseline_window)
            / F.sum("checked").over(baseline_window),
        }
    )
    is_spike = (
        (col("baseline_days") >= max(min_days, 1))
        & (col("failed") >= min_failed)
        & (col("failed_share") > spike_factor * col("baseline_share"))
    )
    metric_columns = ["failed_share", "baseline_days", "baseline_share"]
    return with_baseline.select(
        *CHECK_KEY, "run_date", *metric_columns, is_spike.alias("alert")
    )


def find_incidents(quality_log: DataFrame, rule_configs: DataFrame) -> DataFrame:
    """Group consecutive threshold breaches into incidents, each with its resolution time, if any.

    Breaches belong to the same incident when they share the same next passing result. That result
    is looked up within each range partition (`_stretch`) of the sorted log first, then across later
    partitions, so a check with a very long history is spread over many tasks.
    """
    breach_rate = when(col("breached"), col("failed") / col("checked")).alias("breach")
    flagged = flag_breaches(_completed_results(quality_log), rule_configs).select(
        *CHECK_KEY, "run_at", breach_rate
    )
    results = range_partition_and_sort(flagged.distinct(), [*CHECK_KEY, "run_at"])
    passed_at = when(isnull("breach"), col("run_at"))
    breached_at = when(isnotnull("breach"), col("run_at"))
    later_results_window = Window.partitionBy(*CHECK_KEY, "_stretch").orderBy(
        desc("run_at")
    )
    partial_incidents = (
        results.withColumn("resolved_at", F.min(passed_at).over(later_results_window))
        .groupBy(*CHECK_KEY, "_stretch", "resolved_at")
        .agg(
            F.min(breached_at).alias("started_at"),
            F.max(breached_at).alias("last_breach_at"),
            count("breach").alias("result_count"),
            F.max("breach").alias("worst_share"),
        )
        .filter(col("result_count") > 0)
    )
    later_partitions_window = (
        Window.partitionBy(*CHECK_KEY)
        .orderBy(desc("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_pass_by_partition = (
        results.groupBy(*CHECK_KEY, "_stretch")
        .agg(F.min(passed_at).alias("first_pass"))
        .select(
            *CHECK_KEY,
            "_stretch",
            F.min("first_pass").over(later_partitions_window).alias("later_pass")
        )
    )
    aggregations = {
        "started_at": F.min,
        "last_breach_at": F.max,
        "result_count": F.sum,
        "worst_share": F.max,
    }
    return (
        lookup_join(partial_incidents, next_pass_by_partition, [*CHECK_KEY, "_stretch"])
        .groupBy(*CHECK_KEY, coalesce("resolved_at", "later_pass").alias("resolved_at"))
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .select(*CHECK_KEY, *aggregations, "resolved_at")
    )


def build_alert_digest(quality_log: DataFrame, rule_configs: DataFrame) -> DataFrame:
    """Build one alert per feed and day on which a rule was newly breached or recovered.

    Ongoing breaches alone produce no row, so feed owners are not alerted again every day.
    `severity` is `critical` if a blocking rule was newly breached, `warning` if only non-blocking
    rules were, and `recovered` otherwise.
    """
    is_breached = col("breached")
    was_breached = col("was_breached")
    history_window = Window.partitionBy(*CHECK_KEY).orderBy("run_date")

    def concat_rule_names(condition: Column, alias: str) -> Column:
        rule_names = sort_array(collect_list(when(condition, col("rule_name"))))
        return empty_as_null(array_join(rule_names, ",")).alias(alias)

    is_new_breach = is_breached & ~was_breached
    severity = (
        when(bool_or(is_new_breach & col("blocking")), "critical")
        .when(bool_or(is_new_breach), "warning")
        .otherwise("recovered")
    )
    return (
        flag_breaches(_latest_daily_results(quality_log), rule_configs)
        .withColumn(
            "was_breached", lag(is_breached, default=False).over(history_window)
        )
        .filter(is_breached | was_breached)
        .groupBy("feed_id", "run_date")
        .agg(
            severity.alias("severity"),
            concat_rule_names(is_new_breach, "broken_rules"),
            concat_rule_names(is_breached & was_breached, "lasting_rules"),
            concat_rule_names(~is_breached, "recovered_rules"),
        )
        .filter(isnotnull("broken_rules") | isnotnull("recovered_rules"))
    )
