"""Jobs that apply the configured quality rules to log per-load results and gate publication."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tierlake.breweries import BREWERIES
from tierlake.functions.text import empty_as_null, concat_matching_names
from tierlake.functions.utc import at_hour, resolve_run_time
from tierlake.operators.joins import broadcast_if_small, lookup_join, anti_join
from tierlake.operators.ranking import deduplicate_by_key
from tierlake.operators.sieve import split_possible_duplicates
from tierlake.quality.checks import count_failures
from tierlake.quality.rules import RuleSet, compile_rules, flag_breaches
from tierlake.scratch import materialize, materialize_with_metrics, scratch_scope
from tierlake.sources.archive import distinct_dates
from tierlake.sources.tables import Table
from tierlake.spec import DatasetSpec

# The UTC hour at which a day's load is checked.
CHECK_HOUR = 22

FEED_LOAD_KEY = ["feed_id", "load_date"]
LOG_KEY = ["feed_id", "run_at", "kind", "rule_name"]
OUTCOMES = ("published", "quarantined", "held")


def to_log_entries(
    report: DataFrame, kind: str | None = None, run_time: datetime | None = None
) -> DataFrame:
    """Normalize a check report to the quality log schema: `LOG_KEY`, `checked` and `failed`.

    Missing key columns get defaults: `rule_name` falls back to `field_name`, `feed_id` to null,
    and `run_at` to `CHECK_HOUR` on the `load_date`, or to `run_time` if that column is absent.
    """
    columns = set(report.columns)
    run_at = (
        at_hour("load_date", CHECK_HOUR)
        if "load_date" in columns
        else lit(resolve_run_time(run_time))
    )
    defaults = [
        lit(None).cast("long"),
        run_at,
        lit(kind).cast("string"),
        col("field_name"),
    ]
    key_cols = [
        name if name in columns else default.alias(name)
        for name, default in zip(LOG_KEY, defaults)
    ]
    return report.select(*key_cols, "checked", "failed")


def _materialize_with_time_range(entries: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize the entries and return them with a predicate matching their `run_at` range."""
    micros = unix_micros("run_at")
    materialized, metrics = materialize_with_metrics(
        entries, first=F.min(micros), last=F.max(micros)
    )
    bounds = (
        timestamp_micros(lit(metrics[name]).cast("long")) for name in ("first", "last")
    )
    return materialized, col("run_at").between(*bounds)


def _append_new_entries(path: str, entries: DataFrame, in_time_range: Column) -> Table:
    log = Table.open(entries.sparkSession, path)
    if log.exists:
        entries = anti_join(
            entries, log.read().filter(in_time_range), LOG_KEY, null_safe=True
        )
    return log.append(entries.select(*LOG_KEY, "checked", "failed"))


@scratch_scope()
def log_quality(
    report: DataFrame,
    path: str,
    run_time: datetime | None = None,
    kind: str | None = None,
) -> Table:
    """Normalize a report with `to_log_entries`, sum its counts by key and append it to the log.

    Entries whose key is already logged are skipped, so retries are idempotent. The lookup for
    existing keys is limited to the report's time range.
    """
    totals = [F.sum(name).alias(name) for name in ("checked", "failed")]
    entries = to_log_entries(report, kind, run_time).groupBy(*LOG_KEY).agg(*totals)
    return _append_new_entries(path, *_materialize_with_time_range(entries))


def _evaluate_and_log_rules(
    records: DataFrame, rules: RuleSet, settings: DataFrame, log_path: str | None
) -> DataFrame:
    """Return counts and a `breached` flag per feed, load and rule. Log the counts if `log_path` is set."""
    first_counts, *other_counts = (
        count_failures(records, f, FEED_LOAD_KEY, "record_id") for f in rules.passes()
    )
    counts = reduce(DataFrame.union, map(materialize, other_counts), first_counts)
    timestamped = counts.withColumn("run_at", at_hour("load_date", CHECK_HOUR))
    results, in_time_range = _materialize_with_time_range(
        flag_breaches(timestamped, settings)
    )
    if log_path:
        _append_new_entries(log_path, results, in_time_range)
    return results


def monitor_loads(
    records: DataFrame,
    settings: DataFrame,
    log_path: str,
    spec: DatasetSpec = BREWERIES,
) -> tuple[DataFrame, dict[str, str]]:
    """Evaluate every rule per feed and load, and append the results to the quality log.

    Returns the results, with a `breached` flag for each rule's threshold, and the skipped rules.
    """
    rules = compile_rules(settings, spec.fields)
    results = _evaluate_and_log_rules(records, rules, settings, log_path)
    columns = [
        "feed_id",
        "run_at",
        "rule_name",
        "kind",
        "checked",
        "failed",
        "breached",
    ]
    return results.select(columns), rules.skipped


def _with_failed_rules(records: DataFrame, rules: RuleSet) -> DataFrame:
    first_pass, *other_passes = rules.passes()
    flagged = records.withColumn("failed_rules", concat_matching_names(first_pass))
    for failure_conditions in other_passes:
        failed_rules = empty_as_null(
            concat_ws(",", "failed_rules", concat_matching_names(failure_conditions))
        )
        flagged = materialize(flagged).withColumn("failed_rules", failed_rules)
    return flagged


@scratch_scope()
def gate_loads(
    records: DataFrame,
    settings: DataFrame,
    output_path: str,
    spec: DatasetSpec = BREWERIES,
    log_path: str | None = None,
) -> Table:
    """Apply the blocking rules and write the records partitioned by `outcome` and `load_date`.

    A record that fails a rule is `quarantined`, with its `failed_rules`. If a feed's load breaches
    a rule's threshold, its remaining records are `held`. All others are `published`. The three
    outcomes are committed atomically and overwrite only the evaluated dates. Rule counts are
    appended to the quality log at `log_path`, if given.
    """
    rules = compile_rules(settings.filter("blocking"), spec.fields)
    results = _evaluate_and_log_rules(records, rules, settings, log_path)
    held_loads = materialize(
        results.filter("breached").select(*FEED_LOAD_KEY, "breached").distinct()
    )
    outcome = (
        when(isnotnull("failed_rules"), "quarantined")
        .when(col("breached"), "held")
        .otherwise("published")
    )
    possible_duplicates, unique_records = split_possible_duplicates(
        records, ["record_id"]
    )
    flagged = _with_failed_rules(
        deduplicate_by_key(possible_duplicates, ["record_id"]).unionByName(
            unique_records
        ),
        rules,
    )
    flagged = lookup_join(
        flagged, broadcast_if_small(held_loads), FEED_LOAD_KEY
    ).select(*records.columns, "failed_rules", outcome.alias("outcome"))
    output = Table.open(records.sparkSession, output_path)
    # Skip rebalancing: a load has only three partitions, so each task can write the records it read.
    if not output.exists:
        return output.replace(flagged, ["outcome", "load_date"], rebalance=False)
    partitions = [
        (name, str(day)) for day in distinct_dates(records) for name in OUTCOMES
    ]
    return output.replace_partitions(flagged, partitions, rebalance=False)
