"""Jobs that maintain the summary table of curated row counts per group."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tierlake.breweries import BREWERIES
from tierlake.operators.cleaning import project
from tierlake.operators.counting import (
    apply_count_deltas,
    count_by,
    count_group_transitions,
)
from tierlake.operators.joins import lookup_join
from tierlake.operators.merge import filter_new_or_newer, replace_by_keys
from tierlake.scratch import materialize, scratch_scope
from tierlake.sources.archive import (
    APPLIED_LOADS_KEY,
    get_applied_loads,
    date_array,
    distinct_dates,
    load_snapshots,
)
from tierlake.sources.keyed_log import KeyedLog
from tierlake.sources.tables import CommitMetadata, Table, read_table
from tierlake.sources.upserts import create_or_upsert
from tierlake.spec import DatasetSpec


def compute_summary(curated: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Aggregate curated rows into counts per group."""
    projected = project(curated, dict.fromkeys([*spec.group_by, spec.counted]))
    return count_by(projected, spec.group_by, spec.counted, spec.count_name)


@scratch_scope()
def curated_to_summary(
    spark: SparkSession,
    curated_path: str,
    summary_path: str,
    spec: DatasetSpec = BREWERIES,
    *,
    replace: bool = False,
    marks: CommitMetadata | None = None,
) -> Table:
    """Recompute counts from the full curated table and upsert them, creating the summary if needed.

    The upsert never deletes, so a group that becomes empty keeps its stale count. A group with a
    null in its key never matches and is inserted again on every run, unless the dataset sets
    `null_safe_summary`, which keeps one row per group. With `replace`, the summary is overwritten
    with the recomputed counts.
    """
    counts = compute_summary(read_table(spark, curated_path), spec)
    options = {"marks": marks, "layout": spec.summary_layout}
    if not replace and not spec.null_safe_summary:
        return create_or_upsert(counts, summary_path, spec.group_by, **options)
    table = Table.open(spark, summary_path)
    if table.exists and not replace:
        max_count = F.max(spec.count_name).alias(spec.count_name)
        existing_counts = table.read().groupBy(*spec.group_by).agg(max_count)
        counts = replace_by_keys(
            existing_counts, materialize(counts), spec.group_by, null_safe=True
        )
    return table.replace(counts, **options)


def replace_summary_with_audit(
    spark: SparkSession,
    curated_path: str,
    summary_path: str,
    spec: DatasetSpec = BREWERIES,
) -> DataFrame:
    """Rebuild the summary and return an audit with a `verdict` on each group's previous rows."""
    old_table = Table.open(spark, summary_path)
    new_rows = curated_to_summary(
        spark, curated_path, summary_path, spec, replace=True
    ).read()
    old_rows = old_table.read_or_empty(new_rows).withColumnRenamed(
        spec.count_name, "stored"
    )
    stored_rows = col("stored_rows")
    stored_total = col("stored_total")
    new_count = col(spec.count_name)
    verdict = (
        when(stored_rows == 0, "missing")
        .when(new_count.isNull(), "stale")
        .when(stored_rows > 1, "repeated")
        .when(stored_total != new_count, "wrong")
        .otherwise("right")
    )
    return (
        old_rows.unionByName(new_rows, allowMissingColumns=True)
        .groupBy(*spec.group_by)
        .agg(
            count("stored").alias("stored_rows"),
            coalesce(F.sum("stored"), lit(0)).alias("stored_total"),
            F.max(spec.count_name).alias(spec.count_name),
        )
        .withColumn("verdict", verdict)
    )


@scratch_scope()
def _apply_loads(
    records: DataFrame, summary: Table, load_dates: set[date], spec: DatasetSpec
) -> Table:
    group_cols = spec.group_by
    count_col = spec.count_name
    members = KeyedLog(summary.side("members"), spec.keys, recency=["load_date"])
    marks = {
        APPLIED_LOADS_KEY: sorted(
            map(str, get_applied_loads(members.table) | load_dates)
        )
    }
    batch = records.filter(col("load_date").isin(sorted(load_dates)))
    snapshots = materialize(load_snapshots(batch, spec, group_cols))
    existing_members = members.entries_for(snapshots)
    previous_in_batch = lag(struct("load_date", *group_cols)).over(
        Window.partitionBy(*spec.keys).orderBy("load_date")
    )
    updates = filter_new_or_newer(
        existing_members, snapshots, spec.keys, ["load_date"], group_cols
    )
    updates = updates.withColumn("previous", coalesce(previous_in_batch, "previous"))
    transitions = materialize(
        count_group_transitions(updates, group_cols, per=["load_date"])
    )

    counts = summary.read_or_empty(
        transitions.select(*group_cols, col("entered_count").alias(count_col))
    )
    cumulative_delta = F.sum(col("entered_count") - col("left_count")).over(
        Window.partitionBy(*group_cols).orderBy("load_date")
    )
    running_counts = lookup_join(
        transitions, counts, group_cols, null_safe=True
    ).withColumn(count_col, coalesce(count_col, lit(0)) + cumulative_delta)
    summary.side("moves").append(running_counts, marks)
    summary = summary.replace(
        apply_count_deltas(counts, transitions, group_cols, count_col), marks=marks
    )
    # Write the members last so that retrying an interrupted run computes the same transitions.
    members.add(snapshots, marks)
    return summary


def apply_loads_to_summary(
    records: DataFrame,
    summary_path: str,
    last: date = date.max,
    spec: DatasetSpec = BREWERIES,
) -> Table:
    """Incrementally apply pending loads up to `last`, using the keys that changed group.

    The summary has two side tables: `members` holds the latest load and group of every key, and
    `moves` holds, per load and group, how many keys entered and left and the resulting count. All
    three tables track their applied loads, so reapplying a load is idempotent and the next run
    completes an interrupted one. A late-arriving load only affects keys that are absent from newer
    loads, so the summary always matches a full recompute.
    """
    summary = Table.open(records.sparkSession, summary_path)
    started_loads = get_applied_loads(summary.side("moves"))
    if incomplete_loads := started_loads - get_applied_loads(summary.side("members")):
        summary = _apply_loads(records, summary, incomplete_loads, spec)
    pending_loads = {
        day for day in distinct_dates(records) if day <= last
    } - started_loads
    if pending_loads or not summary.exists:
        summary = _apply_loads(records, summary, pending_loads, spec)
    return summary


def snapshot_daily_counts(
    records: DataFrame,
    path: str,
    load_date: date | None = None,
    spec: DatasetSpec = BREWERIES,
) -> Table:
    """Write the count of every group in each load, with the `count_change` from the previous load.

    The table is partitioned by `load_date`. If `load_date` is given, only that load and the
    previous one are counted, and only that date's partition is overwritten.
    """
    table = Table.open(records.sparkSession, path)
    group_cols = spec.group_by
    count_col = spec.count_name
    dates = distinct_dates(records)
    if load_date is not None:
        dates = [
            *[day for day in dates if day < load_date][-1:],
            *{load_date}.intersection(dates),
        ]
        records = records.filter(col("load_date").isin(dates))
    counts = count_by(
        load_snapshots(records, spec, group_cols),
        ["load_date", *group_cols],
        "*",
        count_col,
    )
    if load_date is not None and table.exists:
        other_partitions = table.read().filter(
            (col("load_date") != load_date) & (col(count_col) > 0)
        )
        counts = counts.unionByName(
            other_partitions.select(*group_cols), allowMissingColumns=True
        )

    map_entry = when(isnotnull("load_date"), struct("load_date", count_col))
    previous_count = lag(count_col).over(
        Window.partitionBy(*group_cols).orderBy("load_date")
    )
    dense_counts = (
        counts.groupBy(*group_cols)
        .agg(map_from_entries(collect_list(map_entry)).alias("by_day"))
        .withColumn("load_date", explode(date_array(dates)))
        .withColumn(count_col, coalesce(try_element_at("by_day", "load_date"), lit(0)))
        .select(
            "load_date",
            *group_cols,
            count_col,
            (col(count_col) - previous_count).alias("count_change"),
        )
    )
    if load_date is None:
        return table.replace(dense_counts, ["load_date"])
    partition_counts = dense_counts.filter(col("load_date") == load_date)
    if not table.exists:
        return table.replace(partition_counts, ["load_date"])
    return table.replace_partitions(partition_counts, [(str(load_date),)])
