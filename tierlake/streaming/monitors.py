"""Streaming jobs that monitor data quality and run completion.

Each job returns a `DataStreamWriter`. Set a checkpoint location and a trigger, then start it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tierlake.breweries import DAILY_PAGE_SIZE
from tierlake.functions.documents import array_length
from tierlake.functions.text import decimal_number, trimmed_or_null
from tierlake.functions.utc import seconds_between, utc_date, utc_hour
from tierlake.operators.counting import count_where
from tierlake.operators.joins import lookup_join
from tierlake.operators.ranking import deduplicate_by_key
from tierlake.scratch import materialize
from tierlake.sources.feeds import PAGE_KEY, ok_body, plan_runs
from tierlake.sources.keyed_log import KeyedLog
from tierlake.sources.tables import CommitMetadata, Table
from tierlake.sources.upserts import upsert_affected_partitions
from tierlake.streaming.sinks import foreach_batch_idempotent


def watch_quality(
    records: DataFrame, path: str, late_after_minutes: int = 60
) -> DataStreamWriter:
    """Maintain counts of incomplete records per UTC hour of `fetched_at`.

    A record that landed more than `late_after_minutes` after it was fetched is counted only as
    late and written to the `late` side table. Lateness therefore depends on the record, not on its
    micro-batch, and hourly windows never close. Records may arrive out of order: the `seen` side
    table stores their IDs by landing date for deduplication. Duplicates share a landing date, so
    each batch reads only its own dates.
    """
    is_late = seconds_between("fetched_at", "landed_at") > 60 * late_after_minutes
    violations = {
        "no_id": trimmed_or_null("id").isNull(),
        "no_type": trimmed_or_null("brewery_type").isNull(),
        "no_country": trimmed_or_null("country").isNull(),
        "no_position": decimal_number("longitude").isNull()
        | decimal_number("latitude").isNull(),
    }
    metrics = {
        "checked": ~is_late,
        **{name: ~is_late & cond for name, cond in violations.items()},
        "late_count": is_late,
    }
    flagged_df = records.select(
        "record_id",
        "landed_at",
        utc_hour("fetched_at").alias("window_start"),
        *(flag.alias(name) for name, flag in metrics.items()),
        when(is_late, struct(*records.columns)).alias("late_record"),
    )

    def update_metrics(batch_df: DataFrame, marks: CommitMetadata) -> None:
        hourly_table = Table.open(batch_df.sparkSession, path)
        seen_log = KeyedLog(
            hourly_table.side("seen"), ["record_id"], utc_date("landed_at")
        )
        new_df = materialize(
            deduplicate_by_key(seen_log.unseen(materialize(batch_df)), ["record_id"])
        )
        hourly_table.side("late").append(
            new_df.filter("late_count").select("late_record.*"), marks
        )
        counts_df = count_where(
            new_df, {name: col(name) for name in metrics}, ["window_start"]
        )
        by_hour = (
            hourly_table.read_or_empty(counts_df)
            .union(counts_df)
            .groupBy("window_start")
        )
        hourly_table.replace(
            by_hour.agg(*(F.sum(name).alias(name) for name in metrics)), marks=marks
        )
        # Log the IDs last, so that a retried batch is not dropped as a duplicate.
        seen_log.add(new_df.select("record_id", "landed_at"), marks)

    return foreach_batch_idempotent(flagged_df, update_metrics)


def _compute_run_status(events_df: DataFrame, limit_minutes: int) -> DataFrame:
    """Compute the status of each run in `events_df`, where a null `page` marks a run-start event."""
    runs_df = (
        events_df.filter(isnull("page"))
        .select("run_id", "started_at", "due_pages")
        .distinct()
    )
    pages_df = (
        events_df.filter(isnotnull("page")).select(*PAGE_KEY, "fetched_at").distinct()
    )
    is_on_time = seconds_between("started_at", "fetched_at").between(
        0, 60 * limit_minutes
    )
    page_counts_df = (
        lookup_join(pages_df, runs_df, ["run_id"], "inner")
        .filter(col("page").between(1, col("due_pages")) & is_on_time)
        .groupBy("run_id")
        .agg(count("*").alias("good_pages"), F.max("fetched_at").alias("last_page_at"))
    )
    is_complete = col("good_pages") == col("due_pages")
    status = (
        when(is_complete, "complete")
        .when(~is_complete, "incomplete")
        .otherwise("no_total")
    )
    completed_at = when(is_complete, coalesce("last_page_at", "started_at"))
    return (
        runs_df.join(page_counts_df, "run_id", "left")
        .fillna({"good_pages": 0})
        .withColumns(
            {
                "status": status,
                "completed_at": completed_at,
                "run_date": utc_date("started_at"),
            }
        )
        .drop("started_at", "last_page_at")
    )


def track_runs(
    runs: DataFrame,
    pages: DataFrame,
    path: str,
    page_size: int = DAILY_PAGE_SIZE,
    limit_minutes: int = 60,
) -> DataStreamWriter:
    """Track whether each run received all its expected pages within the time limit.

    Runs and valid pages are stored as compact events in the `events` side table. Each batch
    recomputes only the runs that it references, so a page may arrive long before or after its run.
    The table is partitioned by `run_date`, and only the affected partitions are rewritten.
    """
    run_events_df = plan_runs(runs, page_size).select(
        "run_id", "started_at", "due_pages"
    )
    page_events_df = pages.filter(array_length(ok_body()) > 0).select(
        *PAGE_KEY, "fetched_at"
    )

    def update_status(batch_df: DataFrame, marks: CommitMetadata) -> None:
        table = Table.open(batch_df.sparkSession, path)
        batch_df = materialize(batch_df.distinct())
        event_log = KeyedLog(table.side("events"), ["run_id"])
        status_df = _compute_run_status(
            event_log.entries_for(batch_df).unionByName(batch_df), limit_minutes
        )
        event_log.add(batch_df, marks)
        if table.exists:
            upsert_affected_partitions(table, materialize(status_df), ["run_id"], marks)
        else:
            table.replace(status_df, ["run_date"], marks)

    return foreach_batch_idempotent(
        run_events_df.unionByName(page_events_df, allowMissingColumns=True),
        update_status,
    )
