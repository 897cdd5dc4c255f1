"""Streaming ingestion jobs that populate the lake's layers.

Each job returns a `DataStreamWriter`. Set a checkpoint location and a trigger, then start it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from tierlake.breweries import BREWERIES
from tierlake.functions.documents import parse_array_records
from tierlake.functions.utc import utc_date
from tierlake.operators.cleaning import clean, coerce_fields
from tierlake.operators.counting import apply_count_deltas, count_group_transitions
from tierlake.operators.merge import filter_new_or_newer
from tierlake.operators.ranking import deduplicate_by_key
from tierlake.operators.sieve import split_possible_matches
from tierlake.scratch import materialize
from tierlake.sources.archive import RECENCY_COLUMNS, has_key, latest_records
from tierlake.sources.feeds import PAGE_KEY, failure_reason, ok_body, unpack_records
from tierlake.sources.keyed_log import KeyedLog
from tierlake.sources.tables import CommitMetadata, Table
from tierlake.sources.upserts import upsert_affected_partitions
from tierlake.spec import DatasetSpec
from tierlake.streaming.sinks import deduplicate_stream, foreach_batch_idempotent


def unpack_pages(
    pages: DataFrame, path: str, spec: DatasetSpec = BREWERIES
) -> DataStreamWriter:
    """Append the records of each page response to a table, once per run and page.

    The `responses` side table logs every ingested response, with a `reason` if it failed and
    produced no records. It is also used to deduplicate redelivered pages. Duplicates share a fetch
    date, so each batch reads only the responses for its own dates.
    """

    def append_batch(batch_df: DataFrame, marks: CommitMetadata) -> None:
        table = Table.open(batch_df.sparkSession, path)
        response_log = KeyedLog(
            table.side("responses"), PAGE_KEY, utc_date("fetched_at")
        )
        lineage_columns = [*PAGE_KEY, "fetched_at"]
        records = parse_array_records(ok_body(), spec.fields)
        parsed_df = materialize(
            batch_df.select(*lineage_columns, "http_status", records.alias("records"))
        )
        new_pages_df = deduplicate_by_key(response_log.unseen(parsed_df), PAGE_KEY)
        table.append(
            coerce_fields(unpack_records(new_pages_df, lineage_columns), spec), marks
        )
        # Log the responses last, so that a retried batch is not dropped as a duplicate.
        reason = failure_reason(col("records")).alias("reason")
        response_log.add(
            new_pages_df.select(*lineage_columns, "http_status", reason), marks
        )

    return foreach_batch_idempotent(pages, append_batch)


def append_distinct_records(
    records: DataFrame, path: str, spec: DatasetSpec = BREWERIES
) -> DataStreamWriter:
    """Append records to a table, deduplicating on all raw fields across batches."""

    def append_batch(batch_df: DataFrame, marks: CommitMetadata) -> None:
        table = Table.open(batch_df.sparkSession, path)
        if table.has(marks):
            # Already committed before a failure, but must be recomputed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, marks)

    return foreach_batch_idempotent(
        deduplicate_stream(records.select(*spec.fields)), append_batch
    )


def _join_stored_metadata(
    df: DataFrame, table: Table, keyed_df: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Left join each key's stored timestamp and partitions onto `df`.

    `df` has at most one row per key of `keyed_df`. Both sides are already grouped by the join key,
    so the join needs no extra shuffle.
    """
    candidates_df, _ = split_possible_matches(table.read(), keyed_df, spec.keys)
    stored_partitions = collect_set(struct(*(table.partition_by or spec.keys))).alias(
        "_stored_in"
    )
    metadata_df = candidates_df.groupBy(*spec.keys).agg(
        F.max(spec.stamp).alias("_stored_at"), stored_partitions
    )
    return df.join(metadata_df, list(spec.keys), "left")


def _select_with_timestamp(records: DataFrame, spec: DatasetSpec) -> DataFrame:
    return records.select(*spec.column_names, col("fetched_at").alias(spec.stamp))


def _merge_unless_older(
    table: Table, df: DataFrame, spec: DatasetSpec, marks: CommitMetadata
) -> None:
    """Upsert rows unless they are older than the stored rows, which a batch job may have written."""
    fresh_df = df.filter(
        isnull("_stored_at") | (col("fetched_at") >= col("_stored_at"))
    )
    changes_df = _select_with_timestamp(fresh_df, spec)
    replaced_df = fresh_df.select(inline("_stored_in"))
    upsert_affected_partitions(
        table, changes_df, spec.keys, marks, spec.curated_layout, replaced_df
    )


def upsert_curated(
    records: DataFrame, path: str, spec: DatasetSpec = BREWERIES
) -> DataStreamWriter:
    """Upsert the latest record for each key into a curated table, regardless of arrival order.

    Each row's timestamp is its record's `fetched_at`. The `recency` side table stores that time and
    the `record_id` of each key's latest record, so the curated table stays compatible with the
    batch jobs. Records without a key go to the `quarantine` side table.
    """

    def upsert_batch(batch_df: DataFrame, marks: CommitMetadata) -> None:
        table = Table.open(batch_df.sparkSession, path)
        quarantine_log = KeyedLog(
            table.side("quarantine"), ["record_id"], utc_date("fetched_at")
        )
        missing_key_df = materialize(
            clean(batch_df, spec, keep=RECENCY_COLUMNS)
            .filter(~has_key(spec))
            .distinct()
        )
        quarantine_log.add(quarantine_log.unseen(missing_key_df), marks)

        recency_log = KeyedLog(
            table.side("recency"), spec.keys, recency=RECENCY_COLUMNS
        )
        keyed_df = clean(batch_df, spec, keep=RECENCY_COLUMNS).filter(has_key(spec))
        latest_df = latest_records(batch_df, spec)
        updates_df = filter_new_or_newer(
            recency_log.entries_for(keyed_df), latest_df, spec.keys, RECENCY_COLUMNS
        )
        updates_df = updates_df.drop("previous")
        if table.exists:
            updates_df = materialize(
                _join_stored_metadata(updates_df, table, keyed_df, spec)
            )
            _merge_unless_older(table, updates_df, spec, marks)
        else:
            updates_df = materialize(updates_df)
            curated_df = _select_with_timestamp(updates_df, spec)
            table.replace(
                curated_df, spec.partition_by, marks, layout=spec.curated_layout
            )
        # Update the recency log last, so that a retried batch still counts as newer.
        recency_log.add(updates_df.select(*spec.keys, *RECENCY_COLUMNS), marks)

    return foreach_batch_idempotent(records, upsert_batch)


def maintain_summary(
    records: DataFrame, path: str, spec: DatasetSpec = BREWERIES
) -> DataStreamWriter:
    """Maintain key counts per group, adjusting them when a newer record changes a key's group.

    The `members` side table stores the group and recency columns of each key's latest record.
    """
    group_columns = spec.group_by

    def update_summary(batch_df: DataFrame, marks: CommitMetadata) -> None:
        summary_table = Table.open(batch_df.sparkSession, path)
        member_log = KeyedLog(
            summary_table.side("members"), spec.keys, recency=RECENCY_COLUMNS
        )
        latest_df = materialize(latest_records(batch_df, spec, group_columns))
        existing_df = member_log.entries_for(latest_df)
        updates_df = materialize(
            filter_new_or_newer(
                existing_df, latest_df, spec.keys, RECENCY_COLUMNS, group_columns
            )
        )
        deltas_df = count_group_transitions(updates_df, group_columns)
        counts_df = summary_table.read() if summary_table.exists else None
        # Update the member log last, so that a retried batch produces the same deltas.
        summary_table.replace(
            apply_count_deltas(counts_df, deltas_df, group_columns, spec.count_name),
            marks=marks,
        )
        member_log.add(updates_df.drop("previous"), marks)

    return foreach_batch_idempotent(records, update_summary)
