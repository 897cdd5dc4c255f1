"""Shared streaming utilities: exactly-once micro-batch writes and deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from tierlake.scratch import scratch_scope
from tierlake.sources.tables import CommitMetadata


def foreach_batch_idempotent(
    stream_df: DataFrame, handler: Callable[[DataFrame, CommitMetadata], None]
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch and its commit metadata.

    Spark retries the last batch after a failure. A table that has already committed the batch's
    metadata (query ID and batch ID) skips the retry, so each table applies each batch exactly once.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, {f"stream {query_id}": batch_id})

    return stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to the one task that holds its state.
    An aggregation combines duplicates map-side instead. A watermark on one of the columns bounds
    the state. The result requires update mode, which `foreach_batch_idempotent` sets, and each
    batch must be fully computed for the state to advance.
    """
    # In a stream, current_timestamp is the batch timestamp and stays the same on a retry.
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_first = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_first")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_first)
        .filter("_is_first")
        .drop("_is_first")
    )
