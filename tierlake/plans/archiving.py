"""Archive job that retains every load, since pages in the raw folder get overwritten."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tierlake.breweries import BREWERIES
from tierlake.functions.documents import parse_object_array, parse_array_records
from tierlake.functions.utc import resolve_run_time
from tierlake.operators.ranking import add_row_numbers_in_file_order
from tierlake.scratch import materialize_with_metrics, scratch_scope
from tierlake.sources.feeds import unpack_records
from tierlake.sources.raw_folder import FILE_KEY
from tierlake.sources.tables import CommitMetadata, Table
from tierlake.spec import DatasetSpec

FILE_WATERMARK_KEY = "newest_file_micros"
LAST_RECORD_ID_KEY = "last_record_id"


@scratch_scope()
def archive_files(
    files: DataFrame,
    archive_path: str,
    run_time: datetime | None = None,
    spec: DatasetSpec = BREWERIES,
    commit_metadata: CommitMetadata | None = None,
) -> Table:
    """Append the records in raw files to the archive as the load for `run_time` (UTC).

    `files` is the output of `RawFolder.files`. The archive is partitioned by `load_date` and is the
    input to the quality, history and replay jobs. Records get sequential ids, and `fetched_at` is
    their file's modification time. A file that cannot be parsed yields one all-null record.
    """
    table = Table.open(files.sparkSession, archive_path)
    run_time = resolve_run_time(run_time)
    if table.has(commit_metadata):
        return table
    null_record = struct(
        *(lit(None).cast("string").alias(name) for name in spec.fields)
    )
    parsed_records = coalesce(
        parse_array_records("body", spec.fields),
        parse_object_array("body", f"struct<{spec.text_schema}>"),
        when(col("body").rlike(r"\S"), array(null_record)),
    )
    records_df, metrics = materialize_with_metrics(
        unpack_records(
            files.withColumn("records", parsed_records), ["modified_at", *FILE_KEY]
        ),
        count=count("*"),
        newest=greatest(
            F.max(unix_micros("modified_at")), lit(table.marks.get(FILE_WATERMARK_KEY))
        ),
    )
    if table.exists and not metrics["count"]:
        return table

    last_id = table.marks.get(LAST_RECORD_ID_KEY, 0)
    load_df = add_row_numbers_in_file_order(records_df, [], "_number").select(
        (col("_number") + last_id).alias("record_id"),
        "feed_id",
        lit(run_time.date()).alias("load_date"),
        "page",
        col("modified_at").alias("fetched_at"),
        lit(run_time).alias("landed_at"),
        *spec.fields,
    )
    watermarks = {
        FILE_WATERMARK_KEY: metrics["newest"],
        LAST_RECORD_ID_KEY: last_id + metrics["count"],
    }
    # All rows go to one table partition, so no shuffle is needed to limit the file count.
    return table.append(
        load_df,
        {**watermarks, **(commit_metadata or {})},
        ["load_date"],
        rebalance=False,
    )


def archive_new_files(
    files: DataFrame,
    archive_path: str,
    run_time: datetime | None = None,
    spec: DatasetSpec = BREWERIES,
) -> Table:
    """Run `archive_files` on files newer than the watermark. Call this after extraction finishes."""
    watermark = Table.open(files.sparkSession, archive_path).marks.get(
        FILE_WATERMARK_KEY
    )
    if watermark is not None:
        files = files.filter(col("modified_at") > timestamp_micros(lit(watermark)))
    return archive_files(files, archive_path, run_time, spec)
