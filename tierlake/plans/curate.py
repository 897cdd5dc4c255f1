"""Jobs that load raw files into the curated table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    timestamp_micros,
    unix_micros,
    when,
)

from tierlake.breweries import BREWERIES
from tierlake.functions.conditions import any_of
from tierlake.functions.documents import parse_array_elements, parse_array_records
from tierlake.functions.text import decimal_number, trimmed_or_null
from tierlake.operators.cleaning import clean_distinct, coerce_fields, add_run_timestamp
from tierlake.operators.merge import replace_by_keys, add_missing_columns
from tierlake.scratch import materialize, scratch_scope
from tierlake.sources.archive import latest_records
from tierlake.sources.feeds import unpack_records
from tierlake.sources.raw_folder import FILE_KEY, ParseMode, RawFolder
from tierlake.sources.tables import Audit, CommitMetadata, Table
from tierlake.sources.upserts import (
    OnConflict,
    create_or_upsert,
    upsert_affected_partitions,
)
from tierlake.spec import DatasetSpec

# Sort columns that order raw records from oldest to newest.
FILE_ORDER = ["modified_at", *FILE_KEY, "element_no"]


def raw_to_curated(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    at: datetime | None = None,
    spec: DatasetSpec = BREWERIES,
    *,
    mode: ParseMode = "PERMISSIVE",
    on_conflict: OnConflict = "set_aside",
    null_safe: bool = False,
    marks: CommitMetadata | None = None,
    audit: Audit | None = None,
) -> Table:
    """Deduplicate and clean the raw records, then upsert them into the curated table.

    The table is created if it does not exist. Every inserted or matched row gets the timestamp `at`
    (default: now), even if its values are unchanged. See `read_json` for `mode` and
    `create_or_upsert` for the other options.
    """
    records = RawFolder(spark, raw_path).records(spec.text_schema, mode)
    source_df = add_run_timestamp(clean_distinct(records, spec), spec.stamp, at)
    return create_or_upsert(
        source_df,
        curated_path,
        spec.keys,
        spec.partition_by,
        on_conflict=on_conflict,
        null_safe=null_safe,
        marks=marks,
        audit=audit,
        layout=spec.curated_layout,
    )


def _read_latest_records(
    files: DataFrame, spec: DatasetSpec, field_types: Mapping[str, str]
) -> DataFrame:
    """Return the latest cleaned record per key, skipping files that are not valid JSON arrays."""
    parsed_df = files.withColumn(
        "records", parse_array_records("body", spec.fields, field_types)
    )
    records = unpack_records(parsed_df, ["modified_at", *FILE_KEY])
    return latest_records(records, spec, order=FILE_ORDER)


@scratch_scope()
def curate_changed_files(
    files: DataFrame, curated_path: str, spec: DatasetSpec = BREWERIES
) -> Table:
    """Incrementally load the files modified after the curated table's latest timestamp.

    `files` has the schema returned by `RawFolder.files`. Files are selected by modification time
    rather than name, so overwritten pages are reprocessed. Each row's timestamp is the
    modification time of its source file.
    """
    table = Table.open(files.sparkSession, curated_path)
    watermark = (
        table.read().agg(unix_micros(F.max(spec.stamp))).first()[0]
        if table.exists
        else None
    )
    if watermark is not None:
        files = files.filter(col("modified_at") > timestamp_micros(lit(watermark)))
    timestamp_col = col("modified_at").alias(spec.stamp)
    changes_df = _read_latest_records(files, spec, {}).select(
        *spec.column_names, timestamp_col
    )
    if not table.exists:
        return table.replace(changes_df, spec.partition_by, layout=spec.curated_layout)
    changes_df = materialize(changes_df)
    return upsert_affected_partitions(
        table, changes_df, spec.keys, layout=spec.curated_layout
    )


@scratch_scope()
def curate_with_new_fields(
    files: DataFrame,
    curated_path: str,
    new_fields: Mapping[str, str],
    at: datetime | None = None,
    spec: DatasetSpec = BREWERIES,
    *,
    allow_widening: bool = False,
) -> Table:
    """Merge the latest record per key, including fields newly added to the feeds.

    `new_fields` maps field names to data types; JSON values of any other type become null. If the
    table lacks these columns, the merge raises `SchemaMismatchError` unless `allow_widening`
    enables schema evolution, in which case they are null in unmatched target rows.
    """
    for name, data_type in new_fields.items():
        spec = spec.with_field(name, data_type)
    latest_df = _read_latest_records(files, spec, new_fields).select(*spec.column_names)
    source_df = add_run_timestamp(latest_df, spec.stamp, at)
    table = Table.open(files.sparkSession, curated_path)
    target_df = table.read_or_empty(source_df)
    if allow_widening:
        target_df = add_missing_columns(target_df, source_df)
    merged_df = replace_by_keys(target_df, materialize(source_df), spec.keys)
    return table.replace(merged_df, spec.partition_by, layout=spec.curated_layout)


def validate_file_records(files: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Validate each array element separately, so one invalid record does not fail the whole page.

    Each row has its source location (`feed_id`, `page`, `element_no`) and the typed raw fields.
    Rejected rows also have a `reason` and the raw `content`. A file that is not a JSON array
    produces a single row with `element_no` 0.
    """
    zipped_elements = arrays_zip(
        parse_array_elements("body").alias("text"),
        parse_array_records("body", spec.fields).alias("record"),
    )
    elements_df = (
        files.select(*FILE_KEY, "body", zipped_elements.alias("parts"))
        .select(*FILE_KEY, "parts", when(isnull("parts"), col("body")).alias("broken"))
        .select(*FILE_KEY, "broken", posexplode_outer("parts").alias("index", "part"))
        .filter(isnotnull("broken") | isnotnull("index"))
    )
    record = col("part.record")
    numeric_cols = [
        record[name] for name, data_type in spec.fields.items() if data_type == "double"
    ]
    parse_failures = [
        trimmed_or_null(c).isNotNull() & decimal_number(c).isNull()
        for c in numeric_cols
    ]
    reason = (
        when(isnull("index"), "bad_file")
        .when(record.isNull(), "not_object")
        .when(
            any_of(trimmed_or_null(record[key]).isNull() for key in spec.keys), "no_id"
        )
        .when(any_of(parse_failures), "bad_coordinate")
    )
    content = coalesce("broken", "part.text", lit("null"))
    validated_df = elements_df.withColumn("reason", reason).select(
        *FILE_KEY,
        coalesce(col("index") + 1, lit(0)).alias("element_no"),
        "reason",
        "part.record.*",
        when(isnotnull("reason"), content).alias("content"),
    )
    return coerce_fields(validated_df, spec)


def quarantine_bad_records(
    spark: SparkSession, raw_path: str, output_path: str, spec: DatasetSpec = BREWERIES
) -> Table:
    """Validate the raw records and write them partitioned by `outcome`: accepted or quarantined."""
    validated_df = validate_file_records(RawFolder(spark, raw_path).files(), spec)
    outcome = when(isnull("reason"), "accepted").otherwise("quarantined")
    classified_df = validated_df.withColumn("outcome", outcome)
    return Table.open(spark, output_path).replace(
        classified_df, ["outcome"], rebalance=False
    )
