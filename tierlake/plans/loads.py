"""Jobs that merge archived daily loads into the curated table using different merge strategies."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tierlake.breweries import BREWERIES
from tierlake.functions.text import empty_as_null, fill_default
from tierlake.functions.utc import at_hour
from tierlake.operators.cleaning import (
    clean,
    clean_distinct,
    coerce_fields,
    add_run_timestamp,
)
from tierlake.operators.joins import lookup_join
from tierlake.operators.merge import (
    SchemaMismatchError,
    replace_by_keys,
    require_same_columns,
    upsert_changed_rows,
    upsert_by_keys,
)
from tierlake.operators.ranking import top_n_per_group
from tierlake.operators.sieve import split_possible_matches
from tierlake.scratch import materialize, scratch_scope
from tierlake.sources.archive import (
    APPLIED_LOADS_KEY,
    CURATION_HOUR,
    RECENCY_COLUMNS,
    get_applied_loads,
    distinct_dates,
    has_key,
    latest_records,
    load_snapshots,
    filter_duplicate_keys,
)
from tierlake.sources.tables import CommitMetadata, Table
from tierlake.spec import DatasetSpec


def _overwrite_curated(
    table: Table,
    df: DataFrame,
    spec: DatasetSpec,
    metadata: CommitMetadata | None = None,
) -> Table:
    return table.replace(df, spec.partition_by, metadata, layout=spec.curated_layout)


def _add_load_timestamp(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    return df.select(
        *spec.column_names, at_hour("load_date", CURATION_HOUR).alias(spec.stamp)
    )


def _latest_with_run_timestamp(
    records: DataFrame, spec: DatasetSpec, run_time: datetime | None
) -> DataFrame:
    return materialize(
        add_run_timestamp(
            latest_records(records, spec).drop(*RECENCY_COLUMNS), spec.stamp, run_time
        )
    )


def _duplicate_keys_per_load(records: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the keys with multiple distinct records in one load, along with the record count."""
    key_cols = ["load_date", *spec.keys]
    cleaned_df = clean(
        coerce_fields(records, spec).withColumn("record", struct(*spec.fields)),
        spec,
        keep=["load_date", "record_id", "record"],
    )
    distinct_df = (
        filter_duplicate_keys(cleaned_df, key_cols)
        .select(*key_cols, "record")
        .distinct()
    )
    return (
        distinct_df.groupBy(*key_cols)
        .agg(count("*").alias("source_rows"))
        .filter("source_rows > 1")
    )


def merge_loads_strictly(
    records: DataFrame, curated_path: str, spec: DatasetSpec = BREWERIES
) -> tuple[dict[date, str], DataFrame]:
    """Merge loads in date order, rejecting any in which multiple source rows match one target key.

    A rejected load leaves the table unchanged and does not block later loads. Returns each load's
    status (`merged` or `failed`) and the conflicting keys of failed loads with their row counts.
    Raises `SchemaMismatchError` if the records do not supply every column of the table.
    """

    def prepare_load(load_date: date) -> DataFrame:
        load_records = records.filter(col("load_date") == load_date)
        return _add_load_timestamp(
            clean_distinct(load_records, spec, keep=["load_date"]), spec
        )

    if missing_fields := set(spec.fields) - set(records.columns):
        raise SchemaMismatchError(f"The records lack {sorted(missing_fields)}")
    table = Table.open(records.sparkSession, curated_path)
    empty_load = prepare_load(date.max)
    target_df = table.read_or_empty(empty_load)
    require_same_columns(target_df.schema, empty_load.schema)

    duplicate_keys = materialize(_duplicate_keys_per_load(records, spec))
    pending_dates, statuses, conflict_dfs = distinct_dates(records), {}, []
    # The target only changes when a load is merged, so check all pending loads in one pass.
    while True:
        pending_duplicates = duplicate_keys.filter(col("load_date").isin(pending_dates))
        candidates_df, _ = split_possible_matches(
            target_df, pending_duplicates, spec.keys
        )
        target_counts = candidates_df.groupBy(*spec.keys).agg(
            count("*").alias("target_rows")
        )
        conflicts_df = materialize(
            lookup_join(pending_duplicates, target_counts, spec.keys, "inner")
        )
        first_valid_date = min(
            {*pending_dates} - {*distinct_dates(conflicts_df)}, default=date.max
        )
        failed_dates = [
            load_date for load_date in pending_dates if load_date < first_valid_date
        ]
        statuses |= dict.fromkeys(failed_dates, "failed")
        conflict_dfs.append(conflicts_df.filter(col("load_date").isin(failed_dates)))
        if failed_dates == pending_dates:
            return statuses, reduce(DataFrame.union, conflict_dfs)
        load_date, *pending_dates = pending_dates[len(failed_dates) :]
        merged_df = upsert_by_keys(
            target_df, materialize(prepare_load(load_date)), spec.keys
        )
        table = _overwrite_curated(table, merged_df, spec)
        target_df, statuses[load_date] = table.read(), "merged"


@scratch_scope()
def merge_with_repairs(
    records: DataFrame,
    curated_path: str,
    run_time: datetime | None = None,
    spec: DatasetSpec = BREWERIES,
) -> Table:
    """Deduplicate the source and target, then merge them, leaving exactly one row per key.

    Blank source strings are treated as null. The source keeps its latest record per key, and the
    target keeps the row with the latest timestamp. Source and target rows with a missing key are
    appended to the `quarantine` side table, tagged with their `origin`.
    """
    spec = spec.with_blanks_as_null()
    source_df = _latest_with_run_timestamp(records, spec, run_time)
    table = Table.open(records.sparkSession, curated_path)
    existing_df = table.read_or_empty(source_df)

    missing_key_df = (
        clean(records, spec, keep=["record_id"]).filter(~has_key(spec)).distinct()
    )
    quarantine = table.side("quarantine")
    if quarantine.exists:
        missing_key_df = missing_key_df.join(
            quarantine.read().select("record_id"), "record_id", "left_anti"
        )
    rejected_df = missing_key_df.withColumn("origin", lit("source")).unionByName(
        existing_df.filter(~has_key(spec)).withColumn("origin", lit("stored")),
        allowMissingColumns=True,
    )
    quarantine.append(rejected_df, {"repair_of_version": table.version})

    dedup_order = [
        desc(spec.stamp),
        *(asc_nulls_last(name) for name in spec.value_names),
    ]
    string_cols = {
        name for name, data_type in existing_df.dtypes if data_type == "string"
    }
    defaults = {
        c.name: fill_default(
            empty_as_null(c.name) if c.name in string_cols else c.name, c.default
        )
        for c in spec.columns
        if c.default is not None
    }
    deduplicated_df = top_n_per_group(
        existing_df.filter(has_key(spec)), spec.keys, dedup_order, 1, "_rank"
    )
    target_df = deduplicated_df.drop("_rank").withColumns(defaults)
    return _overwrite_curated(
        table, replace_by_keys(target_df, source_df, spec.keys), spec
    )


@scratch_scope()
def replay_loads(
    records: DataFrame,
    curated_path: str,
    first: date = date.min,
    last: date = date.max,
    spec: DatasetSpec = BREWERIES,
) -> Table:
    """Backfill the table with unapplied loads dated from `first` to `last`, inclusive.

    Applying loads in order is equivalent to keeping each key's row from its latest load, so one
    merge handles any number of loads. The applied dates are committed with the data under the
    `applied_loads` metadata key. A late-arriving load does not overwrite newer applied loads.
    """
    table = Table.open(records.sparkSession, curated_path)
    applied_dates = get_applied_loads(table)
    pending_dates = {
        day for day in distinct_dates(records) if first <= day <= last
    } - applied_dates
    if not pending_dates:
        return table
    replay_dates = [
        day for day in applied_dates | pending_dates if day >= min(pending_dates)
    ]
    replay_df = records.filter(col("load_date").isin(replay_dates))
    is_single_load = len(replay_dates) == 1
    latest_df = latest_records(
        replay_df,
        spec,
        order=["load_date", *RECENCY_COLUMNS],
        few_repeats=is_single_load,
    )
    # Most rows of a single load are read directly from files, so materializing would not help.
    source_df = _add_load_timestamp(latest_df, spec)
    source_df = source_df if is_single_load else materialize(source_df)
    merged_df = replace_by_keys(table.read_or_empty(source_df), source_df, spec.keys)
    metadata = {APPLIED_LOADS_KEY: sorted(map(str, applied_dates | pending_dates))}
    return _overwrite_curated(table, merged_df, spec, metadata)


@scratch_scope()
def merge_changes_only(
    records: DataFrame,
    curated_path: str,
    run_time: datetime | None = None,
    spec: DatasetSpec = BREWERIES,
) -> Table:
    """Upsert the latest record per key, skipping rows whose values are unchanged.

    The timestamp therefore records the last change, and unchanged partitions are not rewritten.
    """
    source_df = _latest_with_run_timestamp(records, spec, run_time)
    table = Table.open(records.sparkSession, curated_path)
    if not table.exists:
        return _overwrite_curated(table, source_df, spec)
    partition_cols = [name for name in table.partition_by if name not in spec.keys]
    merged_df = materialize(
        upsert_changed_rows(
            table.read(), source_df, spec.keys, spec.value_names, partition_cols
        )
    )
    old_and_new_values = inline(array("previous", struct(*spec.keys, *partition_cols)))
    affected_partitions = table.partitions_of(
        merged_df.filter(isnotnull("previous")).select(old_and_new_values)
    )
    if not affected_partitions:
        return table
    replacement_df = table.within_partitions(
        merged_df.drop("previous"), affected_partitions
    )
    return table.replace_partitions(
        replacement_df, affected_partitions, layout=spec.curated_layout
    )


@scratch_scope()
def sync_with_deletes(
    records: DataFrame,
    curated_path: str,
    grace_loads: int = 3,
    spec: DatasetSpec = BREWERIES,
) -> Table:
    """Merge the latest load and delete rows absent from all of the last `grace_loads` loads.

    The grace period prevents a single failed page from deleting its listings. Deleted rows are
    appended to the `deleted` side table. If there are no loads, the table is left unchanged.
    """
    if grace_loads < 1:
        raise ValueError("At least the newest load must count")
    table = Table.open(records.sparkSession, curated_path)
    recent_dates = distinct_dates(records)[-grace_loads:]
    if not recent_dates:
        return table
    latest_snapshot = load_snapshots(
        records.filter(col("load_date") == recent_dates[-1]), spec
    )
    source_df = _add_load_timestamp(latest_snapshot, spec)
    last_seen_df = materialize(
        clean(
            records.filter(col("load_date") >= recent_dates[0]),
            spec,
            keep=["load_date"],
        )
        .filter(has_key(spec))
        .groupBy(*spec.keys)
        .agg(F.max("load_date").alias("last_seen"))
    )
    target_df = lookup_join(table.read_or_empty(source_df), last_seen_df, spec.keys)
    deleted_df = target_df.filter(isnull("last_seen")).drop("last_seen")
    table.side("deleted").append(
        deleted_df.withColumn("deleted_on", lit(recent_dates[-1])),
        {"sync_of_version": table.version},
    )
    retained_df = target_df.filter(col("last_seen") < recent_dates[-1]).drop(
        "last_seen"
    )
    return _overwrite_curated(table, retained_df.unionByName(source_df), spec)


def preview_merge(
    records: DataFrame, target_df: DataFrame, spec: DatasetSpec = BREWERIES
) -> DataFrame:
    """Dry-run a merge of the latest record per key and return its row counts per partition."""
    partition_cols = list(spec.partition_by)
    dtypes = dict(target_df.dtypes)
    partition_exprs = [
        (empty_as_null(c) if dtypes[c] == "string" else col(c)).alias(c)
        for c in partition_cols
    ]
    target_counts = target_df.groupBy(
        *spec.keys, struct(*partition_exprs).alias("old")
    ).agg(count("*").alias("rows"))
    latest_df = latest_records(records, spec, partition_cols)
    source_df = latest_df.select(*spec.keys, struct(*partition_cols).alias("new"))

    def build_effects(**partition_col_by_effect):
        return array(
            *(
                struct(col(partition_col).alias("place"), lit(effect).alias("effect"))
                for effect, partition_col in partition_col_by_effect.items()
            )
        )

    merge_effects = (
        when(isnull("old"), build_effects(inserted="new"))
        .when(isnull("new"), build_effects(kept="old"))
        .when(col("old") == col("new"), build_effects(updated="old"))
        .otherwise(build_effects(moved_out="old", moved_in="new"))
    )

    def sum_rows_where(condition):
        return F.sum(when(condition, col("rows")).otherwise(0))

    effect = col("effect")
    effect_names = ("kept", "updated", "moved_in", "moved_out", "inserted")
    return (
        target_counts.join(source_df, list(spec.keys), "full")
        .select(coalesce("rows", lit(1)).alias("rows"), inline(merge_effects))
        .select("place.*", "effect", "rows")
        .groupBy(*partition_cols)
        .agg(
            *(sum_rows_where(effect == name).alias(name) for name in effect_names),
            sum_rows_where(effect != "moved_out").alias("rows_after"),
        )
    )
