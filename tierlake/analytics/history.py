"""Reconstruct from archived loads the listing history that the upsert overwrites.

Records are first deduplicated to one per id and load. A window partitioned by id therefore holds
at most one row per load, however many records that id has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tierlake.breweries import BREWERIES
from tierlake.functions.geo import is_valid_position
from tierlake.functions.text import (
    decimal_number,
    has_text,
    concat_matching_names,
    trimmed_or_null,
)
from tierlake.operators.cleaning import clean
from tierlake.sources.archive import (
    RECENCY_COLUMNS,
    date_array,
    distinct_dates,
    has_key,
    load_snapshots,
)
from tierlake.spec import DatasetSpec

RECOVERED_FIELDS = (
    "name",
    "brewery_type",
    "postal_code",
    "country",
    "phone",
    "website_url",
)


def _history_window(spec: DatasetSpec):
    return Window.partitionBy(*spec.keys).orderBy("load_date")


def build_change_feed(records: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Return the keys added, removed or changed in each load relative to the previous load."""
    load_dates = date_array(distinct_dates(records))
    load_index = array_position(load_dates, col("load_date")).cast("int") - 1
    previous_load = get(load_dates, load_index - 1)
    next_load = get(load_dates, load_index + 1)
    snapshots = load_snapshots(records, spec).withColumns(
        {
            "previous": lag(struct("load_date", *spec.value_names)).over(
                _history_window(spec)
            ),
            "next_seen": lead("load_date").over(_history_window(spec)),
        }
    )
    previous = col("previous")
    diff_expr = concat_matching_names(
        {c: ~col(c).eqNullSafe(previous[c]) for c in spec.value_names}
    )

    def build_event(
        load_date: Column, change_kind: str, changed_fields: Column | None = None
    ) -> Column:
        changed_fields = (
            lit(None).cast("string") if changed_fields is None else changed_fields
        )
        return struct(
            load_date.alias("load_date"),
            lit(change_kind).alias("change_kind"),
            changed_fields.alias("changed_fields"),
        )

    is_added = previous_load.isNotNull() & ~previous["load_date"].eqNullSafe(
        previous_load
    )
    current_load = col("load_date")
    changed_fields = col("differing")
    events = array(
        when(is_added, build_event(current_load, "added")).when(
            previous.isNotNull() & changed_fields.isNotNull(),
            build_event(current_load, "changed", changed_fields),
        ),
        when(
            ~col("next_seen").eqNullSafe(next_load), build_event(next_load, "removed")
        ),
    )
    return (
        snapshots.withColumn("differing", diff_expr)
        .select(*spec.keys, inline(events))
        .filter(isnotnull("change_kind"))
        .select("load_date", *spec.keys, "change_kind", "changed_fields")
    )


def build_version_history(
    records: DataFrame, spec: DatasetSpec = BREWERIES
) -> DataFrame:
    """Build an SCD Type 2 history. Each version is valid from its first load until the next version."""
    window = _history_window(spec)
    values = struct(*spec.value_names)
    return (
        load_snapshots(records, spec)
        .withColumn("is_new", ~values.eqNullSafe(lag(values).over(window)))
        .filter("is_new")
        .select(
            *spec.keys,
            row_number().over(window).alias("version_no"),
            col("load_date").alias("valid_from"),
            lead("load_date").over(window).alias("valid_to"),
            *spec.value_names,
        )
    )


def count_transitions(
    records: DataFrame, column: str, spec: DatasetSpec = BREWERIES
) -> DataFrame:
    """Count each value-to-value transition of `column`, skipping loads where it is null or empty."""
    transitions = (
        load_snapshots(records, spec, [column])
        .filter(has_text(column))
        .withColumn("from_value", lag(column).over(_history_window(spec)))
        .filter(col("from_value") != col(column))
        .groupBy("from_value", col(column).alias("to_value"))
        .agg(
            count("*").alias("transition_count"),
            count_distinct(*spec.keys).alias("key_count"),
        )
    )
    from_total = F.sum("transition_count").over(Window.partitionBy("from_value"))
    return transitions.withColumn("from_share", col("transition_count") / from_total)


def summarize_presence(
    records: DataFrame, grace_loads: int = 2, spec: DatasetSpec = BREWERIES
) -> DataFrame:
    """Summarize when each key was seen. It is `gone` if last seen more than `grace_loads` loads ago."""
    load_dates = distinct_dates(records)
    loads = date_array(load_dates)
    seen = col("seen")
    load_number = array_position(loads, col("load_date")).cast("int")
    gaps = transform(
        seen, lambda load_no, i: load_no - coalesce(get(seen, i - 1) + 1, load_no)
    )
    loads_since = len(load_dates) - array_max(seen)
    status = (
        when(loads_since == 0, "listed")
        .when(loads_since <= grace_loads, "missing")
        .otherwise("gone")
    )
    return (
        clean(records, spec, keep=["load_date"])
        .filter(has_key(spec))
        .groupBy(*spec.keys)
        .agg(sort_array(collect_set(load_number)).alias("seen"))
        .select(
            *spec.keys,
            element_at(loads, array_min(seen)).alias("first_seen"),
            element_at(loads, array_max(seen)).alias("last_seen"),
            size(seen).alias("loads_seen"),
            array_max(gaps).alias("longest_gap"),
            loads_since.alias("loads_since"),
            status.alias("status"),
        )
    )


def get_last_known_values(records: DataFrame) -> DataFrame:
    """Return the latest valid value of each field per id, and how many came from older records."""
    position = struct(
        *(decimal_number(name).alias(name) for name in ("longitude", "latitude"))
    )
    cleaned = (
        records.withColumn("position", position)
        .select(
            struct(*RECENCY_COLUMNS).alias("recency"),
            *(trimmed_or_null(name).alias(name) for name in ("id", *RECOVERED_FIELDS)),
            when(
                is_valid_position("position.longitude", "position.latitude"),
                col("position"),
            ),
        )
        .toDF("recency", "id", *RECOVERED_FIELDS, "position")
        .filter(isnotnull("id"))
    )
    columns = [*RECOVERED_FIELDS, "position"]
    last_known = [
        F.max(when(isnotnull(c), struct("recency", c))).alias(c) for c in columns
    ]
    recovered_flags = [
        when(col(c)["recency"] < col("recency"), 1).otherwise(0) for c in columns
    ]
    return (
        cleaned.groupBy("id")
        .agg(F.max("recency").alias("recency"), *last_known)
        .select(
            "id",
            *(col(name)[name].alias(name) for name in RECOVERED_FIELDS),
            "position.position.*",
            sum(recovered_flags).alias("recovered_count"),
        )
    )
