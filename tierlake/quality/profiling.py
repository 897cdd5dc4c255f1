"""Raw data profiling: column statistics, schema drift and duplicate ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    from_json,
    isnotnull,
    length,
    lit,
    map_keys,
    map_values,
    reverse,
    struct,
    trim,
    when,
)

from tierlake.breweries import BREWERIES
from tierlake.functions.documents import parse_array_elements, outline, infer_json_type
from tierlake.functions.text import concat_matching_names, trimmed_or_null
from tierlake.functions.utc import utc_date
from tierlake.operators.ranking import deduplicate_by_key
from tierlake.sources.archive import deduplicate_records, filter_duplicate_keys
from tierlake.sources.feeds import PAGE_KEY, ok_body
from tierlake.spec import DatasetSpec


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute null, padded and distinct counts, lengths and the mode of each string column.

    Rows are pre-aggregated by value, so every statistic is exact and skewed values add no cost.
    """
    value, frequency = col("value"), col("count")
    non_null_frequency = when(value.isNotNull(), frequency)
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rank"), value))
    )
    return (
        df.unpivot(list(by), list(columns), "field_name", "value")
        .groupBy(*by, "field_name", "value")
        .count()
        .groupBy(*by, "field_name")
        .agg(
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(value != trim(value), frequency).otherwise(0)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            (F.sum(length(value) * frequency) / F.sum(non_null_frequency)).alias(
                "mean_length"
            ),
            most_frequent["value"].alias("top_value"),
            coalesce(F.max(non_null_frequency), lit(0)).alias("top_count"),
        )
    )


def detect_schema_drift(pages: DataFrame, spec: DatasetSpec = BREWERIES) -> DataFrame:
    """Compare each day's observed top-level fields and JSON types with the declared schema.

    Records are pre-aggregated by JSON structure (`outline`), which has low cardinality, so only the
    distinct structures are exploded into fields.
    """
    responses = pages.select(*PAGE_KEY, "fetched_at", outline(ok_body()).alias("body"))
    field_map = from_json("outline", "map<string, string>")
    outline_counts = (
        deduplicate_by_key(responses, PAGE_KEY)
        .withColumn("outline", explode(parse_array_elements("body")))
        .filter(col("outline").startswith("{"))
        .groupBy(utc_date("fetched_at").alias("fetch_date"), "outline")
        .count()
        .withColumns({"names": map_keys(field_map), "values": map_values(field_map)})
    )
    field_name = col("field_name")
    observed_type = col("json_type")
    position_from_end = array_position(reverse("names"), field_name).cast("int")
    last_type = infer_json_type(element_at("values", -position_from_end))
    numeric_fields = [
        field
        for field, declared_type in spec.fields.items()
        if declared_type != "string"
    ]
    drift_status = (
        when(~field_name.isin(*spec.fields), "new_field")
        .when(observed_type.isin("null", "absent"), "no_value")
        .when(
            observed_type
            == when(field_name.isin(numeric_fields), "number").otherwise("string"),
            "as_declared",
        )
        .otherwise("other_type")
    )
    all_field_names = array_union("names", lit(list(spec.fields)))
    return (
        outline_counts.withColumn("field_name", explode(all_field_names))
        .withColumn(
            "json_type", when(position_from_end > 0, last_type).otherwise("absent")
        )
        .groupBy("fetch_date", "field_name", "json_type")
        .agg(F.sum("count").alias("record_count"))
        .withColumn("verdict", drift_status)
    )


def _has_multiple_values(column: Column) -> Column:
    """Return whether a group has more than one distinct value, counting null as a value."""
    return F.min(struct(column)) != F.max(struct(column))


def explain_duplicate_ids(
    records: DataFrame, spec: DatasetSpec = BREWERIES
) -> DataFrame:
    """Classify each id duplicated within a load and list the fields whose values conflict."""
    key_columns = ["load_date", "_id"]
    records_with_id = records.withColumn("_id", trimmed_or_null("id")).filter(
        isnotnull("_id")
    )
    duplicates = deduplicate_records(
        filter_duplicate_keys(records_with_id, key_columns),
        *key_columns,
        "feed_id",
        *spec.fields
    )
    differing_fields = concat_matching_names(
        {name: _has_multiple_values(trim(name)) for name in spec.fields}
    )
    summary = duplicates.groupBy("load_date", col("_id").alias("id")).agg(
        count("*").alias("record_count"),
        count_distinct("feed_id").alias("feed_count"),
        _has_multiple_values(struct(*spec.fields)).alias("varies"),
        differing_fields.alias("differing_fields"),
    )
    duplicate_kind = (
        when(isnotnull("differing_fields"), "conflict")
        .when(col("varies"), "padding")
        .otherwise("exact")
    )
    count_columns = ["record_count", "feed_count"]
    return summary.select(
        "load_date",
        "id",
        *count_columns,
        duplicate_kind.alias("kind"),
        "differing_fields"
    )
