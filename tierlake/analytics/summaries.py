"""Aggregate reports on the curated table, beyond the stored counts per type and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tierlake.functions.text import empty_as_null, has_text
from tierlake.operators.joins import lookup_join
from tierlake.operators.ranking import top_n_per_group

MAIN_TYPES = ("micro", "brewpub", "planning", "closed")
LOCATION_COLUMNS = ["country", "state", "city"]


def build_location_rollup(curated: DataFrame) -> DataFrame:
    """Count rows and distinct ids, per type and overall, at city, state, country and world level.

    An id with a single row is distinct in every grouping, so only duplicated ids are carried through
    the eight grouping sets. All other ids are pre-aggregated to one count per city and type.
    """
    duplicate_ids = curated.groupBy("id").count().filter(col("count") > 1)
    pre_aggregated = (
        lookup_join(
            curated, duplicate_ids.select("id", col("id").alias("repeated_id")), ["id"]
        )
        .groupBy(*LOCATION_COLUMNS, "brewery_type", "repeated_id")
        .agg(count("id").alias("rows"))
    )
    grouping_sets = [
        [*LOCATION_COLUMNS[:depth], *by_type]
        for depth in range(4)
        for by_type in (["brewery_type"], [])
    ]
    level = coalesce(
        *(when(grouping(name) == 0, name) for name in reversed(LOCATION_COLUMNS)),
        lit("world"),
    )
    unique_id_count = F.sum(when(isnull("repeated_id"), col("rows")).otherwise(0))
    return (
        pre_aggregated.groupingSets(grouping_sets, *LOCATION_COLUMNS, "brewery_type")
        .agg(
            level.alias("place_level"),
            (grouping("brewery_type") == 1).alias("all_types"),
            F.sum("rows").alias("brewery_count"),
            (unique_id_count + count_distinct("repeated_id")).alias("distinct_ids"),
        )
        .select(
            "place_level",
            *LOCATION_COLUMNS,
            "all_types",
            "brewery_type",
            "brewery_count",
            "distinct_ids",
        )
    )


def summarize_type_mix(curated: DataFrame) -> DataFrame:
    """Return each country's counts by main type, most common type and share of the world total."""
    listings = curated.filter(isnotnull("id"))
    brewery_type = col("kind")
    row_count = col("count")

    def count_where(condition, name: str):
        return F.sum(when(condition, row_count).otherwise(0)).alias(f"{name}_count")

    top_type = F.min(
        when(brewery_type.isNotNull(), struct((-row_count).alias("rank"), brewery_type))
    )["kind"]
    return (
        listings.groupBy("country", empty_as_null("brewery_type").alias("kind"))
        .count()
        .groupBy("country")
        .agg(
            F.sum(row_count).alias("brewery_count"),
            *(count_where(brewery_type == name, name) for name in MAIN_TYPES),
            count_where(brewery_type.isNull(), "untyped"),
            count_where(~brewery_type.isin(*MAIN_TYPES), "other"),
            top_type.alias("leading_type"),
        )
        .withColumn(
            "world_share", col("brewery_count") / listings.agg(count("*")).scalar()
        )
    )


def get_top_cities(curated: DataFrame, limit: int = 5) -> DataFrame:
    """Return each country's top cities by distinct id count, with their share of the country total."""
    city_counts = (
        curated.filter(has_text("id") & has_text("country") & has_text("city"))
        .groupBy(*LOCATION_COLUMNS)
        .agg(count_distinct("id").alias("brewery_count"))
    )
    country_totals = city_counts.groupBy("country").agg(
        F.sum("brewery_count").alias("total")
    )
    order_by = [desc("brewery_count"), "city", asc_nulls_last("state")]
    share = (col("brewery_count") / col("total")).alias("country_share")
    return (
        top_n_per_group(city_counts, ["country"], order_by, limit, "city_rank")
        .join(country_totals, "country")
        .select("country", "city_rank", "state", "city", "brewery_count", share)
    )
