"""Entity resolution job that deduplicates listings with different ids into one row per place."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc

from tierlake.analytics.duplicates import build_same_place_edges
from tierlake.breweries import BREWERIES
from tierlake.functions.text import has_text
from tierlake.operators.components import connected_components
from tierlake.operators.joins import lookup_join
from tierlake.operators.ranking import top_n_per_group
from tierlake.plans.summarize import compute_summary
from tierlake.scratch import materialize, scratch_scope
from tierlake.sources.tables import Table


@scratch_scope()
def consolidate_listings(
    curated: DataFrame, reviews: DataFrame, places_path: str
) -> Table:
    """Write the places table, with one row per connected component of `build_same_place_edges`.

    Each place keeps its most recently updated row, with ties broken by the smallest column values,
    and its number of ids in `listing_count`. The side table `id_map` maps each `id` to its
    `place_id`, and `counts` holds the summary of the places. Rows without an id are excluded.
    """
    listings = curated.filter(has_text("id"))
    components = connected_components(build_same_place_edges(listings, reviews)).toDF(
        "id", "place"
    )
    members = lookup_join(listings.select("id").distinct(), components, ["id"])
    members = materialize(members.withColumn("place", coalesce("place", "id")))

    survivorship_order = [
        desc(BREWERIES.stamp),
        *map(asc_nulls_last, BREWERIES.column_names),
    ]
    canonical_listings = top_n_per_group(
        lookup_join(listings, members, ["id"]),
        ["place"],
        survivorship_order,
        1,
        "_rank",
    )
    listing_counts = members.groupBy("place").agg(count("*").alias("listing_count"))
    places = materialize(
        lookup_join(canonical_listings.drop("_rank"), listing_counts, ["place"])
    )

    table = Table.open(curated.sparkSession, places_path)
    table = table.replace(places.drop("place"), BREWERIES.partition_by)
    canonical_ids = places.select("place", col("id").alias("place_id"))
    table.side("id_map").replace(
        lookup_join(members, canonical_ids, ["place"]).drop("place")
    )
    table.side("counts").replace(compute_summary(table.read()))
    return table
