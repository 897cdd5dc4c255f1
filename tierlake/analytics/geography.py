"""Geospatial analysis of breweries: nearest neighbours and density clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tierlake.functions.geo import is_valid_position
from tierlake.functions.text import has_text
from tierlake.operators.density import density_clusters
from tierlake.operators.grid import COORDINATE_COLUMNS
from tierlake.operators.neighbours import nearest_neighbours


def get_geolocated_listings(curated: DataFrame) -> DataFrame:
    """Return the smallest valid coordinate pair for each id, excluding the (0, 0) placeholder."""
    is_placeholder = (col("longitude") == 0) & (col("latitude") == 0)
    valid_df = curated.filter(
        has_text("id") & is_valid_position(*COORDINATE_COLUMNS) & ~is_placeholder
    )
    return (
        valid_df.groupBy("id")
        .agg(F.min(struct(*COORDINATE_COLUMNS)).alias("spot"))
        .select("id", "spot.*")
    )


def find_nearest_listings(
    curated: DataFrame, k: int = 3, max_distance_m: int = 25_000
) -> DataFrame:
    """Return the `k` nearest neighbours within `max_distance_m` of each geolocated brewery."""
    return nearest_neighbours(get_geolocated_listings(curated), k, max_distance_m)


def cluster_districts(
    curated: DataFrame, radius_m: int = 500, min_neighbours: int = 3
) -> DataFrame:
    """Cluster breweries within walking distance into dense districts, regardless of city name."""
    clusters = density_clusters(
        get_geolocated_listings(curated), radius_m, min_neighbours
    )
    return clusters.withColumnRenamed("cluster_id", "district_id")
