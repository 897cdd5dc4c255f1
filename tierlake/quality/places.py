"""Location quality checks: misspelt country names and coordinate outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, lit, lower, struct, when

from tierlake.breweries import UNKNOWN
from tierlake.functions.geo import great_circle_m, is_valid_position
from tierlake.functions.text import has_text
from tierlake.operators.joins import lookup_join, semi_join
from tierlake.operators.quantiles import exact_percentiles
from tierlake.operators.similarity import find_similar_texts
from tierlake.scratch import materialize

_OUTER_WHITE_SPACE = " \t\N{NO-BREAK SPACE}"


def _normalize_country(column_name: str) -> Column:
    return lower(btrim(column_name, lit(_OUTER_WHITE_SPACE)))


def find_misspelt_countries(
    curated: DataFrame, countries: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unrecognized country name with its row count and closest known match, if any."""
    unmatched_countries = materialize(
        curated.filter(col("country") != UNKNOWN)
        .groupBy("country")
        .agg(count("*").alias("row_count"))
        .join(countries, "country", "left_anti")
        .withColumn("text", _normalize_country("country"))
    )
    known_countries = countries.groupBy(
        _normalize_country("country").alias("other_text")
    ).agg(F.min("country").alias("suggested_country"))
    best_matches = (
        find_similar_texts(
            unmatched_countries,
            known_countries.withColumnRenamed("other_text", "text"),
            max_edits,
        )
        .join(known_countries, "other_text")
        .groupBy("text")
        .agg(F.min(struct("edit_distance", "suggested_country")).alias("best"))
    )
    return unmatched_countries.join(best_matches, "text", "left").select(
        "country", "row_count", "best.suggested_country", "best.edit_distance"
    )


def find_misplaced_listings(
    curated: DataFrame, max_distance_km: float = 50.0, min_points: int = 5
) -> DataFrame:
    """Return listings far from their city's median coordinates, with the likely `cause`."""
    city_key = ["country", "city"]
    lon, lat = col("longitude"), col("latitude")
    points = materialize(
        curated.filter(has_text("id") & has_text("country") & has_text("city"))
        .filter(is_valid_position(lon, lat))
        .select("id", *city_key, "longitude", "latitude")
        .distinct()
    )
    eligible_cities = (
        points.groupBy(*city_key).count().filter(col("count") >= min_points)
    )
    median_specs = {"centre_east": ("longitude", 50), "centre_north": ("latitude", 50)}
    city_centres = exact_percentiles(
        semi_join(points, eligible_cities, city_key), city_key, median_specs
    )

    def km_from_centre(longitude: Column, latitude: Column) -> Column:
        return great_circle_m(longitude, latitude, "centre_east", "centre_north") / 1000

    is_swapped = is_valid_position(lat, lon) & (
        km_from_centre(lat, lon) <= max_distance_km
    )
    cause = (
        when((lon == 0) & (lat == 0), "zero")
        .when(is_swapped, "swapped")
        .when(km_from_centre(-lon, lat) <= max_distance_km, "sign")
        .otherwise("other")
    )
    return (
        lookup_join(points, city_centres, city_key, "inner")
        .withColumn("distance_km", km_from_centre(lon, lat))
        .filter(col("distance_km") > max_distance_km)
        .select(*points.columns, "distance_km", cause.alias("cause"))
    )
