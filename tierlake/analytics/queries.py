"""Named analytics queries. `sf_dir` is the directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.analytics import duplicates, estimates, geography, history, summaries
from tierlake.scratch import create_scratch_folder
from tierlake.sources.exports import read_export
from tierlake.sources.tables import write_table

NEARLY_UNIQUE_FIELDS = ("name", "address_1", "postal_code", "phone", "website_url")


def load_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listings added, removed or changed in each load, with the changed columns."""
    return history.build_change_feed(read_export(spark, sf_dir, "raw_breweries"))


def listing_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back the SCD Type 2 table of listing versions and their validity dates."""
    versions = history.build_version_history(
        read_export(spark, sf_dir, "raw_breweries")
    )
    return write_table(versions, create_scratch_folder(spark)).read()


def listing_best_known_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each listing, with missing values forward-filled."""
    return history.get_last_known_values(read_export(spark, sf_dir, "raw_breweries"))


def listing_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's first and last seen dates and its status: listed, missing or gone."""
    return history.summarize_presence(read_export(spark, sf_dir, "raw_breweries"))


def type_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count listing transitions between brewery types."""
    transitions = history.count_transitions(
        read_export(spark, sf_dir, "raw_breweries"), "brewery_type"
    )
    column_mapping = {
        "from_value": "from_type",
        "to_value": "to_type",
        "key_count": "listing_count",
    }
    return transitions.withColumnsRenamed(column_mapping)


def summary_location_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count breweries by type at city, state, country and world level."""
    return summaries.build_location_rollup(
        read_export(spark, sf_dir, "stored_breweries")
    )


def summary_type_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's counts by main type, most common type and share of the world total."""
    return summaries.summarize_type_mix(read_export(spark, sf_dir, "stored_breweries"))


def top_cities_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five cities with the most breweries in each country."""
    return summaries.get_top_cities(read_export(spark, sf_dir, "stored_breweries"))


def nearest_breweries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three nearest neighbours within 25 km of each geolocated brewery."""
    return geography.find_nearest_listings(
        read_export(spark, sf_dir, "stored_breweries")
    )


def brewery_districts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster breweries into dense districts using a 500 m radius."""
    return geography.cluster_districts(read_export(spark, sf_dir, "stored_breweries"))


def duplicate_listing_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of ids in the same city with identical or nearly identical names."""
    return duplicates.find_similar_name_pairs(
        read_export(spark, sf_dir, "stored_breweries")
    )


def linked_listing_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group listings connected by shared phone numbers and websites."""
    return duplicates.group_by_shared_contacts(
        read_export(spark, sf_dir, "stored_breweries")
    )


def approx_distinct_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct listings per type and country across all loads."""
    return estimates.estimate_distinct_listings(
        read_export(spark, sf_dir, "raw_breweries")
    )


def approx_running_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate cumulative distinct listings per country and load from stored daily sketches."""
    records = read_export(spark, sf_dir, "raw_breweries")
    sketch_table = estimates.store_load_sketches(records, create_scratch_folder(spark))
    return estimates.estimate_running_distinct(sketch_table.read())


def approx_landing_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of the fetch-to-landing delay per load."""
    return estimates.estimate_landing_delays(
        read_export(spark, sf_dir, "raw_breweries")
    )


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely placeholders: frequent values in fields that should be nearly unique."""
    records = read_export(spark, sf_dir, "raw_breweries")
    return estimates.find_frequent_values(records, NEARLY_UNIQUE_FIELDS)


def audit_sample_per_country(
    spark: SparkSession, sf_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of 20 listings per country for manual review."""
    return estimates.draw_audit_sample(
        read_export(spark, sf_dir, "stored_breweries"), seed=seed
    )
