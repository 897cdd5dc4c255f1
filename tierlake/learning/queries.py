"""Named queries that run the models. `sf_dir` is the directory containing the exports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tierlake.learning import anomalies, matching, suggestions
from tierlake.sources.exports import read_export

TRAINING_CUTOFF = datetime(2024, 2, 15, tzinfo=UTC)


def predict_brewery_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the brewery type for each new or untyped listing."""
    return suggestions.suggest_types(
        read_export(spark, sf_dir, "stored_breweries"),
        read_export(spark, sf_dir, "raw_breweries"),
    )


def predict_missing_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the country for each listing that is new or has no recognized country."""
    export_names = ("stored_breweries", "raw_breweries", "countries")
    return suggestions.suggest_countries(
        *(read_export(spark, sf_dir, name) for name in export_names)
    )


def learn_duplicate_matcher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the match probability of candidate duplicates that are unlabelled or past the cutoff."""
    reviews = read_export(spark, sf_dir, "pair_reviews")
    curated = read_export(spark, sf_dir, "stored_breweries")
    return matching.score_reviews(reviews, curated, TRAINING_CUTOFF)


def learn_record_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the latest load's records by anomaly score relative to earlier loads."""
    return anomalies.rank_latest_load(read_export(spark, sf_dir, "raw_breweries"))
