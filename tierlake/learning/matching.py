"""Entity matching: learn from manually labelled pairs whether two listings are the same place."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    exp,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

from tierlake.breweries import BREWERIES, UNKNOWN
from tierlake.functions.geo import great_circle_m, is_valid_position
from tierlake.functions.text import empty_as_null, phone_key, site_key, trimmed_or_null
from tierlake.functions.utc import resolve_run_time
from tierlake.operators.joins import lookup_join, semi_join
from tierlake.operators.ranking import latest_by_key
from tierlake.scratch import materialize

_EXACT_MATCH_FIELDS = (
    "house_number",
    "city",
    "postal_code",
    "country",
    "phone",
    "site",
    "type",
)


def _normalized_profile() -> Column:
    """Build a struct of a listing's fields, normalized for comparison."""

    def normalize_text(name: str) -> Column:
        return trimmed_or_null(regexp_replace(lower(name), r"[^\p{L}\p{M}\p{N}]+", " "))

    coordinate_cols = ["longitude", "latitude"]
    has_location = is_valid_position(*coordinate_cols) & (
        (col("longitude") != 0) | (col("latitude") != 0)
    )
    fields = {
        **{
            name: normalize_text(name)
            for name in ("name", "address", "city", "postal_code")
        },
        "house_number": empty_as_null(regexp_extract("address", "[0-9]+", 0)),
        "country": when(col("country") != UNKNOWN, normalize_text("country")),
        "type": normalize_text("brewery_type"),
        "phone": phone_key("phone"),
        "site": site_key("website_url"),
        **{name: when(has_location, col(name)) for name in coordinate_cols},
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _jaccard_similarity(a: Column, b: Column) -> Column:
    return array_size(array_intersect(a, b)) / array_size(array_union(a, b))


def trigram_similarity(a: Column, b: Column) -> Column:
    """Compute the Jaccard similarity of two full strings' character trigrams in linear time."""

    def trigrams(text: Column) -> Column:
        padded = concat(lit("  "), text, lit(" "))
        return regexp_extract_all(padded, lit("(?s)(?=(...))."))

    return _jaccard_similarity(trigrams(a), trigrams(b))


def _similarity_features(a: Column, b: Column) -> Column:
    """Compute similarity features for two profiles, scaled to [-1, 1], with 0 for missing values.

    All metrics are symmetric, so swapping the profiles does not change the score.
    """

    def char_similarity(name: str) -> Column:
        return trigram_similarity(a[name], b[name])

    def token_similarity(name: str) -> Column:
        return _jaccard_similarity(split(a[name], " "), split(b[name], " "))

    distance_m = great_circle_m(
        a["longitude"], a["latitude"], b["longitude"], b["latitude"]
    )
    similarities = [
        *(
            metric(name)
            for name in ("name", "address")
            for metric in (char_similarity, token_similarity)
        ),
        *((a[name] == b[name]).cast("double") for name in _EXACT_MATCH_FIELDS),
        *(exp(-distance_m / scale) for scale in (100, 10_000)),
    ]
    return array(
        *(coalesce(2 * similarity - 1, lit(0.0)) for similarity in similarities)
    )


def score_reviews(
    reviews: DataFrame, curated: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on labelled reviews queued before `train_before` and score all remaining reviews.

    The model is a logistic regression over pairwise similarity features. Curated rows are
    deduplicated by id, keeping the row with the latest timestamp.
    """
    review_listing_ids = reviews.select(
        explode(array("left_id", "right_id")).alias("id")
    )
    listings_df = semi_join(curated, review_listing_ids, ["id"]).withColumn(
        "profile", _normalized_profile()
    )
    order_cols = [BREWERIES.stamp, "profile"]
    profiles_df = latest_by_key(
        listings_df.select("id", *order_cols), ["id"], order_cols
    ).select("id", "profile")
    profiles_df = materialize(profiles_df)
    for side in ("left", "right"):
        reviews = lookup_join(
            reviews, profiles_df.toDF(f"{side}_id", side), [f"{side}_id"]
        )

    is_training_example = isnotnull("same_place") & (
        col("queued_at") < resolve_run_time(train_before)
    )
    pairs_df = materialize(
        reviews.select(
            "review_id",
            "same_place",
            is_training_example.alias("is_example"),
            _similarity_features(col("left"), col("right")).alias("evidence"),
        )
    )
    training_df = pairs_df.filter("is_example").select(
        array_to_vector("evidence").alias("features"),
        col("same_place").cast("double").alias("label"),
    )
    scoring_df = pairs_df.filter("NOT is_example")

    num_classes, base_rate = training_df.agg(
        count_distinct("label"), avg("label")
    ).first()
    if num_classes < 2:
        score = lit(base_rate or 0.0)
    else:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df)
        weights = model.coefficients.toArray().tolist()
        terms = (col("evidence")[i] * weight for i, weight in enumerate(weights))
        score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return scoring_df.select(
        "review_id", "same_place", score.alias("match_score")
    ).withColumn("predicted_same", col("match_score") >= 0.5)
