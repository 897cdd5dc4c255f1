"""Predict a listing's type or country using Naive Bayes trained on labelled curated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    explode,
    floor,
    inline,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    upper,
    when,
)

from tierlake.breweries import COMMON_TYPES
from tierlake.functions.geo import is_valid_position
from tierlake.functions.text import has_text, phone_key, to_format_mask
from tierlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    anti_join,
)
from tierlake.scratch import materialize, materialize_with_metrics
from tierlake.sources.archive import latest_records

# A feature needs about this many observations to carry as much weight as the prior. Rare name
# tokens are mostly place names that do not predict the type, but a rare city determines the country.
TYPE_SMOOTHING = 200.0
COUNTRY_SMOOTHING = 0.1


def _named_feature(name: str, value: Column) -> Column:
    return concat(lit(f"{name}="), value.cast("string"))


def geo_grid_cell(degrees: int) -> Column:
    """Return the row's cell in a grid of size `degrees`, or null for missing or invalid coordinates."""
    cell_indices = (floor(col(name) / degrees) for name in ("longitude", "latitude"))
    return when(
        is_valid_position("longitude", "latitude"), concat_ws(",", *cell_indices)
    )


def type_features() -> Column:
    """Build name tokens and field presence flags, since planned and closed breweries lack some fields."""
    name_tokens = regexp_extract_all(
        lower(coalesce("name", lit(""))), lit(r"\p{L}+"), 0
    )
    optional_cols = ("address", "phone", "website_url", "longitude")
    presence_flags = [
        _named_feature(name, has_text(col(name).cast("string")))
        for name in optional_cols
    ]
    return concat(name_tokens, array(*presence_flags))


def country_features() -> Column:
    """Build features from a listing's location, phone prefix and postal code format."""
    features = {
        "state": lower("state"),
        "city": lower("city"),
        "dialling": substring(phone_key("phone"), 1, 3),
        "postal": to_format_mask(upper("postal_code")),
        "region": geo_grid_cell(10),
        "district": geo_grid_cell(2),
    }
    return array_compact(
        array(*(_named_feature(name, value) for name, value in features.items()))
    )


def _fit_naive_bayes(
    training_df: DataFrame, classes: DataFrame, smoothing: float
) -> DataFrame:
    """Fit Naive Bayes as a table of log-odds weights per feature (`clue`) and `label`.

    Each feature's label distribution is shrunk towards the priors by `smoothing` pseudo-counts,
    so no feature is dropped and unseen feature-label pairs need no entry. The empty-string feature
    is a bias term that is added to every row and holds the log priors.
    """
    label_counts = training_df.select("label").union(classes).groupBy("label").count()
    label_counts, metrics = materialize_with_metrics(label_counts, total=F.sum("count"))
    priors = label_counts.select(
        "label", (col("count") / lit(metrics["total"])).alias("prior")
    )
    feature_counts = (
        training_df.withColumn("clue", explode("clues"))
        .groupBy("clue", "label")
        .count()
    )
    weight = log1p(col("count") / (smoothing * col("prior")))
    return (
        lookup_join(feature_counts, priors, ["label"])
        .select("clue", "label", weight.alias("weight"))
        .union(priors.select(lit(""), "label", log("prior")))
        .groupBy("clue")
        .agg(collect_list(struct("label", "weight")).alias("weights"))
    )


def _predict_labels(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the most likely label (`predicted`) and its probability (`confidence`) for each `id`."""
    features_df = df.select("id", explode(array_append("clues", "")).alias("clue"))
    # Decimal sums are order-independent, so ties break deterministically across runs.
    cost = -F.sum(col("weight").cast("decimal(18, 9)")).cast("double")
    best = col("costs")[0]
    normalizer = aggregate(
        "costs", lit(0.0), lambda acc, x: acc + exp(best.cost - x.cost)
    )
    return (
        lookup_join(features_df, weights, ["clue"], "inner")
        .select("id", inline("weights"))
        .groupBy("id", "label")
        .agg(cost.alias("cost"))
        .groupBy("id")
        .agg(sort_array(collect_list(struct("cost", "label"))).alias("costs"))
        .select(
            "id", best.label.alias("predicted"), (1 / normalizer).alias("confidence")
        )
    )


def suggest_values(
    curated: DataFrame,
    records: DataFrame,
    label_col: str,
    classes: DataFrame,
    features: Column,
    smoothing: float,
) -> DataFrame:
    """Predict `label_col` from the latest record of each archived id not in the training set.

    A Naive Bayes model is trained on the `features` of all curated rows whose `label_col` is in
    `classes`. The result has `id`, `listed` (the current value if it is a known class, otherwise
    null), `predicted` and `confidence`.
    """
    label = col(label_col).alias("label")
    features = array_distinct(features).alias("clues")
    classes = broadcast_if_small(classes.select(label))
    training_df = materialize(
        semi_join(curated.select("id", label, features), classes, ["label"])
    )
    unseen_df = anti_join(latest_records(records), training_df, ["id"])
    class_lookup = classes.withColumn("listed", col("label"))
    scoring_df = materialize(
        lookup_join(unseen_df.select("id", label, features), class_lookup, ["label"])
    )
    weights = materialize(_fit_naive_bayes(training_df, classes, smoothing))
    return lookup_join(
        scoring_df.select("id", "listed"), _predict_labels(scoring_df, weights), ["id"]
    )


def suggest_types(curated: DataFrame, records: DataFrame) -> DataFrame:
    """Predict the brewery type for each listing that is new or has no type in `COMMON_TYPES`."""
    types_df = curated.sparkSession.range(1).select(
        explode(lit(list(COMMON_TYPES))).alias("brewery_type")
    )
    features = type_features()
    predictions_df = suggest_values(
        curated, records, "brewery_type", types_df, features, TYPE_SMOOTHING
    )
    return predictions_df.toDF("id", "listed_type", "predicted_type", "confidence")


def suggest_countries(
    curated: DataFrame, records: DataFrame, countries: DataFrame
) -> DataFrame:
    """Predict the country for each listing that is new or has no recognized country."""
    features = country_features()
    predictions_df = suggest_values(
        curated, records, "country", countries, features, COUNTRY_SMOOTHING
    )
    return predictions_df.toDF(
        "id", "listed_country", "predicted_country", "confidence"
    )
