"""Anomaly detection that ranks the latest load's records against earlier loads.

Each record is described by categorical features, such as the pattern of each field or its region
conditioned on its country. The model is a frequency table of feature values in earlier loads.
There are no hand-written validation rules: rare or unseen values score high.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    floor,
    greatest,
    inline,
    length,
    lit,
    log,
    log2,
    regexp_replace,
    struct,
    substring,
    trim,
    when,
)

from tierlake.breweries import RECORD_FIELDS
from tierlake.functions.conditions import any_of
from tierlake.functions.text import phone_key, to_format_mask
from tierlake.learning.suggestions import geo_grid_cell
from tierlake.operators.cleaning import coerce_numeric, trim_strings
from tierlake.operators.joins import broadcast_if_small, lookup_join
from tierlake.operators.ranking import add_row_numbers
from tierlake.scratch import materialize

# Count assigned to values that do not appear in the training data.
_UNSEEN_PSEUDOCOUNT = 0.5
_CONTEXT_KEYS = ["trait", "given"]


def _field_pattern(name: str) -> Column:
    """Return a field's pattern (`a` per run of words, `9` per number) and log-scale length bucket."""
    masked_words = regexp_replace(name, "[A-Za-z]++(?: [A-Za-z]++)*+", "a")
    if name in ("id", "website_url"):
        pattern = regexp_replace(masked_words, "[a0-9]+", "a")
    else:
        pattern = regexp_replace(masked_words, "[0-9]+", "9")
    # Collapse accented and non-Latin text to one placeholder, regardless of its position in a word.
    pattern = regexp_replace(pattern, r"[a ]*+[\p{L}\p{M}&&[^a]][\p{L}\p{M} ]*+", "é")
    return concat(pattern, lit(" ~"), floor(log(8.0, length(name) / 8 + 1)))


def _extract_features(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record and feature (`trait`), with its `value` and context (`given`)."""
    # Padding is harmless and affects all fields at once, so it is one feature, excluded from patterns.
    is_padded = any_of(~col(name).eqNullSafe(trim(name)) for name in RECORD_FIELDS)
    trimmed_df = trim_strings(records.withColumn("padded", is_padded), RECORD_FIELDS)
    patterns = {f"{name}_pattern": _field_pattern(name) for name in RECORD_FIELDS}
    typed_df = coerce_numeric(
        trimmed_df.withColumns(patterns), ["longitude", "latitude"]
    )
    global_features = {
        **{
            name: col(name) for name in (*patterns, "padded", "brewery_type", "country")
        },
        "state_agrees": col("state").eqNullSafe(col("state_province")),
        "street_agrees": col("street").eqNullSafe(col("address_1")),
    }
    per_country_features = {
        "region_in_country": geo_grid_cell(30),
        "postal_shape_in_country": to_format_mask("postal_code"),
        "dialling_code_in_country": substring(phone_key("phone"), 1, 3),
    }
    feature_structs = [
        struct(lit(name), context.alias("given"), value.cast("string").alias("value"))
        for context, features in (
            (lit(""), global_features),
            (col("country"), per_country_features),
        )
        for name, value in features.items()
    ]
    return typed_df.select(
        *passthrough_cols,
        inline(array(*feature_structs)).alias(*_CONTEXT_KEYS, "value"),
    )


def fit_feature_counts(records: DataFrame) -> DataFrame:
    """Count each feature value, after deduplicating records repeated across daily loads."""
    distinct_df = records.select(*RECORD_FIELDS).distinct()
    return (
        _extract_features(distinct_df)
        .groupBy(*_CONTEXT_KEYS, "value")
        .agg(count("*").alias("seen"))
    )


def score_records(records: DataFrame, model: DataFrame) -> DataFrame:
    """Compute each record's `anomaly_score`: its features' total excess surprisal, in bits."""
    value_count = col("seen")
    total_count = F.sum("seen")
    expected_log_count = (F.sum(value_count * log2(value_count)) / total_count).alias(
        "usual_log_count"
    )
    baselines_df = broadcast_if_small(
        model.groupBy(*_CONTEXT_KEYS).agg(expected_log_count)
    )
    id_cols = ["record_id", "feed_id", "id"]
    features_df = _extract_features(
        records.select("record_id", "feed_id", *RECORD_FIELDS).distinct(), *id_cols
    )
    features_df = lookup_join(
        features_df,
        broadcast_if_small(model),
        [*_CONTEXT_KEYS, "value"],
        null_safe=True,
    )
    excess_bits = col("usual_log_count") - log2(
        coalesce(value_count, lit(_UNSEEN_PSEUDOCOUNT))
    )
    is_anomalous = col("microbits") > 0
    top_feature = F.max(when(is_anomalous, struct("microbits", "trait", "value")))
    return (
        lookup_join(features_df, baselines_df, _CONTEXT_KEYS, null_safe=True)
        # Integer sums are order-independent, so identical records get exactly the same score.
        .withColumn("microbits", greatest(floor(excess_bits * 1e6), lit(0)))
        # Drop features that score zero, but always keep one so that no record is lost.
        .filter(is_anomalous | (col("trait") == "padded"))
        .groupBy(*id_cols)
        .agg(
            (F.sum("microbits") / 1e6).alias("anomaly_score"),
            top_feature["trait"].alias("oddest_trait"),
            top_feature["value"].alias("oddest_value"),
        )
    )


def rank_latest_load(records: DataFrame) -> DataFrame:
    """Score all records in the latest load against earlier loads. Rank 1 is the most anomalous."""
    latest_load_date = lit(records.agg(F.max("load_date")).first()[0]).cast("date")
    model = materialize(
        fit_feature_counts(records.filter(col("load_date") < latest_load_date))
    )
    scores_df = materialize(
        score_records(records.filter(col("load_date") == latest_load_date), model)
    )
    return add_row_numbers(
        scores_df, [], [desc("anomaly_score"), "record_id"], "anomaly_rank"
    )
