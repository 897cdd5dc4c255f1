"""Tests for the ML models, evaluated on held-out rows."""

import random
import string

import pytest
from pyspark.sql.functions import col, desc, lit, when

from tests.support import archive, assert_rows_equal, make_df, to_sorted_tuples
from tierlake.breweries import COMMON_TYPES
from tierlake.learning import anomalies, matching, queries, suggestions
from tierlake.sources.exports import read_export


@pytest.fixture(scope="module")
def large_exports(data_root) -> str:
    return f"{data_root}/sf0.1"


def fraction_matching(rows: list, predicate) -> float:
    return sum(map(predicate, rows)) / len(rows)


def test_type_classifier_beats_majority_class_baseline(spark, large_exports):
    predictions = queries.predict_brewery_type(spark, large_exports).collect()
    assert all(
        row.predicted_type in COMMON_TYPES and 0 <= row.confidence <= 1
        for row in predictions
    )
    labelled = [row for row in predictions if row.listed_type]
    accuracy = fraction_matching(
        labelled, lambda row: row.listed_type == row.predicted_type
    )
    assert (
        accuracy
        >= fraction_matching(labelled, lambda row: row.listed_type == "micro") + 0.2
    )


def test_country_classifier_meets_accuracy_threshold(spark, large_exports):
    predictions = queries.predict_missing_country(spark, large_exports).collect()
    labelled = [row for row in predictions if row.listed_country]
    assert (
        fraction_matching(
            labelled, lambda row: row.listed_country == row.predicted_country
        )
        >= 0.8
    )


def test_only_ids_outside_training_set_are_scored(spark):
    curated_rows = [
        ("a", "Mill Cider", "cidery"),
        ("b", "Mill Kitchen", "brewpub"),
        ("c", "Oak Kitchen", "Brewpub"),
    ]
    source_records = [
        {"id": " a"},
        {"id": "c", "name": "Oak Kitchen"},
        {"id": "d", "name": "Elm Kitchen"},
        {"id": "d", "name": "Elm Cider", "brewery_type": " brewpub"},
        {"id": ""},
    ]
    curated_df = make_df(spark, "stored_breweries", curated_rows)
    predictions_df = suggestions.suggest_types(
        curated_df, archive(spark, {4: source_records})
    )
    assert_rows_equal(
        predictions_df.drop("confidence"),
        [("c", None, "brewpub"), ("d", "brewpub", "cidery")],
    )


def test_empty_training_set_still_yields_prediction(spark):
    curated_df = make_df(spark, "stored_breweries", [])
    countries_df = make_df(spark, "countries", [("N",)])
    predictions_df = suggestions.suggest_countries(
        curated_df, archive(spark, {4: [{"id": "a"}]}), countries_df
    )
    assert_rows_equal(predictions_df, [("a", None, "N", 1.0)])


def test_city_seen_once_determines_country_with_high_cardinality_features(spark):
    curated_rows = [
        {"id": f"k{n}", "city": f"town {n % 40_000}", "country": "N"}
        for n in range(80_000)
    ]
    curated_df = make_df(
        spark, "stored_breweries", [*curated_rows, {"city": "Rare", "country": "S"}]
    )
    records_df = archive(
        spark, {4: [{"id": "a", "city": "rare"}, {"id": "b", "city": "unheard of"}]}
    )
    countries_df = make_df(spark, "countries", [("N",), ("S",)])
    predictions_df = suggestions.suggest_countries(curated_df, records_df, countries_df)
    assert_rows_equal(
        predictions_df.select("id", "predicted_country"), [("a", "S"), ("b", "N")]
    )


def test_trigram_similarity_stays_high_for_long_names_with_many_edits(spark):
    name = "".join(random.Random(0).choices(string.ascii_lowercase, k=2000))
    edited_name = "".join(
        "-" if i % 50 == 0 else letter for i, letter in enumerate(name)
    )
    similarity = matching.trigram_similarity(lit(name), lit(edited_name))
    assert spark.range(1).select(similarity).first()[0] > 0.85


def test_duplicate_matcher_meets_f1_threshold(spark, large_exports):
    predictions = (
        queries.learn_duplicate_matcher(spark, large_exports).dropna().collect()
    )
    true_positives = sum(row.same_place and row.predicted_same for row in predictions)
    assert (
        2
        * true_positives
        / sum(row.same_place + row.predicted_same for row in predictions)
        >= 0.85
    )


def test_match_scores_are_symmetric_and_ignore_held_out_labels(spark, awkward_exports):
    reviews_df = read_export(spark, awkward_exports, "pair_reviews")
    curated_df = read_export(spark, awkward_exports, "stored_breweries")
    cutoff = queries.TRAINING_CUTOFF
    label = col("same_place")
    altered_df = reviews_df.withColumns(
        {
            "left_id": col("right_id"),
            "right_id": col("left_id"),
            "same_place": when(col("queued_at") < cutoff, label).otherwise(~label),
        }
    )
    scores_df, altered_scores_df = (
        matching.score_reviews(df, curated_df, cutoff).select(
            "review_id", "match_score"
        )
        for df in (reviews_df, altered_df)
    )
    assert_rows_equal(altered_scores_df, to_sorted_tuples(scores_df))
    held_out_df = reviews_df.filter(label.isNull() | (col("queued_at") >= cutoff))
    assert (
        scores_df.filter(col("match_score").between(0, 1)).count()
        == held_out_df.count()
    )


def test_injected_anomaly_ranks_in_top_percentile(spark, exports):
    # The corrupt values are synthetic.
    corrupt_values = {
        "name": "<div>{{name}}</div>",
        "phone": "mail@example.org",
        "latitude": "12°30'N",
    }
    records_df = read_export(spark, exports, "raw_breweries")
    latest_record = records_df.orderBy(desc("load_date"), "record_id").first()
    is_injected = col("record_id") == latest_record.record_id
    corrupted_columns = {
        name: when(is_injected, value).otherwise(col(name))
        for name, value in corrupt_values.items()
    }
    ranked_df = anomalies.rank_latest_load(records_df.withColumns(corrupted_columns))

    row_count = (
        records_df.filter(col("load_date") == latest_record.load_date)
        .distinct()
        .count()
    )
    assert_rows_equal(
        ranked_df.select("anomaly_rank"), [(rank + 1,) for rank in range(row_count)]
    )
    assert ranked_df.filter(is_injected).first().anomaly_rank <= row_count / 100
