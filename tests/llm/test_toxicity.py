"""Tests for the toxicity model, using a synthetic vocabulary and held-out labels."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    make_documents,
    expected_edge_case_results,
    make_edge_case_documents,
    random_text,
)
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tierlake.llm import queries
from tierlake.llm.toxicity import (
    INTERCEPT_INDEX,
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    compute_feature_scales,
    fit_weights,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(number: int) -> tuple[str, int]:
    """Return a (text, label) pair. Toxic texts contain a trigger word or an ordered skip-gram."""
    gap_word = random_text(1, number + 10_000)
    phrases = [
        "grarg",
        f"zub {gap_word} zib",
        f"zib {gap_word} zub",
        "zub",
        "zib",
        "",
        "",
        "",
    ]
    return f"{random_text(15, number)} {phrases[number % 8]}", int(number % 8 < 2)


@pytest.fixture(
    scope="module", params=[1 << 20, 50_000], ids=["one shard", "several shards"]
)
def model(spark, request):
    texts, toxic_flags = zip(*map(example, range(1600)))
    labels = make_df(spark, LABELS_SCHEMA, list(enumerate(toxic_flags)))
    return train_toxicity(
        make_documents(spark, texts), labels, TrainingConfig(shard_bytes=request.param)
    )


def test_learns_unigrams_and_skip_grams_with_sparse_weights(model):
    held_out = map(example, range(2000, 2400))
    assert (
        sum((model.probability(text) >= THRESHOLD) == label for text, label in held_out)
        >= 396
    )
    assert len(model.features) < 100


def test_unseen_inflection_is_matched_by_stem(model):
    assert model.probability("grargish") >= THRESHOLD > model.probability("grarish")


def test_neutral_padding_causes_no_false_positive_or_false_negative(model):
    padding = random_text(50_000, seed=7)
    assert (
        model.probability(f"{padding} grarg") >= THRESHOLD > model.probability(padding)
    )


def test_feature_scale_increases_with_evidence_of_toxicity():
    in_all, frequent_toxic, rare_toxic, clean_only = range(4)
    rows = (
        [([frequent_toxic], 1.0)] * 18
        + [([frequent_toxic, rare_toxic], 1.0)] * 2
        + [([clean_only], 0.0)] * 80
    )
    scales = compute_feature_scales(
        [(np.array([in_all, *f, INTERCEPT_INDEX]), y) for f, y in rows], 2.0
    )
    assert (
        0
        == scales[in_all]
        == scales[clean_only]
        < scales[rare_toxic]
        < scales[frequent_toxic]
        < 1
    )


def test_drops_all_documents_when_trained_without_clean_examples(spark):
    docs = make_documents(spark, [random_text(5, seed) for seed in range(9)])
    labels = make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(6)])
    assert drop_toxic(docs, train_toxicity(docs, labels)).count() == 0


def test_weight_updates_match_ftrl_proximal_reference():
    config = TrainingConfig(epochs=4, alpha=0.5, beta=1.0, l1=0.4, l2=0.1)
    examples = [([1, 2], 1.0), ([2, 3], 0.0), ([1], 1.0), ([3, 4], 1.0), ([4], 0.0)]
    z, n = [0.0] * 5, [0.0] * 5

    def weight(i: int) -> float:
        thresholded_z = z[i] - math.copysign(0.4, z[i]) if abs(z[i]) > 0.4 else 0.0
        return -thresholded_z / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)

    for features, label in examples * 4:
        gradient = 1 / (1 + math.exp(-sum(map(weight, features)))) - label
        for i in features:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * weight(i)
            n[i] += gradient**2

    arrays = [(np.array(features), label) for features, label in examples]
    actual = dict(
        zip(*fit_weights(arrays, np.ones(INTERCEPT_INDEX + 1, np.float32), config))
    )
    expected = {i: weight(i) for i in range(5) if weight(i)} | {INTERCEPT_INDEX: 0}
    assert actual == pytest.approx(expected, rel=1e-4)


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark, "Grarg!")
    flagged = score_toxicity(docs, model).select("doc_id", col("score") >= THRESHOLD)
    assert_rows_equal(flagged, expected_edge_case_results(False, True))
    assert_rows_equal(
        drop_toxic(docs, model), to_sorted_tuples(docs.filter("doc_id < 3"))
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(3, None), (None, 1), (9, 1)], [(1, 0), (3, 0), (3, 0)]]
)
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs = make_edge_case_documents(spark, "text")
    assert (
        drop_toxic(
            docs, train_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 6
    )


def test_query_has_high_f1_score_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = queries.read_corpus(spark, data_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    outcomes = to_sorted_tuples(held_out.select("predicted", "toxic"))
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, exports, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels = queries.read_corpus(spark, exports, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_corpus(spark, exports).repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = to_sorted_tuples(queries.toxicity_scores(spark, exports))
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), expected)
