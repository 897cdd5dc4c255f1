"""Test the quality thresholds. The low-quality texts are synthetic and deliberately corrupted."""

import random

from tests.llm.support import (
    assert_no_python_in_plan,
    make_documents,
    expected_edge_case_results,
    random_words,
    make_edge_case_documents,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    to_sorted_tuples,
)
from tierlake.llm import queries
from tierlake.llm.quality import Threshold, evaluate_quality
from tierlake.llm.sql import BASE_QUALITY_COUNTS

PHRASES = [f"the {word}ing" for word in random_words(30, seed=1)]


def test_each_threshold_rejects_text_that_violates_it(spark):
    clean_text = " ".join(PHRASES)
    expected = {
        clean_text: [],
        " ".join(PHRASES[:25]): [],
        " ".join(PHRASES[:24]): ["n_words"],
        f"{clean_text} {clean_text}": ["repeat_word_share"],
        clean_text.replace("ing", "ing" * 9): ["mean_word_length"],
        clean_text.replace("ing", "ing#"): ["symbols_per_word"],
        clean_text.replace("ing", "123456789"): ["letter_share"],
        clean_text.replace("ing", "INGINGING"): ["capital_share"],
        clean_text.replace("the", "thy"): ["stop_word_share"],
        f"menu\n{clean_text}\nmenu": ["dup_line_share"],
        "".join(f"- {phrase}\n" for phrase in PHRASES): ["bullet_line_share"],
        "...\n".join(PHRASES): ["ellipsis_line_share"],
    }
    results = (
        evaluate_quality(make_documents(spark, expected)).orderBy("doc_id").collect()
    )
    assert [(row.failed, row.kept) for row in results] == [
        (f, not f) for f in expected.values()
    ]


def test_handles_edge_case_rows_with_custom_thresholds(spark):
    docs = make_edge_case_documents(spark, "a <b>")
    thresholds = [Threshold("n_symbols", None, 1)]
    assert_rows_equal(
        evaluate_quality(docs, thresholds).select("doc_id", "kept"),
        expected_edge_case_results(True, False),
    )
    assert evaluate_quality(docs, []).filter("kept").count() == 6
    assert evaluate_quality(docs.limit(0)).count() == 0


def test_counts_match_reference_sql_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(0)
    alphabet = ["a", "a", "é", "😀|", " ", " ", "\n", "\n", "\r", "\v", "\xa0"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(200)]
    make_documents(spark, [None, "a " * 9000, *texts]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.quality_verdicts(spark, str(tmp_path)).drop("kept", "failed")
    assert_matches_sql(result_df, BASE_QUALITY_COUNTS, str(tmp_path))


def test_query_matches_reference_sql_and_labels(spark, exports):
    result_df = queries.quality_verdicts(spark, exports)
    assert_matches_sql(result_df.drop("kept", "failed"), BASE_QUALITY_COUNTS, exports)
    labelled_df = result_df.join(
        queries.read_corpus(spark, exports, "labels"), "doc_id"
    )
    outcomes = to_sorted_tuples(
        labelled_df.filter("NOT base_failed").select("kept", "quality")
    )
    assert sum(prediction == label for prediction, label in outcomes) > 0.98 * len(
        outcomes
    )


def test_query_has_no_shuffle_or_python_udfs(spark, exports):
    result_df = queries.quality_verdicts(spark, exports)
    assert_no_python_in_plan(result_df)
    assert "Exchange" not in get_final_plan(result_df)
