"""Test the corpus pipeline, from documents to token ids, on synthetic cases."""

import hashlib

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.support import make_documents, make_edge_case_documents, random_text
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tierlake.llm.queries import SCHEMAS

ITEM = random_text(20, seed=1001)
FOOTER = random_text(60, seed=1002)
ORIGINAL = random_text(200, seed=1003)


def write_corpus(spark, corpus_dir, texts: list, toxic_labels: list[int]) -> str:
    tables = {
        "documents": make_documents(spark, texts),
        "labels": make_df(
            spark,
            SCHEMAS["labels"],
            [(n, 1, label) for n, label in enumerate(toxic_labels)],
        ),
        "benchmark": make_df(spark, SCHEMAS["benchmark"], [(0, ITEM)] if texts else []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    toxic_labels = [int(i % 5 == 0) for i in range(200)]
    labelled_texts = [
        random_text(30, i) + " grarg" * label for i, label in enumerate(toxic_labels)
    ]
    unique_texts = [random_text(30, seed) for seed in range(500, 504)]
    expected_by_input = {
        f"{unique_texts[0]}\n{FOOTER}": unique_texts[0],
        f"{FOOTER}\n{unique_texts[1]}": unique_texts[1],
        f"{unique_texts[2]}\n{FOOTER}": f"{unique_texts[2]}\n{FOOTER}",
        f"{unique_texts[3]} grarg\n{FOOTER}": None,
        ORIGINAL: ORIGINAL,
        ORIGINAL.upper(): None,
        f"{ORIGINAL} and more": None,
        f"{random_text(30, seed=600)} {ITEM}": None,
        None: "",
    }
    expected_texts = [
        *(
            None if is_toxic else text
            for text, is_toxic in zip(labelled_texts, toxic_labels)
        ),
        *expected_by_input.values(),
    ]
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest(), bool(text))
        for doc_id, text in enumerate(expected_texts)
        if text is not None
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, [*labelled_texts, *expected_by_input], toxic_labels
        ),
    )
    assert_rows_equal(
        result_df.select("doc_id", "decoded_sha256", col("n_tokens") > 0), expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_preserves_edge_case_rows_and_schema(spark, tmp_path, name, stage):
    docs = make_edge_case_documents(spark, "plain").withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = stage(spark, docs, write_corpus(spark, tmp_path, ["x"], [0, 0, 0, 0]))
    columns = ["doc_id"] if name == "byte_bpe" else ["*"]
    assert result_df.select(columns).dtypes == docs.select(columns).dtypes
    assert_rows_equal(result_df.select(columns), to_sorted_tuples(docs.select(columns)))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
