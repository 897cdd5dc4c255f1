"""End-to-end job that runs the `tierlake.llm` corpus operators, from raw documents to token ids.

Each stage takes a SparkSession, the output of the previous stage, and the export directory that
contains the labels and the benchmark. Every stage except the last preserves its input columns.
See each operator's docstring for how it handles null, empty, long and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tierlake.llm.bpe import round_trip
from tierlake.llm.decontamination import decontaminate
from tierlake.llm.jaccard import drop_near_duplicates
from tierlake.llm.lines import drop_common_lines
from tierlake.llm.queries import (
    load_multilingual_vocabulary,
    read_corpus,
    fit_toxicity_model,
)
from tierlake.llm.toxicity import drop_toxic
from tierlake.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, fit_toxicity_model(spark, docs, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute `n_chars`. No documents are dropped."""
    return drop_common_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of the decoded (i.e. original) text."""
    return round_trip(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_dir}/{name}")
    return docs
