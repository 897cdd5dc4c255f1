"""Queries that run each corpus operator with default settings on a folder of exported tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tierlake.llm import bpe, quality, toxicity
from tierlake.llm.decontamination import find_contamination
from tierlake.llm.jaccard import cluster_near_duplicates
from tierlake.llm.licenses import scan_licenses
from tierlake.llm.lines import line_dedup_report
from tierlake.llm.sharding import write_shards
from tierlake.scratch import create_scratch_folder
from tierlake.sources.exports import export_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id long, quality int, toxic int",
    # Evaluation items that must not appear in the training data.
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read one exported table of the corpus with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        export_path(folder, table_name)
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set reserved for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs` using the folder's labels, excluding the holdout set."""
    return toxicity.train_toxicity(
        docs, read_corpus(spark, folder, "labels").filter(~is_held_out())
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.Vocabulary.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards, then read back each one's shard, size and shard size."""
    shards = write_shards(
        read_corpus(spark, folder), f"{create_scratch_folder(spark, 'shards')}/files"
    )
    return shards.select("doc_id", "shard", "n_bytes", "shard_bytes")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents and list their overlaps as `item:start:end` token offsets."""
    contamination = find_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    )
    spans = transform(
        "overlaps",
        lambda overlap: concat_ws(":", overlap.item_id, overlap.start, overlap.end),
    )
    return contamination.select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        size("overlaps").cast("long").alias("n_items"),
        array_join(spans, ",").alias("overlaps"),
    )


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the remaining text."""
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    report = line_dedup_report(read_corpus(spark, folder))
    return report.select("doc_id", "n_lines", "n_dropped", digest)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main counts, whether it passed, and the checks it failed."""
    base_metrics = lit([threshold.measure for threshold in quality.BASE_THRESHOLDS])
    return quality.evaluate_quality(read_corpus(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed", base_metrics).alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is held out."""
    docs = read_corpus(spark, folder)
    scored = toxicity.score_toxicity(docs, fit_toxicity_model(spark, docs, folder))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def declared_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best license match, its Dice coefficient, and all declared licenses."""
    best_match = get("licenses", 0)
    return scan_licenses(read_corpus(spark, folder)).select(
        "doc_id",
        best_match.license.alias("license"),
        best_match.dice.alias("dice"),
        array_join("licenses.license", ",").alias("licenses"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenized = bpe.round_trip(
        read_corpus(spark, folder), load_multilingual_vocabulary(), packed=True
    )
    return tokenized.select(
        "doc_id",
        (octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
