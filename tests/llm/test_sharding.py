"""Tests for extendible hashing against a reference that splits one bucket at a time."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.support import make_documents, make_edge_case_documents
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tierlake.llm import queries, sharding
from tierlake.llm.sharding import assign_shards, write_shards


def reference_shard_assignments(
    rows: list, max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if sum(row.n_bytes for row in rows) <= max_bytes or len(rows) == 1:
        return {row.doc_id: f"h{prefix}" for row in rows}
    shards = {}
    for bit in "01":
        bucket_rows = [
            row for row in rows if f"{row.hash % 2**64:064b}".startswith(prefix + bit)
        ]
        shards |= reference_shard_assignments(bucket_rows, max_bytes, prefix + bit)
    return shards


@pytest.mark.parametrize("bits_per_pass", [3, 12])
def test_only_oversized_buckets_split(spark, monkeypatch, bits_per_pass):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", bits_per_pass)
    docs = make_documents(
        spark, ["é" * (5000 if n % 97 == 0 else n % 50) for n in range(400)]
    )
    rows = assign_shards(docs, 2000).withColumn("hash", xxhash64("doc_id")).collect()
    assert len(rows) == 400
    assert {row.doc_id: row.shard for row in rows} == reference_shard_assignments(
        rows, 2000
    )
    assert all(
        row.shard_bytes <= 2000 or row.shard_bytes == row.n_bytes for row in rows
    )


def test_adding_documents_reassigns_existing_ones_only_on_shard_split(spark):
    docs = make_documents(spark, ["x" * 30] * 300)
    before, after = (
        dict(assign_shards(df, 2000).select("doc_id", "shard").collect())
        for df in (docs.filter("doc_id < 260"), docs)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert any(after[doc_id] == shard for doc_id, shard in before.items())


def test_shard_size_limit_is_inclusive(spark):
    docs = make_documents(spark, "ab")
    doc_bytes = len('{"doc_id":0,"text":"a"}\n')
    assert_rows_equal(
        assign_shards(docs, 2 * doc_bytes).select("shard", "n_bytes"),
        [("h", doc_bytes)] * 2,
    )
    assert (
        assign_shards(docs, 2 * doc_bytes - 1).select("shard").distinct().count() == 2
    )


def test_hot_key_is_split_across_overflow_shards(spark, path):
    rows = [
        *((n, "x") for n in range(100)),
        *[(7, "copy")] * 200,
        *[(None, "no id")] * 100,
    ]
    written_df = write_shards(
        make_df(spark, "doc_id long, text string", rows), path, 1000
    )
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    shard_sizes = dict(written_df.groupBy("shard").sum("n_bytes").collect())
    assert max(shard_sizes.values()) <= 1000
    file_counts = Counter(file.parent.name for file in Path(path).glob("*/*.parquet"))
    assert file_counts == {f"shard={shard}": 1 for shard in shard_sizes}


def test_handles_edge_case_rows(spark, path):
    docs = make_edge_case_documents(spark, "text")
    assigned = assign_shards(docs.withColumn("shard", lit(0)), 5000)
    assert_rows_equal(
        assigned.drop("shard", "n_bytes", "shard_bytes"), to_sorted_tuples(docs)
    )
    assert_rows_equal(assigned.filter("shard_bytes > 5000").select("doc_id"), [(4,)])
    assert write_shards(docs.limit(0), path).count() == 0


def test_query_assigns_every_document_to_a_shard(spark, exports):
    ids = to_sorted_tuples(queries.read_corpus(spark, exports).select("doc_id"))
    assert_rows_equal(queries.document_shards(spark, exports).select("doc_id"), ids)
