"""Tests for how often jobs shuffle full records when no table is small enough to broadcast."""

import base64
import random
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import (
    archive,
    assert_rows_equal,
    at,
    make_curated_table,
    march_date,
    make_df,
    to_sorted_tuples,
)
from tierlake.operators import joins, ranking, sieve
from tierlake.operators.layout import ClusteredLayout
from tierlake.plans.checked import curate_with_quality_gate
from tierlake.plans.loads import merge_loads_strictly
from tierlake.quality.profiling import explain_duplicate_ids
from tierlake.scratch import materialize
from tierlake.sources.tables import read_table
from tierlake.sources.upserts import create_or_upsert
from tierlake.streaming.ingest import upsert_curated
from tierlake.streaming.replay import replay

NUM_LISTINGS = 400
NAME_BYTES = 8000


def make_listings(seed: int) -> list[dict]:
    """Generate records with long names, randomized so that they cannot be compressed."""
    rng = random.Random(seed)
    names = (
        base64.b64encode(rng.randbytes(NAME_BYTES * 3 // 4))
        for _ in range(NUM_LISTINGS)
    )
    return [
        {"id": str(n), "name": name.decode(), "country": "N"}
        for n, name in enumerate(names)
    ]


@pytest.fixture
def shuffles_under(spark, settings, monkeypatch):
    """Assert that a block shuffles less than a given multiple of the `make_listings` data size."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 300)
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            f
            for root in disk_manager.localDirs()
            for f in Path(root.getPath()).glob("*/shuffle*.data")
        }

    @contextmanager
    def assert_shuffle_under(max_ratio: float):
        existing_files = list_shuffle_files()
        yield
        shuffle_bytes = sum(
            spark._jvm.java.io.File(str(file)).length()
            for file in list_shuffle_files() - existing_files
        )
        assert shuffle_bytes / (NUM_LISTINGS * NAME_BYTES) < max_ratio

    return assert_shuffle_under


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_saturated_prefilter_does_not_change_join_result(spark, monkeypatch, how):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    df = make_df(spark, "key int", [(key,) for key in [None, None, 0, *range(100)]])
    lookup_df = make_df(
        spark, "key int, value int", [(key, 1) for key in [None, *range(0, 100, 5)]]
    )
    for null_safe in (False, True):
        join_args = df, lookup_df, ["key"], how, null_safe
        assert_rows_equal(
            sieve.sparse_lookup_join(*join_args),
            to_sorted_tuples(joins.lookup_join(*join_args)),
        )


def test_quality_gated_load_shuffles_only_for_write(
    spark, tmp_path, lake, shuffles_under
):
    existing = make_listings(1)
    incoming = make_listings(2)[1:]
    make_curated_table(spark, lake.curated, [*existing, {"name": "no id"}])
    records_df = archive(spark, {4: [{"id": " 1", "name": "earlier"}, *incoming]})
    records_df = materialize(records_df.union(records_df.filter("id = '2'")))
    rules_df = make_df(
        spark, "quality_rules", [("named", "k", "name", "present", [], True, 0.4)]
    )
    paths = str(tmp_path / "gate"), str(tmp_path / "log"), lake.curated, lake.summary
    with shuffles_under(1.5):
        curated = curate_with_quality_gate(records_df, rules_df, march_date(4), *paths)
    expected = [(row["id"], row["name"], at(4, 21)) for row in incoming]
    expected += [("0", existing[0]["name"], at(1)), (None, "no id", at(1))]
    assert_rows_equal(curated.read().select("id", "name", "updated_at"), expected)


def test_clustered_merge_shuffles_rows_once(spark, path, shuffles_under, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    make_curated_table(spark, path, make_listings(1))
    incoming = [
        row | {"brewery_type": str(n % 4)} for n, row in enumerate(make_listings(2))
    ]
    source_df = make_df(spark, "stored_breweries", incoming)
    layout = ClusteredLayout(["brewery_type"], 100)
    with shuffles_under(1.5):
        table = create_or_upsert(source_df, path, ["id"], layout=layout)
    counts_df = (
        table.read(with_metadata=True)
        .groupBy("_metadata.file_path", "brewery_type")
        .count()
    )
    assert_rows_equal(
        counts_df.drop("file_path"),
        [(str(brewery_type), 100) for brewery_type in range(4)],
    )


@pytest.mark.parametrize("max_runs", [0, 1000])
def test_row_numbers_follow_sort_order_at_low_and_high_cardinality(
    spark, monkeypatch, max_runs
):
    monkeypatch.setattr(ranking, "MAX_RUNS", max_runs)
    df = spark.range(60, numPartitions=4).selectExpr(
        "nullif(id % 2, 0) a", "nullif(id % 3, 0) b"
    )
    expected = [(a, n // 10 or None, n + 1) for a in (None, 1) for n in range(30)]
    assert_rows_equal(
        ranking.add_row_numbers_low_cardinality(df, ["a"], ["b"], "number"), expected
    )


def test_streaming_upsert_shuffles_once_by_key_and_once_for_write(
    spark, path, shuffles_under
):
    make_curated_table(spark, path, make_listings(1))
    incoming = [row | {"country": "Moved"} for row in make_listings(2)]
    records_df = archive(spark, {4: incoming})
    with shuffles_under(2.5):
        replay(
            lambda stream: upsert_curated(stream, path),
            (records_df, "landed_at"),
            deliveries=1,
        )
    actual_df = read_table(spark, path).select("id", "name", "country")
    assert_rows_equal(actual_df, [row.values() for row in incoming])


def test_duplicate_report_shuffles_only_rows_with_duplicate_ids(spark, shuffles_under):
    records_df = materialize(
        archive(spark, {4: make_listings(1) + make_listings(2)[:10]})
    )
    with shuffles_under(0.9):
        report = explain_duplicate_ids(records_df).toArrow()
    assert_rows_equal(
        report, [(march_date(4), str(n), 2, 1, "conflict", "name") for n in range(10)]
    )


def test_rejected_load_shuffles_only_rows_with_duplicate_ids(
    spark, path, shuffles_under
):
    make_curated_table(spark, path, make_listings(3))
    records_df = materialize(
        archive(spark, {4: make_listings(1) + make_listings(2)[:10]})
    )
    with shuffles_under(0.5):
        outcomes, conflicts = merge_loads_strictly(records_df, path)
    assert outcomes == {march_date(4): "failed"}
    assert_rows_equal(conflicts, [(march_date(4), str(n), 2, 1) for n in range(10)])


def test_rejected_load_does_not_shuffle_unique_ids(spark, path, shuffles_under):
    rows = [{"id": row["name"], "country": "N"} for row in make_listings(1)]
    make_curated_table(spark, path, [*rows, rows[0]])
    records_df = materialize(
        archive(spark, {4: [*rows, rows[0] | {"name": "other"}, rows[1]]})
    )
    with shuffles_under(0.2):
        outcomes, conflicts = merge_loads_strictly(records_df, path)
    assert outcomes == {march_date(4): "failed"}
    assert_rows_equal(conflicts, [(march_date(4), rows[0]["id"], 2, 2)])
