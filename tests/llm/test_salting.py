"""Tests for salted joins against unsalted joins, and for operators on heavily salted groups."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents, random_text
from tests.support import assert_rows_equal, make_df, to_sorted_tuples
from tierlake.llm import salting
from tierlake.llm.jaccard import cluster_near_duplicates
from tierlake.llm.lines import drop_common_lines
from tierlake.llm.salting import deal, group_size, salted_lookup_join, add_salt_counts
from tierlake.operators.joins import lookup_join


@pytest.fixture(autouse=True)
def small_salts(monkeypatch, settings):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 20)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def rows(spark):
    keys = [0] * 400 + [None] * 100 + list(range(1, 101)) * 7
    return make_df(spark, "doc_id long, key long", list(enumerate(keys)))


def build_salted_groups(df):
    return add_salt_counts(
        df.groupBy("key").agg(group_size(), F.min("doc_id").alias("first"))
    )


@pytest.mark.parametrize(
    ("how", "null_safe"), [("left", False), ("inner", False), ("left", True)]
)
def test_salted_join_matches_unsalted_join(rows, how, null_safe):
    groups = build_salted_groups(rows.filter("key IS DISTINCT FROM 5"))
    expected = lookup_join(rows, groups.drop("salts"), ["key"], how, null_safe)
    assert_rows_equal(
        salted_lookup_join(rows, groups, ["key"], how, null_safe),
        to_sorted_tuples(expected),
    )


def test_only_hot_keys_are_salted_and_salts_are_balanced(rows):
    bucket_sizes = (
        deal(rows, build_salted_groups(rows), ["key"], null_safe=True)
        .groupBy("key", "salt")
        .count()
    )
    bucket_sizes = to_sorted_tuples(bucket_sizes)
    assert {key for key, salt, _ in bucket_sizes if salt} == {0, None}
    assert max(count for *_, count in bucket_sizes) <= 2 * salting.ROWS_PER_SALT


def test_rows_per_salt_increases_to_bound_broadcast_size(rows, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(salting, "MAX_HOT_GROUPS", 30)
    assert_rows_equal(
        build_salted_groups(rows).filter("salts > 1").select("key", "salts"),
        [(0, 10), (None, 3)],
    )


def test_empty_input_returns_empty_result(rows):
    assert (
        salted_lookup_join(
            rows.limit(0), build_salted_groups(rows.limit(0)), ["key"]
        ).count()
        == 0
    )


def test_line_shared_by_all_documents_is_kept_once(spark):
    footer = random_text(10, seed=1)
    cleaned = drop_common_lines(
        make_documents(spark, [f"{n}\n{footer}" for n in range(100)])
    )
    assert_rows_equal(
        cleaned, [*((n, str(n)) for n in range(99)), (99, f"99\n{footer}")]
    )


def test_large_exact_and_near_duplicate_groups_form_one_cluster_each(spark):
    duplicates = [random_text(40, seed=1)] * 100
    near_duplicates = [f"{random_text(100, seed=2)} {i}" for i in range(100)]
    docs = make_documents(spark, [*duplicates, *near_duplicates, *[""] * 100])
    clusters = cluster_near_duplicates(docs, tile_documents=8).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        clusters, list(enumerate([*[0] * 100, *[100] * 100, *range(200, 300)]))
    )
