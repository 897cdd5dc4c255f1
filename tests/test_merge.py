"""Tests for the upsert operators against a row-by-row reference implementation of SQL `MERGE`."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, make_df
from tierlake.operators import merge

SCHEMA = "key string, value int"
ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([None, "", "a", "A"]), st.integers(0, 2)), max_size=6
)


def reference_merge(target: list, source: list, null_safe: bool) -> tuple[list, list]:
    def find_matches(row: tuple, candidates: list) -> list:
        return [
            other
            for other in candidates
            if other[0] == row[0] and (null_safe or row[0] is not None)
        ]

    updated_target = [
        matches[0] if len(matches := find_matches(row, source)) == 1 else row
        for row in target
    ]
    inserted = [row for row in source if not find_matches(row, target)]
    rejected = [
        row
        for row in source
        if find_matches(row, target) and len(find_matches(row, source)) > 1
    ]
    return updated_target + inserted, rejected


@settings(max_examples=12, deadline=None, derandomize=True)
@given(ROWS_STRATEGY, ROWS_STRATEGY, st.booleans())
@example(
    [("a", 0), ("a", 1), ("", 0), (None, 0)],
    [("a", 2), ("", 1), ("", 1), (None, 1)],
    False,
)
@example([(None, 0), (None, 1), ("", 0)], [(None, 2), ("A", 1), ("A", 1)], True)
def test_merge_matches_reference_implementation(spark, target, source, null_safe):
    input_dfs = make_df(spark, SCHEMA, target), make_df(spark, SCHEMA, source)
    result = merge.merge_rows(*input_dfs, ["key"], null_safe)
    expected_rows, expected_rejected = reference_merge(target, source, null_safe)
    assert_rows_equal(result.rows, expected_rows)
    assert_rows_equal(result.refused, expected_rejected)
    assert result.has_conflicts == bool(expected_rejected)


def test_ambiguous_upsert_reports_conflicting_keys(spark):
    target_df = make_df(spark, SCHEMA, [("a", 0), ("b", 0)])
    source_df = make_df(
        spark, SCHEMA, [("a", 1), ("a", 1), ("b", 1), ("c", 1), ("c", 2)]
    )
    with pytest.raises(merge.AmbiguousMergeError) as exc_info:
        merge.upsert_by_key(target_df, source_df, "key")
    assert_rows_equal(exc_info.value.conflicts, [("a", 2, 1)])


def test_hot_key_on_both_sides_does_not_cause_join_explosion(spark):
    hot_key_df = spark.range(200_000).selectExpr("'hot' AS key", "int(id) AS value")
    result = merge.merge_rows(hot_key_df, hot_key_df, ["key"])
    assert_rows_equal(result.conflicts, [("hot", 200_000, 200_000)])
    assert result.rows.count() == 200_000


def test_upsert_updates_all_target_rows_for_hot_key(spark):
    target_df = spark.range(25_000).selectExpr("'hot' AS key", "int(id) AS value")
    merged_df = merge.upsert_by_key(
        target_df, make_df(spark, SCHEMA, [("hot", -1)]), "key"
    )
    assert_rows_equal(merged_df.groupBy("key", "value").count(), [("hot", -1, 25_000)])


@pytest.mark.parametrize(
    "schema", ["key string", "key string, value long", f"{SCHEMA}, more int"]
)
def test_upsert_rejects_source_with_mismatched_schema(spark, schema):
    with pytest.raises(merge.SchemaMismatchError):
        merge.upsert_by_key(
            make_df(spark, SCHEMA, []), make_df(spark, schema, []), "key"
        )


def test_columns_are_matched_by_name(spark):
    source_df = make_df(spark, "value int, key string", [(1, "a")])
    assert_rows_equal(
        merge.upsert_by_key(make_df(spark, SCHEMA, [("a", 0)]), source_df, "key"),
        [("a", 1)],
    )


def test_diff_rows_counts_duplicates(spark):
    before_df = make_df(
        spark, SCHEMA, [("a", 0), ("a", 0), ("a", 0), (None, 1), ("b", 1)]
    )
    after_df = make_df(spark, SCHEMA, [("a", 0), (None, 1), ("b", 2)])
    expected = [("a", 0, "removed", 2), ("b", 1, "removed", 1), ("b", 2, "added", 1)]
    assert_rows_equal(merge.diff_rows(before_df, after_df), expected)
