"""Tests that compaction, clustering and Z-ordering preserve all rows and produce the expected file layout."""

import math
from collections import Counter, defaultdict

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, to_sorted_tuples
from tierlake.plans import queries
from tierlake.plans.file_reports import files_per_partition, with_file_number
from tierlake.plans.maintenance import compact_files, write_zordered
from tierlake.plans.sql import GROUP_POSITIONS_AFTER_DAILY_REFRESHES
from tierlake.sources.exports import read_export
from tierlake.sources.tables import Table, read_table


@pytest.fixture
def fragmented(spark, path) -> Table:
    partition_expr = (
        "CASE WHEN id < 250 THEN 'hot' WHEN id < 350 THEN '007' END AS place"
    )
    df = spark.range(360).selectExpr("id % 200 AS id", partition_expr).repartition(5)
    return Table.open(spark, path).replace(df, ["place"], rebalance=False)


def mean_file_scan_fraction(rows: list[tuple], column_index: int) -> float:
    """Return the mean fraction of files whose min/max range contains a row's value. The last column identifies the file."""
    values_by_file = defaultdict(list)
    for row in rows:
        if row[column_index] is not None:
            values_by_file[row[-1]].append(row[column_index])
    ranges = [(min(values), max(values)) for values in values_by_file.values()]
    scan_counts = [
        sum(low <= v <= high for low, high in ranges)
        for values in values_by_file.values()
        for v in values
    ]
    return sum(scan_counts) / len(scan_counts) / len({row[-1] for row in rows})


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_compaction_minimizes_file_count(spark, settings, fragmented, coalesce):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    compacted = compact_files(spark, fragmented.path, rows_per_file=50)
    assert_rows_equal(compacted.read(), to_sorted_tuples(fragmented.read()))
    expected = [
        ("hot", 250, 250, 5, 50),
        ("007", 100, 100, 2, 50),
        (None, 10, 10, 1, 10),
    ]
    assert_rows_equal(files_per_partition(compacted, "id"), expected)


def test_failed_compaction_keeps_original_files_active(
    spark, fragmented, stop_before_writing
):
    with stop_before_writing(fragmented.path):
        compact_files(spark, fragmented.path, rows_per_file=50)
    assert {*read_table(spark, fragmented.path).inputFiles()} == {
        *fragmented.read().inputFiles()
    }


@pytest.mark.parametrize("folder", ["exports", "awkward_exports"])
def test_clustering_sorts_by_type_within_each_country(spark, settings, request, folder):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    folder = request.getfixturevalue(folder)
    stored_df = read_export(spark, folder, "stored_breweries").select(
        "country", "brewery_type"
    )
    sizes = Counter(
        (country or None, brewery_type)
        for country, brewery_type in to_sorted_tuples(stored_df)
    )
    expected, offsets = [], Counter()
    for country, brewery_type in sorted(
        sizes, key=lambda group: (group[1] is not None, group[1] or "")
    ):
        size = sizes[country, brewery_type]
        expected.append(
            (country, brewery_type, size, offsets[country] + 1, offsets[country] + size)
        )
        offsets[country] += size

    row_ranges = queries.cluster_curated_by_type(
        spark, folder, rows_per_file=40
    ).toArrow()
    assert_rows_equal(row_ranges.drop_columns("file_count"), expected)
    assert all(
        file_count <= 1 + math.ceil(size / 40)
        for _, _, size, _, _, file_count in to_sorted_tuples(row_ranges)
    )


@pytest.mark.parametrize("folder", ["exports", "awkward_exports"])
def test_daily_merges_preserve_curated_and_summary_layouts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    groups_df = queries.refresh_keeps_clustering(spark, folder, rows_per_file=40)
    deterministic_df = groups_df.drop("file_count", "summary_file_no")
    assert_matches_sql(deterministic_df, GROUP_POSITIONS_AFTER_DAILY_REFRESHES, folder)
    assert groups_df.filter("file_count > 1 + ceil(row_count / 40)").isEmpty()
    layout_df = groups_df.filter("summary_rows > 0").select(
        "country", "brewery_type", "summary_file_no"
    )
    assert (
        max(
            mean_file_scan_fraction(to_sorted_tuples(layout_df), column_index)
            for column_index in (0, 1)
        )
        <= 0.75
    )


def test_zorder_clusters_by_longitude_and_latitude(spark, exports):
    layout_df = queries.zorder_curated_by_position(spark, exports)
    stored_df = read_export(spark, exports, "stored_breweries").select(
        "id", "longitude", "latitude"
    )
    assert_rows_equal(layout_df.drop("file_no"), to_sorted_tuples(stored_df))
    rows = to_sorted_tuples(layout_df)
    file_row_counts = Counter(row[-1] for row in rows)
    assert sorted(file_row_counts) == list(range(1, 17))
    assert max(file_row_counts.values()) < len(rows) / 8
    assert (
        max(mean_file_scan_fraction(rows, column_index) for column_index in (1, 2))
        <= 0.6
    )


def test_zorder_clusters_summary_by_both_string_columns(spark, data_root):
    exports = f"{data_root}/sf0.1"
    layout_df = queries.zorder_summary(spark, exports)
    assert_rows_equal(
        layout_df.drop("file_no"),
        to_sorted_tuples(read_export(spark, exports, "stored_counts")),
    )
    rows = to_sorted_tuples(layout_df.drop("brewery_count"))
    assert len({row[:2] for row in rows}) == len(set(rows))
    assert (
        max(mean_file_scan_fraction(rows, column_index) for column_index in (0, 1))
        <= 0.75
    )


def test_zorder_splits_hot_key_across_files(spark, path):
    df = spark.range(3_000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 97) x", "id % 2 y"
    )
    layout_df = with_file_number(write_zordered(df, path, ["x", "y"], n_files=8))
    assert (
        max(size for _, size in to_sorted_tuples(layout_df.groupBy("file_no").count()))
        < 750
    )


def test_zorder_preserves_rows_with_null_and_non_finite_values(spark, path):
    special_value_expr = (
        "double(array('NaN', 'Infinity', '-Infinity', '-0.0', NULL)[id % 5])"
    )
    df = spark.range(200).selectExpr(f"{special_value_expr} AS x", "id")
    assert_rows_equal(
        write_zordered(df, path, ["x", "id"], n_files=4).read(), to_sorted_tuples(df)
    )
