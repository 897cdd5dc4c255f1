"""Tests that sketches and samples stay within their error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import least, lit

from tests.support import assert_rows_equal, to_sorted_tuples
from tierlake.analytics import estimates, queries
from tierlake.sources.exports import read_export


@pytest.fixture(params=["exports", "awkward_exports"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def records(spark, folder) -> list[dict]:
    return read_export(spark, folder, "raw_breweries").toArrow().to_pylist()


def trim_or_default(record: dict, field: str, default: str = "") -> str:
    return (record[field] or "").strip(" ") or default


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_distinct_listings_with_subtotals(spark, folder, records):
    ids_by_group = defaultdict(set)
    for record in records:
        brewery_type, country = (
            trim_or_default(record, field, "Unknown")
            for field in ("brewery_type", "country")
        )
        groups = [
            ("both", brewery_type, country),
            ("type", brewery_type, None),
            ("country", None, country),
        ]
        for group in (
            [*groups, ("none", None, None)] if trim_or_default(record, "id") else []
        ):
            ids_by_group[group].add(trim_or_default(record, "id"))
    actual = {
        row[:3]: row[3]
        for row in to_sorted_tuples(queries.approx_distinct_listings(spark, folder))
    }
    assert actual == {
        group: approx_estimate(len(ids)) for group, ids in ids_by_group.items()
    }


def test_approx_running_distinct(spark, folder, records):
    ids_by_group = defaultdict(set)
    for record in records:
        if key := trim_or_default(record, "id"):
            ids_by_group[
                trim_or_default(record, "country", "Unknown"), record["load_date"]
            ].add(key)
    expected, cumulative_ids = {}, defaultdict(set)
    for (country, load_date), ids in sorted(ids_by_group.items()):
        cumulative_ids[country] |= ids
        expected[country, load_date] = approx_estimate(len(ids)), approx_estimate(
            len(cumulative_ids[country])
        )
    actual = to_sorted_tuples(queries.approx_running_distinct(spark, folder))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_storing_large_load_sketch_is_idempotent_and_compact(spark, path):
    columns = ["string(id)", "'N' AS country", "DATE'2024-03-04' AS load_date"]
    load_df = spark.range(300_000).selectExpr(*columns)
    for _ in range(2):
        sketches_df = estimates.store_load_sketches(load_df, path).read()
    (row,) = estimates.estimate_running_distinct(sketches_df).collect()
    assert row.running_estimate == approx_estimate(300_000)
    assert len(sketches_df.first().sketch) < 20_000


def test_landing_delay_rank_error_is_within_half_a_percent(spark, folder, records):
    delays = defaultdict(list)
    for record in records:
        delay = record["landed_at"] - record["fetched_at"]
        delays[record["load_date"]].append(delay.total_seconds())
    actual = to_sorted_tuples(queries.approx_landing_delay(spark, folder))
    assert len(actual) == 4 * len(delays)
    for load_date, percent, row_count, estimate in actual:
        assert row_count == len(delays[load_date])
        assert (
            100 * sum(delay <= estimate for delay in delays[load_date])
            >= (percent - 0.5) * row_count
        )
        assert (
            100 * sum(delay < estimate for delay in delays[load_date])
            <= (percent + 0.5) * row_count
        )


def test_approx_frequent_values(spark, folder, records):
    actual = to_sorted_tuples(queries.approx_frequent_values(spark, folder))
    for name in queries.NEARLY_UNIQUE_FIELDS:
        counts = Counter(
            value for record in records if (value := trim_or_default(record, name))
        )
        tolerance = 0.0005 * counts.total()
        reported = {value: rest for field, value, *rest in actual if field == name}
        assert {
            value for value in counts if counts[value] >= 2 * tolerance
        } <= reported.keys()
        for value, (non_empty_count, estimate) in reported.items():
            assert non_empty_count == counts.total()
            assert counts[value] >= tolerance >= abs(estimate - counts[value])


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 1000 = 0 THEN 'TBD' WHEN id % 2500 = 1 THEN 'rare' ELSE string(id) END"
    df = spark.range(500_000).selectExpr(f"{value_expr} AS name")
    (row,) = estimates.find_frequent_values(df, ["name"]).collect()
    assert (row.field_value, row.count_estimate) == ("TBD", pytest.approx(500, abs=250))


def test_audit_sample_has_exact_sizes_and_ignores_order_and_duplicates(spark, folder):
    curated_df = read_export(spark, folder, "stored_breweries")
    population = {
        row for row in to_sorted_tuples(curated_df.select("country", "id")) if row[1]
    }
    sizes = Counter(country for country, _ in population)
    sample_df = queries.audit_sample_per_country(spark, folder)
    expected = [
        (c, n + 1, size) for c, size in sizes.items() for n in range(min(size, 20))
    ]
    assert_rows_equal(sample_df.drop("id"), expected)
    assert len(
        population.intersection(to_sorted_tuples(sample_df.select("country", "id")))
    ) == len(expected)
    assert_rows_equal(
        estimates.draw_audit_sample(curated_df.union(curated_df).repartition(3)),
        to_sorted_tuples(sample_df),
    )


def test_audit_sample_is_not_biased_toward_duplicated_ids(spark):
    df = spark.range(60_000).selectExpr(
        "string(id % 2000) country", "id div 2000 AS row"
    )
    curated_df = df.withColumn("id", least("row", lit(3)).cast("string"))
    samples = [
        to_sorted_tuples(estimates.draw_audit_sample(curated_df, 1, seed))
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1]
    assert Counter(row[2] for row in samples[0]) == dict.fromkeys(
        "0123", pytest.approx(500, abs=80)
    )
