"""Tests for loading raw files into the curated and summary tables. Malformed files are synthetic."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, at, make_curated_table, raw_files
from tierlake.breweries import BREWERIES
from tierlake.operators.merge import AmbiguousMergeError, SchemaMismatchError
from tierlake.plans import curate
from tierlake.plans.summarize import curated_to_summary
from tierlake.sources.raw_folder import write_raw_pages
from tierlake.sources.tables import read_table
from tierlake.spec import CuratedColumn

BASE_RECORD = {
    "id": "a",
    "brewery_type": "micro",
    "address_1": "1 Elm",
    "country": "N",
    "longitude": "-1",
}
FIRST_LOAD = [
    BASE_RECORD,
    BASE_RECORD | {"longitude": -1.0},
    {
        "id": " b ",
        "brewery_type": "micro ",
        "address_2": " Unit",
        "country": " N",
        "longitude": 3,
    },
    {"id": "c", "brewery_type": "planning", "address_3": "Rear", "not_in_schema": 1},
    {
        "id": "d",
        "brewery_type": "brewpub",
        "address_1": " ",
        "address_2": "Unit 4",
        "country": "E",
    },
    {"id": "e", "country": "N", "longitude": "n/a"},
]
SECOND_LOAD = [
    BASE_RECORD,
    {"id": "c", "brewery_type": "micro"},
    {"id": "d", "brewery_type": "brewpub", "country": "N"},
    {"id": "f", "brewery_type": "nano", "country": "S"},
]


@pytest.fixture
def load(spark, lake):
    """Return a function that writes raw pages and runs curation on the given day of March."""

    def run_load(day: int, *pages, **options):
        write_raw_pages(raw_files(spark, *pages), lake.raw)
        return curate.raw_to_curated(
            spark, lake.raw, lake.curated, at(day), **options
        ).read()

    return run_load


def test_initial_load_cleans_and_deduplicates_records(load):
    expected = [
        ("a", "micro", "1 Elm", "N", -1.0),
        ("b", "micro", "Unit", "N", 3.0),
        ("c", "planning", "Rear", "Unknown", None),
        ("d", "brewpub", "", "E", None),
        ("e", None, None, "N", None),
    ]
    curated = load(1, FIRST_LOAD)
    assert curated.columns == [*BREWERIES.column_names, "updated_at"]
    assert_rows_equal(
        curated.select("id", "brewery_type", "address", "country", "longitude"),
        expected,
    )


def test_second_load_upserts_across_partitions_and_keeps_unmatched_rows(load):
    load(1, FIRST_LOAD)
    upserted = [("a", "N"), ("c", "Unknown"), ("d", "N"), ("f", "S")]
    expected = [
        *((*row, at(2)) for row in upserted),
        ("b", "N", at(1)),
        ("e", "N", at(1)),
    ]
    assert_rows_equal(
        load(2, SECOND_LOAD).select("id", "country", "updated_at"), expected
    )


def test_summary_after_two_loads_for_each_write_policy(spark, lake, load):
    current = [
        ("micro", "N", 2),
        ("micro", "Unknown", 1),
        ("brewpub", "N", 1),
        ("nano", "S", 1),
    ]
    null_type = [(None, "N", 1)]
    stale = [("planning", "Unknown", 1), ("brewpub", "E", 1)]
    null_safe_spec = replace(BREWERIES, null_safe_summary=True)
    policies = {
        "merged": ({}, current + null_type * 2 + stale),
        "null_safe": ({"spec": null_safe_spec}, current + null_type + stale),
        "replaced": ({"replace": True}, current + null_type),
    }
    for day, page in enumerate([FIRST_LOAD, SECOND_LOAD], 1):
        load(day, page)
        for name, (options, _) in policies.items():
            curated_to_summary(spark, lake.curated, f"{lake.summary}_{name}", **options)
    for name, (_, expected) in policies.items():
        assert_rows_equal(read_table(spark, f"{lake.summary}_{name}"), expected)


def test_blank_strings_can_be_treated_as_null(load):
    record = {"id": "d", "address_1": " ", "address_2": "Unit 4", "country": " "}
    curated = load(1, [record], spec=BREWERIES.with_blanks_as_null())
    assert_rows_equal(curated.select("address", "country"), [("Unit 4", "Unknown")])


def test_ids_differing_only_by_whitespace_cause_merge_conflict(spark, lake, load):
    load(1, [{"id": "a"}])
    with pytest.raises(AmbiguousMergeError):
        load(2, [{"id": "a"}, {"id": " a"}], on_conflict="fail")
    assert_rows_equal(read_table(spark, lake.curated).select("updated_at"), [(at(1),)])


def test_truncated_file_adds_null_row_per_run_unless_dropmalformed(load):
    load(1, '[{"id": "a"}, {"id": "cut')
    assert_rows_equal(load(2).select("id", "country"), [(None, "Unknown")] * 2)
    assert load(3, mode="DROPMALFORMED").count() == 2


def test_incremental_load_selects_files_by_modification_time(spark, lake):
    initial_table = make_curated_table(
        spark, lake.curated, [{"id": "a", "name": "stored"}]
    )
    raw_folder = write_raw_pages(
        raw_files(spark, [{"id": "a"}], [{"id": "b", "name": "new"}]), lake.raw
    )
    for page, modified in ((1, at(1)), (2, at(2))):
        (file,) = Path(lake.raw).glob(f"*/*_page_{page}.json")
        os.utime(file, (modified.timestamp(),) * 2)
    for _ in range(2):
        table = curate.curate_changed_files(raw_folder.files(), lake.curated)
    actual = table.read().select("id", "name", "updated_at")
    assert_rows_equal(actual, [("a", "stored", at(1)), ("b", "new", at(2))])
    assert table.version == initial_table.version + 1


def test_schema_evolution_requires_allow_widening(spark, path):
    make_curated_table(spark, path, [{"id": "old"}])
    files = raw_files(spark, [{"id": "a", "taps": 12}, {"id": "b", "taps": "12"}])
    with pytest.raises(SchemaMismatchError, match="taps"):
        curate.curate_with_new_fields(files, path, {"taps": "bigint"})
    table = curate.curate_with_new_fields(
        files, path, {"taps": "bigint"}, allow_widening=True
    )
    assert_rows_equal(
        table.read().select("id", "taps"), [("a", 12), ("b", None), ("old", None)]
    )


def test_quarantine_preserves_source_location_and_raw_content(spark, lake, path):
    page = '[{"id":"a"},7,{"id":" "},{"id":"b","latitude":"n/a"}]'
    write_raw_pages(raw_files(spark, page, "<html>"), lake.raw)
    actual = curate.quarantine_bad_records(spark, lake.raw, path).read()
    expected = [
        (1, 1, "accepted", None, None),
        (1, 2, "quarantined", "not_object", "7"),
        (1, 3, "quarantined", "no_id", '{"id":" "}'),
        (1, 4, "quarantined", "bad_coordinate", '{"id":"b","latitude":"n/a"}'),
        (2, 0, "quarantined", "bad_file", "<html>"),
    ]
    assert_rows_equal(
        actual.select("page", "element_no", "outcome", "reason", "content"), expected
    )


def test_spec_rejects_unknown_columns():
    with pytest.raises(ValueError, match="county"):
        replace(BREWERIES, partition_by=["county"])
    with pytest.raises(ValueError, match="line"):
        replace(
            BREWERIES,
            columns=[*BREWERIES.columns, CuratedColumn("x", sources=["line"])],
        )
