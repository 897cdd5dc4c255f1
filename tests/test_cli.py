"""End-to-end CLI tests, from a file-based mock feed through quality checks and compaction."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, write_mock_feed, raw_files
from tierlake import cli
from tierlake.sources.raw_folder import write_raw_pages
from tierlake.sources.tables import Table, read_table

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
RECORDS = [
    {"id": "a", "name": "Old Mill", "brewery_type": "micro", "country": "N"},
    {"id": "b", "name": "Elm Ales", "brewery_type": "micro", "country": " N"},
    {"id": "c", "brewery_type": "nano"},
]
EXPECTED_SUMMARY = [("micro", "N", 2), ("nano", "Unknown", 1)]


@pytest.fixture
def fetching(tmp_path, lake) -> list[str]:
    url = write_mock_feed(tmp_path / "feed", RECORDS, page_size=2)
    return ["--feed", f"1={url}", "--page-size", "2", "--raw", lake.raw]


def test_refresh_and_maintenance(spark, lake, fetching, capsys):
    table_args = ["--curated", lake.curated, "--summary", lake.summary]
    assert cli.main(["refresh", *fetching, *table_args]) == 0
    assert "0 pages skipped" in capsys.readouterr().out

    cli.main(["compact", lake.curated])
    cli.main(["compact", lake.curated, "--sort-by", "brewery_type"])
    cli.main(
        [
            "zorder",
            lake.summary,
            "--to",
            lake.summary,
            "--by",
            "country",
            "--files",
            "2",
        ]
    )
    curated = Table.open(spark, lake.curated)
    assert (curated.version, curated.partition_by, curated.read().count()) == (
        3,
        ["country"],
        3,
    )
    assert_rows_equal(read_table(spark, lake.summary), EXPECTED_SUMMARY)


def test_stages_run_individually(spark, lake, fetching):
    cli.main(["extract", *fetching, "--all-or-nothing"])
    cli.main(["curate", "--raw", lake.raw, "--curated", lake.curated, "--strict"])
    cli.main(["summarize", "--curated", lake.curated, "--summary", lake.summary])
    assert_rows_equal(read_table(spark, lake.summary), EXPECTED_SUMMARY)


def test_rule_breach_sets_exit_code(spark, tmp_path, lake, path, fetching):
    log_path = str(tmp_path / "log")
    check_args = [
        "check",
        "--archive",
        path,
        "--rules",
        f"{EXAMPLES_DIR}/quality_rules.json",
        "--log",
        log_path,
    ]
    cli.main(["extract", *fetching])
    cli.main(["archive", "--raw", lake.raw, "--archive", path])
    assert cli.main(check_args) == cli.EXIT_CODE_BREACH
    assert cli.main([*check_args, "--load-date", "2024-03-04"]) == 0
    failures = (
        read_table(spark, log_path)
        .filter("failed > 0")
        .select("rule_name", "checked", "failed")
    )
    assert_rows_equal(failures, [("name_present", 3, 1)])


def test_loads_dataset_config_from_file(spark, lake):
    write_raw_pages(
        raw_files(spark, [{"order_no": 1, "billing_city": " Elm "}]), lake.raw
    )
    config_path = f"{EXAMPLES_DIR}/orders_dataset.json"
    cli.main(
        [
            "curate",
            "--raw",
            lake.raw,
            "--curated",
            lake.curated,
            "--dataset",
            config_path,
        ]
    )
    orders = read_table(spark, lake.curated).select("order_no", "status", "city")
    assert_rows_equal(orders, [(1, "Unknown", "Elm")])


def test_named_query_writes_to_new_output_directory(spark, exports, path):
    cli.main(["query", "check_integrity", "--exports", exports, "--output", path])
    assert spark.read.parquet(path).count() == 6
