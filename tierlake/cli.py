"""Keep a three-layer lake of paginated JSON feeds."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierlake.breweries import BREWERIES, DAILY_PAGE_SIZE
from tierlake.catalog import QUERIES
from tierlake.plans.archiving import archive_new_files
from tierlake.plans.checked import curate_with_quality_gate, refresh_then_check
from tierlake.plans.consolidate import consolidate_listings
from tierlake.plans.curate import raw_to_curated
from tierlake.plans.extract import extract_complete_runs, extract_to_raw
from tierlake.plans.maintenance import compact_files, write_clustered, write_zordered
from tierlake.plans.refresh import Lake, refresh_lake
from tierlake.plans.summarize import curated_to_summary
from tierlake.quality.jobs import monitor_loads
from tierlake.session import build_session
from tierlake.sources.endpoints import Client, Endpoints
from tierlake.sources.exports import SCHEMAS
from tierlake.sources.feeds import triage_pages
from tierlake.sources.raw_folder import RawFolder, get_latest_journal_entries
from tierlake.sources.tables import Table, read_table
from tierlake.spec import DatasetSpec

# Exit code of `check` when a load breaches a quality rule.
EXIT_CODE_BREACH = 3


def feed(text: str) -> tuple[int, str]:
    feed_id, url = text.split("=", 1)
    return int(feed_id), url


def dataset(path: str) -> DatasetSpec:
    return DatasetSpec.from_dict(json.loads(Path(path).read_text()))


def _build_endpoints(spark: SparkSession, args: Namespace) -> Endpoints:
    return Endpoints.at(
        spark, dict(args.feed), Client(max_concurrent=args.max_concurrent)
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Extract, curate and summarize. Run it again with the same --at to finish a failed run."""
    result = refresh_lake(
        spark,
        _build_endpoints(spark, args),
        Lake(args.raw, args.curated, args.summary),
        args.at,
        args.dataset,
        page_size=args.page_size,
        on_error=args.on_error,
        retry_delay=args.retry_delay,
    )
    print(result.report())


def daily(spark: SparkSession, args: Namespace) -> None:
    """Refresh, archive the day's pages, and log all four kinds of quality check."""
    result = refresh_then_check(
        spark,
        _build_endpoints(spark, args),
        Lake(args.raw, args.curated, args.summary),
        args.archive,
        args.log,
        read_table(spark, args.countries, SCHEMAS["countries"]),
        args.at,
        spec=args.dataset,
        page_size=args.page_size,
        on_error=args.on_error,
        retry_delay=args.retry_delay,
    )
    print(result.report())


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy the pages of the feeds into the raw folder."""
    job = extract_complete_runs if args.all_or_nothing else extract_to_raw
    job(_build_endpoints(spark, args), args.raw, args.page_size)
    _, report = triage_pages(
        get_latest_journal_entries(RawFolder(spark, args.raw).journal)
    )
    report.show()


def curate(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw records and upsert them into the curated table."""
    on_conflict = "fail" if args.strict else "set_aside"
    raw_to_curated(
        spark, args.raw, args.curated, args.at, args.dataset, on_conflict=on_conflict
    )


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Recount the curated table and upsert the counts into the summary."""
    curated_to_summary(
        spark, args.curated, args.summary, args.dataset, replace=args.replace
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Add the records of new raw files to the archive."""
    archive_new_files(
        RawFolder(spark, args.raw).files(), args.archive, args.at, args.dataset
    )


def _load_quality_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, date]:
    records = read_table(spark, args.archive)
    rules = spark.read.json(
        args.rules, SCHEMAS["quality_rules"], multiLine=True, mode="FAILFAST"
    )
    return records, rules, args.load_date or records.agg(F.max("load_date")).first()[0]


def gate(spark: SparkSession, args: Namespace) -> None:
    """Gate an archived load by the blocking rules, and curate and summarize what passes."""
    paths = args.gate, args.log, args.curated, args.summary
    curate_with_quality_gate(*_load_quality_inputs(spark, args), *paths, args.dataset)


def check(spark: SparkSession, args: Namespace) -> int:
    """Apply quality rules to an archived load, log the results and show the breaches."""
    records, rules, load_date = _load_quality_inputs(spark, args)
    load_records = records.filter(col("load_date") == load_date)
    results, _ = monitor_loads(load_records, rules, args.log, args.dataset)
    breaches = results.filter("breached")
    breaches.show(truncate=False)
    return 0 if breaches.isEmpty() else EXIT_CODE_BREACH


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Fold listings entered under several ids into a table with one row per place."""
    reviews = read_table(spark, args.reviews, SCHEMAS["pair_reviews"])
    consolidate_listings(read_table(spark, args.curated), reviews, args.places)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer uses, for a retention policy to remove."""
    for folder in Table.open(spark, args.table).unused_folders():
        print(f"{args.table}/{folder}")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite each partition of a table as few, full files."""
    if args.sort_by:
        table = Table.open(spark, args.table)
        df = table.read()
        write_clustered(
            df, table.path, table.partition_by, args.sort_by, args.rows_per_file
        )
    else:
        compact_files(spark, args.table, args.rows_per_file)


def zorder(spark: SparkSession, args: Namespace) -> None:
    """Write the rows of a table in Z-order, without partitions."""
    write_zordered(read_table(spark, args.table), args.to, args.by, args.files)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of exports."""
    result = QUERIES[args.name](spark, args.exports)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_OPTIONS = {
    "--feed": dict(
        required=True, action="append", type=feed, metavar="ID=URL", help="repeatable"
    ),
    "--page-size": dict(
        type=int, default=DAILY_PAGE_SIZE, help="records to ask for per page"
    ),
    "--max-concurrent": dict(
        type=int, default=Client.max_concurrent, help="requests in flight"
    ),
    "--all-or-nothing": dict(
        action="store_true", help="land only runs that got every page"
    ),
    "--on-error": dict(
        choices=["skip", "fail"], default="skip", help="when a page or feed fails"
    ),
    "--retry-delay": dict(
        type=float, default=300, help="seconds before a failed stage is retried"
    ),
    "--raw": dict(required=True, help="the raw folder"),
    "--curated": dict(required=True, help="the curated table"),
    "--summary": dict(required=True, help="the summary table"),
    "--archive": dict(required=True, help="the archive table"),
    "--countries": dict(required=True, help="the table of known countries"),
    "--gate": dict(
        required=True, help="the table of published, quarantined and held records"
    ),
    "--reviews": dict(
        required=True, help="the table of people's verdicts on suspected duplicates"
    ),
    "--places": dict(required=True, help="the table of places to write"),
    "--at": dict(type=datetime.fromisoformat, help="the run time, by default now"),
    "--dataset": dict(
        type=dataset, default=BREWERIES, help="a JSON file of dataset settings"
    ),
    "--strict": dict(
        action="store_true", help="fail if several records match one stored key"
    ),
    "--replace": dict(
        action="store_true", help="drop the groups that have no rows any more"
    ),
    "--rules": dict(required=True, help="a JSON file of quality rules"),
    "--log": dict(required=True, help="the table of quality results"),
    "--load-date": dict(
        type=date.fromisoformat, help="the load to check, by default the newest"
    ),
    "table": dict(help="the table to read"),
    "--rows-per-file": dict(
        type=int, default=2_000_000, help="the most rows in a file"
    ),
    "--sort-by": dict(nargs="+", help="columns to cluster each partition by"),
    "--to": dict(
        required=True, help="the table to write, which may be the one that is read"
    ),
    "--by": dict(required=True, nargs="+", help="the columns to interleave"),
    "--files": dict(required=True, type=int, help="the most files to write"),
    "name": dict(choices=QUERIES, metavar="name", help="one of: %(choices)s"),
    "--exports": dict(required=True, help="a folder with one NAME.parquet per table"),
    "--output": dict(
        help="a new folder for the whole result; without it the first rows are shown"
    ),
}

_FETCH_OPTIONS = ("--feed", "--page-size", "--max-concurrent", "--raw")
_ERROR_OPTIONS = ("--on-error", "--retry-delay")
_TABLE_OPTIONS = ("--curated", "--summary", "--dataset")
_COMMANDS = {
    refresh: (*_FETCH_OPTIONS, *_TABLE_OPTIONS, "--at", *_ERROR_OPTIONS),
    daily: (
        *_FETCH_OPTIONS,
        *_TABLE_OPTIONS,
        "--archive",
        "--log",
        "--countries",
        "--at",
        *_ERROR_OPTIONS,
    ),
    extract: (*_FETCH_OPTIONS, "--all-or-nothing"),
    curate: ("--raw", "--curated", "--at", "--dataset", "--strict"),
    summarize: ("--curated", "--summary", "--dataset", "--replace"),
    archive: ("--raw", "--archive", "--at", "--dataset"),
    check: ("--archive", "--rules", "--log", "--load-date", "--dataset"),
    gate: ("--archive", "--rules", "--gate", "--log", *_TABLE_OPTIONS, "--load-date"),
    consolidate: ("--curated", "--reviews", "--places"),
    unused: ("table",),
    compact: ("table", "--rows-per-file", "--sort-by"),
    zorder: ("table", "--to", "--by", "--files"),
    query: ("name", "--exports", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = ArgumentParser(prog="tierlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    return args.run(build_session(), args) or 0
