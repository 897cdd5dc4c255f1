"""Helpers for building small inputs and comparing results."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierlake.sources.exports import SCHEMAS
from tierlake.sources.feeds import FeedLog
from tierlake.sources.tables import Table, write_partitioned


def march_date(day: int) -> date:
    return date(2024, 3, day)


def at(day: int, hour: float = 0) -> datetime:
    return datetime(2024, 3, day, tzinfo=UTC) + timedelta(hours=hour)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts, treating missing keys as null.

    `schema` is a DDL string or the name of an export.
    """
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def archive(spark: SparkSession, loads: dict[int, list[dict]]) -> DataFrame:
    """Build a raw archive DataFrame from records keyed by day of March.

    Record IDs follow input order. Fetch and landing times default to noon on the load date.
    """
    dated_records = [
        (day, record) for day, records in loads.items() for record in records
    ]
    rows = [
        {"record_id": record_id, "feed_id": 1, "load_date": march_date(day), "page": 1}
        | dict.fromkeys(["fetched_at", "landed_at"], at(day, 12))
        | record
        for record_id, (day, record) in enumerate(dated_records)
    ]
    return make_df(spark, "raw_breweries", rows)


def make_curated_table(spark: SparkSession, path: str, rows: list[dict]) -> Table:
    """Write a curated table partitioned by country, with `updated_at` defaulting to 1 March."""
    timestamped_rows = [{"updated_at": at(1)} | row for row in rows]
    return write_partitioned(
        make_df(spark, "stored_breweries", timestamped_rows), path, ["country"]
    )


def _serialize_page(page: list | str) -> str:
    return page if isinstance(page, str) else json.dumps(page)


def raw_files(
    spark: SparkSession, *pages: list | str, modified: datetime = at(12)
) -> DataFrame:
    """Build raw file rows for feed 1 from record lists or raw text, numbering pages from 1."""
    rows = [
        (1, page_number, modified, _serialize_page(page))
        for page_number, page in enumerate(pages, 1)
    ]
    return make_df(spark, "raw_files", rows)


def make_feed_log(
    spark: SparkSession, run_id: int, total: int, *pages: list | str, feed_id: int = 1
) -> FeedLog:
    """Build the log of one run that returned the given pages; `run_id` is also the day of March."""
    run = (
        run_id,
        feed_id,
        march_date(run_id),
        1,
        at(run_id),
        200,
        json.dumps({"total": total}),
    )
    responses = [
        (run_id, n, at(run_id), 1, 200, _serialize_page(page))
        for n, page in enumerate(pages, 1)
    ]
    return FeedLog(
        make_df(spark, "feed_runs", [run]), make_df(spark, "feed_pages", responses)
    )


def write_mock_feed(
    feed_dir: Path, records: list, page_size: int, total: int | None = None
) -> str:
    """Write mock feed responses to files named after their requests and return the feed URL."""
    feed_dir.mkdir(exist_ok=True)
    (feed_dir / "meta").write_text(json.dumps({"total": total or len(records)}))
    for page, start in enumerate(range(0, len(records), page_size), 1):
        body = json.dumps(records[start : start + page_size])
        Path(f"{feed_dir}?page={page}&per_page={page_size}").write_text(body)
    return feed_dir.as_uri()


def write_exports(exports_dir: Path, tables: dict[str, list]) -> str:
    """Write one Parquet file per export and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), exports_dir / f"{name}.parquet"
        )
    return str(exports_dir)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def reference_connected_components(nodes, edges) -> set[frozenset]:
    """Compute the connected components of a graph by merging sets."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                [component_by_node[a], component_by_node[b]], key=len
            )
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return {frozenset(members) for members in component_by_node.values()}


def run_sql(statement: str, exports_dir: str) -> pa.Table:
    """Run DuckDB SQL with each export in the directory registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(exports_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> list:
    return [
        (
            value is None,
            f"{value + 0.0:.7e}" if isinstance(value, float) else str(value),
        )
        for value in row
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as UTC instants."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match, ignoring order but not duplicate counts."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_matches_sql(df: DataFrame, statement: str, exports_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(statement, exports_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows_equal(actual, to_sorted_tuples(expected))
