"""Page planning and response validation for paginated feeds.

A run is a single attempt to ingest a feed. It requests the feed's metadata, derives the expected
page count from its `total`, and then requests each page.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode_outer,
    regexp_substr,
    stack,
    timestamp_micros,
    unix_micros,
    when,
)

from tierlake.functions.documents import (
    array_length,
    parse_array_records,
    parse_document,
)
from tierlake.operators.joins import broadcast_if_small, lookup_join, semi_join
from tierlake.operators.ranking import explode_range, deduplicate_by_key
from tierlake.scratch import materialize

DEFAULT_PAGE_SIZE = 50
HTTP_OK = 200
PAGE_KEY = ["run_id", "page"]

# Page numbers are 32-bit integers. A run whose total requires more pages is marked as failed.
LAST_PAGE_NUMBER = 2**31 - 1

# Sort columns that order runs from oldest to newest.
RUN_ORDER = ["started_at", "run_id"]

OnError = Literal["skip", "fail"]


class FeedError(RuntimeError):
    """Raised when a feed fails and the caller has chosen to fail the job on errors."""


@dataclass(frozen=True)
class FeedLog:
    """Responses for a set of runs, either freshly fetched or previously recorded.

    Attributes:
        runs: One row per run: `run_id`, `feed_id`, `run_date`, `started_at` and the `http_status`
            and `body` of the metadata response.
        pages: `run_id`, `page`, `fetched_at`, `http_status` and `body` of each page response.
            Rows that share a run and page are exact duplicates.
    """

    runs: DataFrame
    pages: DataFrame

    def fetch(self, page_size: int) -> "FeedLog":
        """Implement `FeedSource` by replaying the recorded pages. `page_size` is ignored."""
        return self

    def on(self, run_date: date) -> "FeedLog":
        """Filter to the runs on `run_date`, pruning responses outside their fetch time range."""
        runs = self.runs.filter(col("run_date") == run_date)
        micros = unix_micros("fetched_at")
        bounds = (
            semi_join(self.pages, runs, ["run_id"])
            .agg(F.min(micros), F.max(micros))
            .first()
        )
        start, end = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
        return FeedLog(runs, self.pages.filter(col("fetched_at").between(start, end)))

    def bodies(self, selected_pages: DataFrame) -> DataFrame:
        """Join the selected pages to their HTTP 200 `body`, keeping duplicate responses."""
        ok_responses = self.pages.filter(col("http_status") == HTTP_OK).select(
            *PAGE_KEY, "body"
        )
        return lookup_join(
            ok_responses, broadcast_if_small(selected_pages), PAGE_KEY, "inner"
        )

    def records(self, fields: Sequence[str]) -> DataFrame:
        """Return one row per JSON object: feed, run, page, `element_no` and `fields` as strings."""
        parsed = self.pages.select(
            *PAGE_KEY, parse_array_records(ok_body(), fields).alias("records")
        )
        run_feeds = self.runs.select("run_id", "feed_id")
        pages = lookup_join(
            deduplicate_by_key(parsed, PAGE_KEY), run_feeds, ["run_id"], "inner"
        )
        return unpack_records(pages, ["feed_id", *PAGE_KEY])


class FeedSource(Protocol):
    """Interface for sources that fetch feed responses."""

    def fetch(self, page_size: int) -> FeedLog: ...


def ok_body() -> Column:
    """Return the response body if the HTTP status is 200, otherwise null."""
    return when(col("http_status") == HTTP_OK, col("body"))


def failure_reason(parsed_body: Column) -> Column:
    """Return a response's failure reason from its status and parsed body, or null if valid."""
    return (
        when(isnull("http_status"), "no_reply")
        .when(col("http_status") != HTTP_OK, "http")
        .when(parsed_body.isNull(), "bad_body")
    )


def unpack_records(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode `records` into one row per object: `keep_columns`, `element_no` and its fields."""
    # A non-outer explode makes Spark add an empty-array filter that parses each page twice more.
    return (
        pages.select(
            *keep_columns, posexplode_outer("records").alias("index", "record")
        )
        .filter(isnotnull("record"))
        .select(*keep_columns, (col("index") + 1).alias("element_no"), "record.*")
    )


def announced_total() -> Column:
    """Parse the metadata `total`, quoted or unquoted; null unless it is a non-negative integer."""
    total = parse_document(ok_body(), "struct<total: string>")["total"]
    return regexp_substr(total, lit(r"\A[0-9]+\z")).try_cast("long")


def plan_runs(runs: DataFrame, page_size: int) -> DataFrame:
    """Return each run's `announced` total and `due_pages`, both null if the total is invalid."""
    if page_size < 1:
        raise ValueError("A page must hold at least one record")
    due_pages = expr(
        f"announced div {page_size:d} + int(announced % {page_size:d} > 0)"
    )
    planned = runs.select(
        "run_id", "feed_id", "started_at", announced_total().alias("announced")
    )
    return planned.withColumn("due_pages", due_pages)


def _filter_runs_with_due_pages(planned_runs: DataFrame) -> DataFrame:
    return planned_runs.filter(col("due_pages").between(1, LAST_PAGE_NUMBER))


def plan_pages(planned_runs: DataFrame) -> DataFrame:
    """Return one row per expected `page` of each run."""
    expected_pages = explode_range(
        _filter_runs_with_due_pages(planned_runs), "due_pages", "page"
    )
    return expected_pages.withColumn("page", col("page").cast("int"))


def _classify_responses(log: FeedLog) -> DataFrame:
    """Deduplicate and classify responses, reducing bodies to record counts before the shuffle."""
    record_count = col("record_count")
    status = (
        when(record_count > 0, "ok")
        .when(record_count == 0, "empty")
        .otherwise("failed")
    )
    return (
        log.pages.select(
            *PAGE_KEY, "http_status", array_length(ok_body()).alias("record_count")
        )
        .distinct()
        .withColumns({"status": status, "reason": failure_reason(record_count)})
    )


def classify_pages(log: FeedLog, page_size: int) -> DataFrame:
    """Return each expected page with `status` (ok, empty or failed), `reason` and `record_count`.

    The failure reasons are `missing` (not in the log), `no_reply` (no response received), `http`
    (non-200 status) and `bad_body` (invalid body).
    """
    reason = when(isnull("status"), "missing").otherwise(col("reason"))
    return (
        plan_pages(plan_runs(log.runs, page_size))
        .join(_classify_responses(log), PAGE_KEY, "left")
        .withColumns({"status": coalesce("status", lit("failed")), "reason": reason})
        .select(*PAGE_KEY, "feed_id", "started_at", "status", "reason", "record_count")
    )


def _find_missing_page_ranges(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the first `page` and `page_count` of each range of expected pages with no response.

    Uses a sweep line: each run emits +1 at page 1 and -1 after its last page, and each response
    emits -1 at its page and +1 at the next. Adjacent events cancel out, so only the boundaries of
    actual gaps reach the window function.
    """
    run_columns = ["run_id", "feed_id", "started_at"]

    def build_boundary_events(
        df: DataFrame, gap_start: Column, gap_end: Column
    ) -> DataFrame:
        events = stack(
            lit(2), gap_start.cast("long"), lit(1), gap_end.cast("long"), lit(-1)
        )
        return df.select(*run_columns, events.alias("page", "step"))

    page = col("page").cast("long")
    gap_length = lead("page").over(Window.partitionBy("run_id").orderBy("page")) - page
    return (
        build_boundary_events(runs, lit(1), col("due_pages") + 1)
        .union(build_boundary_events(responses, page + 1, page))
        .groupBy(*run_columns, "page")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
        .withColumn("page_count", gap_length)
        .filter(col("step") > 0)
        .select(*run_columns, col("page").cast("int"), "page_count")
    )


def classify_run_pages(log: FeedLog, page_size: int) -> DataFrame:
    """Like `classify_pages`, but cost scales with the responses received, not the reported totals.

    Consecutive missing pages are collapsed into one row with their `page_count`, which is 1 for all
    other rows. A run that fails with `no_total` or `absurd_total` yields one row with a null page.
    """
    planned = plan_runs(log.runs, page_size)
    unit_count = lit(1).cast("long").alias("page_count")
    responses = materialize(
        lookup_join(
            _classify_responses(log),
            _filter_runs_with_due_pages(planned),
            ["run_id"],
            "inner",
        )
        .filter(col("page").between(1, col("due_pages")))
        .select(
            *PAGE_KEY,
            "feed_id",
            "started_at",
            "status",
            "reason",
            "record_count",
            unit_count,
        )
    )
    due_pages = col("due_pages")
    reason = when(due_pages.isNull(), "no_total").when(
        due_pages > LAST_PAGE_NUMBER, "absurd_total"
    )
    run_errors = planned.select(
        "run_id", "feed_id", "started_at", reason.alias("reason"), unit_count
    )
    failures = (
        _find_missing_page_ranges(_filter_runs_with_due_pages(planned), responses)
        .withColumn("reason", lit("missing"))
        .unionByName(run_errors.filter(isnotnull("reason")), allowMissingColumns=True)
        .withColumn("status", lit("failed"))
    )
    return responses.unionByName(failures, allowMissingColumns=True)


def triage_pages(
    classified_pages: DataFrame, on_error: OnError = "skip"
) -> tuple[DataFrame, DataFrame]:
    """Return the valid pages from `classify_run_pages` and page counts by status and reason.

    Empty and failed pages are skipped. With `on_error="fail"`, any failure raises `FeedError`.
    """
    if on_error == "fail" and (
        failure := classified_pages.filter(col("status") == "failed").first()
    ):
        raise FeedError(
            f"Feed {failure.feed_id} failed on page {failure.page}: {failure.reason}"
        )
    report = classified_pages.groupBy("status", "reason").agg(
        F.sum("page_count").alias("page_count")
    )
    return classified_pages.filter(col("status") == "ok"), report
