"""The daily extract, curate and summarise pipeline, which can be safely restarted at any point."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierlake.breweries import BREWERIES, DAILY_PAGE_SIZE
from tierlake.functions.utc import resolve_run_time
from tierlake.plans.curate import raw_to_curated
from tierlake.plans.extract import extract_to_raw
from tierlake.plans.summarize import curated_to_summary
from tierlake.scratch import scratch_scope
from tierlake.sources.feeds import FeedError, FeedSource, OnError
from tierlake.sources.raw_folder import RawFolder, get_latest_journal_entries
from tierlake.sources.tables import Audit, Table
from tierlake.spec import DatasetSpec

logger = logging.getLogger(__name__)

# Feed, storage and cluster errors that a retry may resolve.
_TRANSIENT_ERRORS = (FeedError, OSError, Py4JError, PySparkException)


@dataclass(frozen=True)
class Lake:
    """Paths of the three lake layers, which may be in different buckets or file systems."""

    raw: str
    curated: str
    summary: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        return cls(f"{root}/raw", f"{root}/curated", f"{root}/summary")


@dataclass(frozen=True)
class RefreshResult:
    """The output tables of a completed refresh, with its skipped pages and rejected records."""

    at: datetime
    spec: DatasetSpec
    journal: Table
    curated: Table
    summary: Table

    def skipped_pages(self) -> DataFrame:
        """Return the empty or failed pages and the runs with invalid metadata."""
        return (
            get_latest_journal_entries(self.journal)
            .filter(col("status") != "ok")
            .drop("landed")
        )

    def refused_rows(self) -> DataFrame:
        """Return the records rejected because multiple source rows matched one target key."""
        rejected_df = self.curated.side("refused").read_or_empty(self.curated.read())
        return rejected_df.filter(col(self.spec.stamp) == self.at)

    def report(self) -> str:
        """Return a one-line summary of the skipped page and rejected record counts."""
        skipped_count = self.skipped_pages().agg(F.sum("page_count")).first()[0] or 0
        rejected_count = self.refused_rows().count()
        return f"Refreshed at {self.at.isoformat()}: {skipped_count} pages skipped, {rejected_count} records refused"


def refresh_lake(
    spark: SparkSession,
    source: FeedSource,
    lake: Lake,
    at: datetime | None = None,
    spec: DatasetSpec = BREWERIES,
    *,
    page_size: int = DAILY_PAGE_SIZE,
    on_error: OnError = "skip",
    audit: Audit | None = None,
    max_retries: int = 3,
    retry_delay: float = 0.0,
) -> RefreshResult:
    """Extract the feed pages, upsert the curated table, then upsert the summary.

    Each stage reads only the previous stage's persisted output and commits the run time `at`
    atomically with its result. Rerunning with the same `at` is therefore idempotent: completed
    stages are skipped and each merge is applied exactly once. Transient failures are retried up to
    `max_retries` times per stage, `retry_delay` seconds apart. `audit` can reject the new curated
    rows before they are committed.
    """
    at = resolve_run_time(at)
    metadata = {"refreshed_at": at.isoformat()}

    def run_stage(
        name: str, open_output: Callable[[], Table], run: Callable[[], object]
    ) -> Table:
        for retries_left in range(max_retries, -1, -1):
            try:
                if not open_output().has(metadata):
                    with scratch_scope():
                        run()
                return open_output()
            except _TRANSIENT_ERRORS as exc:
                if not retries_left or isinstance(exc, AnalysisException):
                    raise
                logger.warning("Stage %s failed and is tried again: %s", name, exc)
                time.sleep(retry_delay)
        raise ValueError("The number of retries cannot be negative")

    journal = run_stage(
        "extract",
        lambda: RawFolder(spark, lake.raw).journal,
        lambda: extract_to_raw(
            source, lake.raw, page_size, on_error=on_error, marks=metadata
        ),
    )
    curated = run_stage(
        "curate",
        lambda: Table.open(spark, lake.curated),
        lambda: raw_to_curated(
            spark, lake.raw, lake.curated, at, spec, marks=metadata, audit=audit
        ),
    )
    summary = run_stage(
        "summarise",
        lambda: Table.open(spark, lake.summary),
        lambda: curated_to_summary(
            spark, lake.curated, lake.summary, spec, marks=metadata
        ),
    )
    return RefreshResult(at, spec, journal, curated, summary)
