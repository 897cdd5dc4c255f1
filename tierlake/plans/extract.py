"""Jobs that extract feed pages into the raw folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tierlake.operators.joins import semi_join
from tierlake.operators.ranking import latest_by_key
from tierlake.scratch import materialize
from tierlake.sources.feeds import (
    DEFAULT_PAGE_SIZE,
    RUN_ORDER,
    FeedSource,
    OnError,
    classify_run_pages,
    triage_pages,
    plan_runs,
)
from tierlake.sources.raw_folder import FILE_KEY, RawFolder, write_raw_pages
from tierlake.sources.tables import CommitMetadata


def extract_to_raw(
    source: FeedSource,
    raw_path: str,
    page_size: int = DEFAULT_PAGE_SIZE,
    *,
    on_error: OnError = "skip",
    marks: CommitMetadata | None = None,
) -> DataFrame:
    """Write each valid page to a file keyed by feed and page number, leaving other files unchanged.

    If several runs deliver the same page, only the latest version is written. The result is the
    same as replaying the runs in order.

    Returns the report that is also written to the folder's journal: the output of
    `classify_run_pages` with a `landed` flag indicating whether each page was written.
    """
    feed_log = source.fetch(page_size)
    classified_pages = classify_run_pages(feed_log, page_size)
    valid_pages, _ = triage_pages(classified_pages, on_error)
    latest_pages = latest_by_key(
        valid_pages.select(*FILE_KEY, *RUN_ORDER), FILE_KEY, RUN_ORDER
    )
    latest_pages = latest_pages.select("run_id", *FILE_KEY)
    return write_raw_pages(feed_log.bodies(latest_pages), raw_path).log(
        classified_pages, latest_pages, marks
    )


def extract_complete_runs(
    source: FeedSource, raw_path: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Replace each feed's files with the pages of its latest complete run, if it has one.

    Unlike `extract_to_raw`, this never leaves a feed with pages from different runs or with stale
    trailing pages, even if the job fails midway.

    Returns one row per run with its expected and valid page counts (`due_pages`, `good_pages`)
    and a `complete` flag. Each page's status is recorded in the folder's journal.
    """
    feed_log = source.fetch(page_size)
    classified_pages = classify_run_pages(feed_log, page_size)
    valid_pages, _ = triage_pages(classified_pages)
    runs = materialize(
        plan_runs(feed_log.runs, page_size)
        .join(
            valid_pages.groupBy("run_id").agg(count("*").alias("good_pages")),
            "run_id",
            "left",
        )
        .fillna({"good_pages": 0})
        .withColumn("complete", col("good_pages").eqNullSafe(col("due_pages")))
    )
    latest_complete_runs = latest_by_key(
        runs.filter("complete"), ["feed_id"], RUN_ORDER
    )
    pages = semi_join(
        valid_pages.select("run_id", *FILE_KEY), latest_complete_runs, ["run_id"]
    )

    folder = RawFolder(feed_log.runs.sparkSession, raw_path)
    folder.replace_feeds(latest_complete_runs, feed_log.bodies(pages))
    folder.log(classified_pages, pages)
    return runs
