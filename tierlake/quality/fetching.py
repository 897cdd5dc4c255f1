"""Extraction monitoring: request failures, feed availability and pages to retry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    row_number,
    struct,
    when,
)

from tierlake.functions.utc import seconds_between, utc_hour
from tierlake.operators.joins import lookup_join, semi_join
from tierlake.operators.quantiles import exact_percentiles
from tierlake.operators.ranking import latest_by_key
from tierlake.scratch import materialize
from tierlake.sources.feeds import (
    HTTP_OK,
    PAGE_KEY,
    RUN_ORDER,
    FeedLog,
    announced_total,
    failure_reason,
    classify_pages,
)

HTTP_THROTTLED = 429


def hourly_fetch_health(log: FeedLog) -> DataFrame:
    """Report failures, throttling, retries and latency per UTC hour without reading response bodies."""
    hour_start = utc_hour("fetched_at").alias("hour_start")
    request_log = log.pages.select(*PAGE_KEY, hour_start, "elapsed_ms", "http_status")
    requests = materialize(request_log.distinct())
    is_failed = ~col("http_status").eqNullSafe(HTTP_OK)
    counts = (
        lookup_join(
            requests, log.runs.select("run_id", "feed_id", "attempt"), ["run_id"]
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("request_count"),
            count_if(is_failed).alias("failed_count"),
            count_if(col("http_status") == HTTP_THROTTLED).alias("throttled_count"),
            count_if(col("attempt") > 1).alias("retry_count"),
            count_distinct(when(is_failed, col("feed_id"))).alias("failing_feeds"),
        )
    )
    percentiles = {"median_ms": ("elapsed_ms", 50), "p95_ms": ("elapsed_ms", 95)}
    return counts.join(
        exact_percentiles(requests, ["hour_start"], percentiles), "hour_start"
    )


def daily_availability(runs: DataFrame) -> DataFrame:
    """Report availability and attempt counts per feed and run date.

    A feed is `available` if any attempt that day returned a valid total. `wait_seconds` is the
    time from the day's first attempt to its first successful one. `days_down` counts the feed's
    run dates since it was last available, and `last_fault` is the failure reason of the day's last
    failed attempt.
    """
    attempts = runs.withColumn("fault", failure_reason(announced_total()))
    is_failed = isnotnull("fault")
    first_success_at = F.min(when(~is_failed, col("started_at")))
    daily_stats = attempts.groupBy("feed_id", "run_date").agg(
        count("*").alias("try_count"),
        count("fault").alias("failed_count"),
        max_by("fault", when(is_failed, struct(*RUN_ORDER))).alias("last_fault"),
        first_success_at.isNotNull().alias("available"),
        seconds_between(F.min("started_at"), first_success_at).alias("wait_seconds"),
    )
    feed_window = Window.partitionBy("feed_id").orderBy("run_date")
    last_available_day = F.max(when(col("available"), col("day_no")).otherwise(0)).over(
        feed_window
    )
    return (
        daily_stats.withColumn("day_no", row_number().over(feed_window))
        .withColumn("days_down", col("day_no") - last_available_day)
        .drop("day_no")
    )


def outstanding_pages(log: FeedLog, page_size: int) -> DataFrame:
    """Return the pages that failed in each feed's latest run with a valid total.

    Each row includes that run's id, the failure `reason`, `failed_tries` across all runs and
    `last_good_at`: the start time of the last run that fetched the page successfully, which
    indicates the age of its raw file.
    """
    is_failed = col("status") == "failed"
    failed_pages = (
        classify_pages(log, page_size)
        .groupBy("feed_id", "page")
        .agg(
            F.max(struct(*RUN_ORDER, "reason")).alias("last_try"),
            count_if(is_failed).alias("failed_tries"),
            F.max(when(col("status") == "ok", col("started_at"))).alias("last_good_at"),
        )
        .select("feed_id", "page", "last_try.*", "failed_tries", "last_good_at")
        .filter(isnotnull("reason"))
    )
    latest_runs = latest_by_key(
        log.runs.filter(announced_total().isNotNull()), ["feed_id"], RUN_ORDER
    )
    return semi_join(failed_pages.drop("started_at"), latest_runs, ["run_id"])
