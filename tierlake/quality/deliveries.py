"""Feed delivery monitoring: count reconciliation, stale files, volume alerts and category drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    explode_outer,
    isnotnull,
    lag,
    last,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from tierlake.functions.documents import parse_array_records
from tierlake.functions.text import ColumnOrName, trimmed_or_null
from tierlake.functions.utc import utc_date
from tierlake.operators.counting import count_where
from tierlake.operators.joins import lookup_join
from tierlake.operators.ranking import deduplicate_by_key
from tierlake.scratch import materialize
from tierlake.sources.feeds import PAGE_KEY, FeedLog, ok_body, plan_runs
from tierlake.sources.raw_folder import FILE_KEY


def _extract_ids(body: ColumnOrName) -> Column:
    """Extract the id of each element of a JSON array, with null for missing ids."""
    return parse_array_records(body, ["id"]).getField("id")


def reconcile_runs(log: FeedLog, page_size: int) -> DataFrame:
    """Compare each run's announced total with its delivered record and distinct id counts."""
    planned_runs = plan_runs(log.runs, page_size)
    pages = deduplicate_by_key(
        log.pages.select(*PAGE_KEY, _extract_ids(ok_body()).alias("ids")), PAGE_KEY
    )
    counts_per_id = (
        lookup_join(
            pages, planned_runs.select("run_id", "due_pages"), ["run_id"], "inner"
        )
        .filter(col("page").between(1, col("due_pages")))
        .select("run_id", posexplode("ids").alias("index", "id"))
        .groupBy("run_id", trimmed_or_null("id").alias("id"))
        .agg(count_if(col("index") == 0).alias("pages"), count("*").alias("records"))
    )
    counts_per_run = counts_per_id.groupBy("run_id").agg(
        F.sum("pages").alias("good_pages"),
        F.sum("records").alias("record_count"),
        count("id").alias("distinct_ids"),
    )
    count_cols = ["good_pages", "record_count", "distinct_ids"]
    expected_count = col("announced")
    actual_count = col("record_count")
    verdict = (
        when(expected_count.isNull(), "no_total")
        .when(actual_count < expected_count, "short")
        .when(actual_count > expected_count, "over")
        .when(col("distinct_ids") < actual_count, "id_gaps")
        .otherwise("complete")
    )
    return (
        planned_runs.join(counts_per_run, "run_id", "left")
        .fillna(0, count_cols)
        .select("run_id", "feed_id", "announced", *count_cols, verdict.alias("verdict"))
    )


def find_stale_files(files: DataFrame) -> DataFrame:
    """Find raw files last modified before the latest modification date (UTC).

    Each file's ids are counted as `superseded_ids` if they also appear in a file from the latest
    date, and as `lingering_ids` otherwise.
    """
    latest_date = files.agg(F.max(utc_date("modified_at"))).first()[0]
    age_days = datediff(lit(latest_date).cast("date"), utc_date("modified_at"))
    files_with_age = files.withColumn("age_days", age_days)

    def extract_distinct_ids(df: DataFrame, *extra_cols: str) -> DataFrame:
        exploded = df.select(
            *extra_cols, explode_outer(_extract_ids("body")).alias("id")
        )
        return exploded.withColumn("id", trimmed_or_null("id")).distinct()

    fresh_ids = extract_distinct_ids(files_with_age.filter("age_days = 0")).withColumn(
        "is_fresh", lit(True)
    )
    stale_ids = extract_distinct_ids(
        files_with_age.filter("age_days > 0"), *FILE_KEY, "age_days"
    )
    return (
        lookup_join(stale_ids, fresh_ids, ["id"])
        .groupBy(*FILE_KEY, "age_days")
        .agg(count("id").alias("id_count"), count("is_fresh").alias("superseded_ids"))
        .withColumn("lingering_ids", col("id_count") - col("superseded_ids"))
    )


def volume_alerts(records: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Compare each feed's record count on every calendar day with that of its previous load."""
    is_late = utc_date("landed_at") > col("load_date")
    conditions = {"record_count": lit(True), "late_count": is_late}
    load_counts = materialize(
        count_where(records, conditions, ["feed_id", "load_date"], "record_id")
    )
    start_date, end_date = load_counts.agg(
        F.min("load_date"), F.max("load_date")
    ).first()
    date_spine = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    counts_by_day = map_from_entries(
        collect_list(struct("load_date", struct(*conditions)))
    )
    daily_counts = (
        load_counts.groupBy("feed_id")
        .agg(counts_by_day.alias("by_day"))
        .withColumn("load_date", explode(date_spine))
        .withColumn("counts", try_element_at("by_day", "load_date"))
        .select("feed_id", "load_date", "counts.*")
    )
    feed_window = Window.partitionBy("feed_id").orderBy("load_date")
    preceding_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)
    current_count = col("record_count")
    previous_count = col("previous_count")
    status = (
        when(current_count == 0, "missing")
        .when(previous_count.isNull(), "first")
        .when(current_count < previous_count * (1 - tolerance), "drop")
        .when(current_count > previous_count * (1 + tolerance), "surge")
        .otherwise("ok")
    )
    return (
        daily_counts.withColumn(
            "previous_count",
            last(current_count, ignorenulls=True).over(preceding_window),
        )
        .fillna(0, list(conditions))
        .withColumn("status", status)
    )


def category_drift(records: DataFrame, field: str) -> DataFrame:
    """Measure the drift in a field's distribution between each feed's consecutive loads (0 to 1).

    `drift` is the total variation distance: 1 minus the overlap of the two distributions. The sum
    uses integer arithmetic so that identical distributions give exactly 0.
    """
    load_key = ["feed_id", "load_date"]
    categorized = records.withColumn("category", trimmed_or_null(field))
    counts = count_where(
        categorized, {"part": lit(True)}, [*load_key, "category"], "record_id"
    )
    category_counts = materialize(
        counts.withColumn("part", col("part").cast("decimal(18)"))
    )
    feed_window = Window.partitionBy("feed_id").orderBy("load_date")
    load_totals = (
        category_counts.groupBy(*load_key)
        .agg(F.sum("part").cast("decimal(18)").alias("whole"))
        .withColumn("previous_date", lag("load_date").over(feed_window))
        .withColumn("previous_whole", lag("whole").over(feed_window))
        .filter(isnotnull("previous_date"))
    )
    category_window = Window.partitionBy("feed_id", "category").orderBy("load_date")
    lagged = category_counts.withColumn(
        "earlier", lag(struct("load_date", "part")).over(category_window)
    )
    in_previous_load = col("earlier.load_date").eqNullSafe(col("previous_date"))
    total = col("whole")
    previous_total = col("previous_whole")
    overlap = least(col("part") * previous_total, col("earlier.part") * total)
    denominator = total * previous_total
    numerator = denominator - F.sum(when(in_previous_load, overlap).otherwise(0))
    return (
        lookup_join(lagged, load_totals, load_key, "inner")
        .groupBy(*load_key, "previous_date", "whole", "previous_whole")
        .agg(
            (numerator.cast("double") / denominator.cast("double")).alias("drift"),
            count_if(~in_previous_load).alias("new_categories"),
        )
        .drop("whole", "previous_whole")
    )
