"""The raw layer: one single-line JSON file per feed and page.

    raw/41/feed_7_page_1.json   page files, overwritten by name
    raw/_journal/               table: each run's page statuses and which pages were landed
    raw/_withdrawn/             table: tombstones for soft-deleted files, e.g. after a feed shrinks

Files are hash-bucketed by name into a fixed number of subfolders, which tasks list and read in
parallel. This balances the load whether there are many small feeds or a single very large one.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    inline,
    lit,
    max_by,
    raise_error,
    regexp_extract,
    replace,
    rtrim,
    substring_index,
    when,
)

from tierlake.filesystem import HadoopPath
from tierlake.functions.documents import parse_object_array, array_length
from tierlake.operators.joins import semi_join, anti_join
from tierlake.operators.ranking import get_shuffle_partitions
from tierlake.sources.named_files import (
    read_file_content,
    list_named_files,
    write_named_files,
)
from tierlake.sources.tables import CommitMetadata, Table

FILE_KEY = ["feed_id", "page"]

ParseMode = Literal["PERMISSIVE", "DROPMALFORMED", "FAILFAST"]

DEFAULT_SUBFOLDER_COUNT = 64


def read_json(
    spark: SparkSession, path: str, schema: str, mode: ParseMode = "PERMISSIVE"
) -> DataFrame:
    """Read all JSON files under a folder, one row per array element or top-level object.

    Fields not in `schema` are ignored and missing fields are null. Blank files produce no rows.
    A file with invalid JSON or non-object values produces one all-null row by default, is dropped
    with `mode="DROPMALFORMED"`, and raises with `"FAILFAST"`. Unlike `spark.read.json`, which stops
    after the first value, this also treats trailing content as malformed. Soft-deleted files in a
    raw folder are skipped.
    """
    error_message = concat(lit("Malformed JSON in "), "name")
    fallback_by_mode = {
        "PERMISSIVE": array(lit(None)),
        "DROPMALFORMED": array(),
        "FAILFAST": raise_error(error_message),
    }
    records = coalesce(
        parse_object_array("value", f"struct<{schema}>"), fallback_by_mode[mode]
    )
    listing = RawFolder(spark, path).listing()
    contents = listing.withColumn("value", read_file_content(spark, path, col("name")))
    return contents.select(inline(when(col("value").rlike(r"\S"), records)))


def _extract_number_from_filename(prefix: str) -> Column:
    return regexp_extract(substring_index("name", "/", -1), f"{prefix}_(-?[0-9]+)", 1)


@dataclass(frozen=True)
class RawFolder:
    """A landing folder for raw feed pages."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession, path: str, subfolders: int) -> "RawFolder":
        """Create a raw folder with a custom subfolder count. Use about one per 10,000 pages."""
        if HadoopPath(spark, path).names():
            raise FileExistsError(
                f"{path} is in use, so its pages already have their places"
            )
        HadoopPath(spark, f"{path}/_subfolders").write_text(f"{subfolders:d}")
        return cls(spark, path)

    @property
    def subfolders(self) -> int:
        config_file = HadoopPath(self.spark, f"{self.path}/_subfolders")
        return (
            int(config_file.read_text())
            if config_file.exists()
            else DEFAULT_SUBFOLDER_COUNT
        )

    @property
    def journal(self) -> Table:
        """The audit table of each run's expected pages, their status and their `landed` flag."""
        return Table.open(self.spark, f"{self.path}/_journal")

    @property
    def _withdrawn(self) -> Table:
        return Table.open(self.spark, f"{self.path}/_withdrawn")

    def _stored_files(self) -> DataFrame:
        return list_named_files(self.spark, self.path).select(
            _extract_number_from_filename("feed").try_cast("long").alias("feed_id"),
            _extract_number_from_filename("page").try_cast("int").alias("page"),
            "modified_at",
            "name",
        )

    def listing(self, among: DataFrame | None = None) -> DataFrame:
        """List the `feed_id`, `page`, `modified_at` and relative `name` of each active file.

        If `among` is given, only files matching its `feed_id` and `page` are listed.
        """
        files = all_files = self._stored_files()
        if (tombstones := self._withdrawn).exists:
            files = anti_join(files, tombstones.read(), FILE_KEY)
        if among is not None:
            files = semi_join(files, among, FILE_KEY)
        # After a join, Spark coalesces these small rows into few partitions. Repartition to restore
        # parallelism, since each row represents a whole file.
        return (
            all_files
            if files is all_files
            else files.repartition(get_shuffle_partitions(files), "name")
        )

    def withdrawn_files(self) -> DataFrame:
        """Like `listing`, but for soft-deleted files, which a retention policy may remove."""
        all_files = self._stored_files()
        return semi_join(all_files, self._withdrawn.read_or_empty(all_files), FILE_KEY)

    def records(self, schema: str, mode: ParseMode = "PERMISSIVE") -> DataFrame:
        """Read the records of all active files using `read_json`."""
        return read_json(self.spark, self.path, schema, mode)

    def files(self, among: DataFrame | None = None) -> DataFrame:
        """Return one row per file: `feed_id`, `page`, `modified_at` and `body`.

        `among` and filters on the first three columns are pushed down to the listing, so excluded
        files are never opened.
        """
        body = rtrim(read_file_content(self.spark, self.path, col("name")), lit("\n"))
        return self.listing(among).select(*FILE_KEY, "modified_at", body.alias("body"))

    def inventory(self) -> DataFrame:
        """Return each file with the `run_id` that last wrote it and its current `record_count`."""
        files = self.files().select(
            *FILE_KEY, array_length("body").alias("record_count")
        )
        journal = self.journal
        if journal.exists:
            writes_by_file = journal.read().filter("landed").groupBy(*FILE_KEY)
            latest_runs = writes_by_file.agg(
                max_by("run_id", "landing").alias("run_id")
            )
            files = files.join(latest_runs, FILE_KEY, "left")
        else:
            files = files.withColumn("run_id", lit(None).cast("long"))
        return files.select(*FILE_KEY, "run_id", "record_count")

    def land(self, pages: DataFrame) -> None:
        """Write each `body` to the file for its `feed_id` and `page`. Other files are unchanged."""
        file_name = format_string("feed_%d_page_%d.json", *FILE_KEY)
        rel_path = format_string(
            "%02d/%s", crc32(file_name) % self.subfolders, file_name
        )
        # JSON allows tabs exactly where it allows line breaks, so parsed values are unaffected.
        line = replace(replace("body", lit("\n"), lit("\t")), lit("\r"), lit("\t"))
        content = concat(line, lit("\n"))
        write_named_files(
            pages.select(rel_path.alias("name"), content.alias("content")), self.path
        )
        if (tombstones := self._withdrawn).exists:
            tombstones.replace(anti_join(tombstones.read(), pages, FILE_KEY))

    def replace_feeds(self, feeds: DataFrame, pages: DataFrame) -> None:
        """Replace all files of `feeds` with `pages`, leaving other feeds unchanged.

        Both old and new files are tombstoned first, and the new ones become visible once all are
        written. If the job fails midway, readers see no data for these feeds rather than a mix of
        old and new pages.
        """
        old_files = semi_join(self._stored_files(), feeds, ["feed_id"])
        file_keys = old_files.select(*FILE_KEY).union(pages.select(*FILE_KEY))
        tombstones = self._withdrawn
        tombstones.replace(
            tombstones.read_or_empty(file_keys).union(file_keys).distinct()
        )
        self.land(pages)

    def log(
        self,
        classified_pages: DataFrame,
        landed_pages: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> DataFrame:
        """Append classified pages to the journal with a `landed` flag and return the new rows."""
        journal = self.journal
        landed_flags = landed_pages.select("run_id", "page", lit(True).alias("landed"))
        entries = classified_pages.join(
            landed_flags, ["run_id", "page"], "left"
        ).fillna({"landed": False})
        journal = journal.append(
            entries.withColumn("landing", lit(journal.version + 1)), metadata
        )
        return get_latest_journal_entries(journal)


def get_latest_journal_entries(journal: Table) -> DataFrame:
    """Return the entries from the latest commit to a raw folder's journal."""
    return journal.read().filter(col("landing") == journal.version).drop("landing")


def write_raw_pages(pages: DataFrame, path: str) -> RawFolder:
    """Write pages (`feed_id`, `page`, `body`) into a raw folder, which is created if missing."""
    folder = RawFolder(pages.sparkSession, path)
    folder.land(pages)
    return folder
