"""Parquet tables with atomic writes: readers never see a partial write.

Overwriting a Parquet folder in place destroys the table if the job fails, and is impossible for a
job that also reads it. Spark therefore writes every change to a new folder, and a small pointer
file then lists the folders that make up the table:

    curated/_write=v1-3f2a/country=Norland/part-0.parquet
    curated/_write=v2-9c1e/country=Norland/part-0.parquet
    curated/_pointer/0.json

Not every file system can replace a file atomically, so the pointer alternates between two file
names and readers use the newer one. No history is kept. Concurrent writers are not supported.
"""

import dataclasses
import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, from_json, lit, struct
from pyspark.sql.types import StructType

from tierlake.filesystem import HadoopPath, ManagedFolder
from tierlake.operators.layout import Layout
from tierlake.operators.merge import require_same_columns
from tierlake.scratch import scratch_scope
from tierlake.sources import partition_names
from tierlake.sources.partition_names import Partition, parse_partition_path

CommitMetadata = Mapping[str, object]
Audit = Callable[[DataFrame], None]

# Tiered compaction: every 16th append compacts the previous 15, every 256th the previous 255, etc.
FOLD_EVERY = 16

# Merges rewrite whole partitions, so use strong compression unless the session sets a codec.
DEFAULT_CODEC = "zstd"

_written_folder_cache: dict[tuple[str, str], ManagedFolder] = {}


@dataclasses.dataclass(frozen=True)
class Table:
    """An immutable snapshot of a table. Every write returns the resulting snapshot.

    `marks` is commit metadata that tracks each writer's progress, such as a stream's last batch ID.
    It is committed atomically with the data, and a write whose marks are already committed is
    skipped, so a retried job applies its change exactly once.
    """

    spark: SparkSession
    path: str
    version: int = 0
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    marks: CommitMetadata = dataclasses.field(default_factory=dict)
    has_stand_ins: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open a table, which need not exist yet."""
        pointers = [_pointer(spark, path, version) for version in (0, 1)]
        states = [
            json.loads(pointer.read_text()) for pointer in pointers if pointer.exists()
        ]
        if not states:
            return cls(spark, str(path))
        state = max(states, key=lambda state: state["version"])
        return cls(
            spark, str(path), **state | {"schema": StructType.fromJson(state["schema"])}
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    def has(self, marks: CommitMetadata | None) -> bool:
        """Return whether a write with this commit metadata has already been committed."""
        return bool(marks) and all(
            self.marks.get(name) == marks[name] for name in marks
        )

    def side(self, name: str) -> "Table":
        """Open a side table, used for auxiliary output such as rejected rows and reports."""
        return Table.open(self.spark, f"{self.path}/_{name}")

    def read(self, with_metadata: bool = False) -> DataFrame:
        """Read the table, optionally including Spark's `_metadata` file column."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._rows_of(self._listed_files, ["_metadata"] if with_metadata else [])

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame like `template_df` if it does not exist."""
        return self.read() if self.exists else template_df.limit(0)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return self._rows_of(self._listed_files.filter(self._lies_in(partitions)))

    def within_partitions(
        self, df: DataFrame, partitions: Iterable[Partition]
    ) -> DataFrame:
        """Filter `df` to the rows that belong to the given partitions."""
        nested_df = df.select(struct("*").alias("_row"), *self.partition_by)
        encoded_df = partition_names.encode_partition_values(
            nested_df, self.partition_by
        )
        return encoded_df.filter(self._lies_in(partitions)).select("_row.*")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of `df` belong to, one entry per partition folder."""
        encoded_df = partition_names.encode_partition_values(df, self.partition_by)
        return {
            tuple(row)
            for row in encoded_df.select(*self._partition_values()).distinct().collect()
        }

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        marks: CommitMetadata | None = None,
        audit: Audit | None = None,
        *,
        layout: Layout | None = None,
        rebalance: bool = True,
        rows_per_file: int | None = None,
    ) -> "Table":
        """Overwrite the table with `df`, applying `layout` if given.

        `audit` validates the written data before it is published, and aborts the commit by raising.
        Without a layout, `rebalance` shuffles the rows so that a small partition becomes one file
        and a large one is written by many tasks. Disable it if `df` is already laid out.
        """
        if self.has(marks):
            return self
        folder = self._write(df, partition_by, layout, rebalance, rows_per_file)
        return self._publish(df.schema, partition_by, [], folder, marks, audit)

    def append(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        partition_by: Sequence[str] = (),
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        rebalance: bool = True,
    ) -> "Table":
        """Append `df`, creating a table partitioned by `partition_by` if none exists.

        Recent appends are periodically compacted into one folder after applying `compact_fn`, which
        may drop rows. The folder count therefore grows logarithmically with the number of appends.
        """
        if not self.exists or self.has(marks):
            return self.replace(df, partition_by, marks, rebalance=rebalance)
        require_same_columns(self.schema, df.schema)
        version, span = self.version + 1, 1
        while version % (span * FOLD_EVERY) == 0:
            span *= FOLD_EVERY
        retained = [
            folder
            for folder in self.folders
            if _parse_folder_version(folder) <= version - span
        ]
        if to_compact := self.folders[len(retained) :]:
            df = compact_fn(
                dataclasses.replace(self, folders=to_compact).read().unionByName(df)
            )
        folder = self._write(
            df, self.partition_by, rebalance=rebalance or bool(to_compact)
        )
        return self._publish(self.schema, self.partition_by, retained, folder, marks)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        marks: CommitMetadata | None = None,
        layout: Layout | None = None,
        rebalance: bool = True,
    ) -> "Table":
        """Drop the given partitions and add `df`, without rewriting the other partitions."""
        if not self.partition_by or self.has(marks):
            return self.replace(df, marks=marks, layout=layout)
        require_same_columns(self.schema, df.schema)
        dropped = set(partitions)
        retained = [
            leaf
            for leaf in self._leaves(self.folders)
            if parse_partition_path(leaf) not in dropped
        ]
        folder = self._write(df, self.partition_by, layout, rebalance)
        return self._publish(self.schema, self.partition_by, retained, folder, marks)

    def unused_folders(self) -> list[str]:
        """List the write folders and partition folders that the table no longer references.

        Once they are deleted, any Parquet reader sees exactly the table's rows.
        """
        used = set(self.folders)
        used_writes = {folder.split("/")[0] for folder in self.folders}
        all_writes = {
            n
            for n in HadoopPath(self.spark, self.path).names()
            if n.startswith("_write=")
        }
        return sorted(
            (all_writes - used_writes) | set(self._leaves(used_writes - used)) - used
        )

    def expire(self) -> list[str]:
        """Delete unreferenced writes made by this run and return the remaining `unused_folders`.

        Call this only when no reader is using an older snapshot. Data written by earlier runs is
        never deleted here; that is left to the storage retention policy.
        """
        current = Table.open(self.spark, self.path)
        for name in current.unused_folders():
            if managed_folder := _written_folder_cache.pop((self.path, name), None):
                managed_folder.remove()
        return current.unused_folders()

    @cached_property
    def _listed_files(self) -> DataFrame:
        schema = partition_names.get_encoded_schema(self.schema, self.partition_by)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in self.folders))

    def _rows_of(
        self, files: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        columns = [*self.schema.names, *extra_columns]
        if self.has_stand_ins:
            return partition_names.decode_partition_values(
                files, self.partition_by, columns
            )
        return files.select(*columns)

    def _partition_values(self) -> list[Column]:
        return [col(name).cast("string") for name in self.partition_by]

    def _lies_in(self, partitions: Iterable[Partition]) -> Column:
        target_partitions = from_json(
            lit(json.dumps(list(partitions))), "array<array<string>>"
        )
        return array_contains(target_partitions, array(*self._partition_values()))

    def _leaves(self, folders: Iterable[str]) -> list[str]:
        """Recursively list the leaf partition folders under the given folders."""
        leaves = []
        for folder in folders:
            if folder.count("/") == len(self.partition_by):
                leaves.append(folder)
            else:
                names = HadoopPath(self.spark, f"{self.path}/{folder}").names()
                leaves += self._leaves(
                    f"{folder}/{name}" for name in names if "=" in name
                )
        return leaves

    def _holds_other_data(self) -> bool:
        return any(
            name[0] not in "._" for name in HadoopPath(self.spark, self.path).names()
        )

    @scratch_scope()
    def _write(
        self, df, partition_by, layout=None, rebalance=True, rows_per_file=None
    ) -> str:
        if not self.exists and self._holds_other_data():
            raise FileExistsError(
                f"{self.path} holds other data; write the table to a new folder"
            )
        df = partition_names.encode_partition_values(df, partition_by)
        if layout:
            df = layout.arrange(df, partition_by)
            rows_per_file = layout.rows_per_file
        elif partition_by and rebalance:
            df = df.hint("rebalance", *partition_by)
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        writer = (
            df.write.mode("append")
            .partitionBy(*partition_by)
            .option("compression", codec)
        )
        if rows_per_file is not None:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        folder = ManagedFolder(
            self.spark, self.path, f"_write=v{self.version + 1}", temporary=False
        )
        _written_folder_cache[self.path, folder.name] = folder
        writer.parquet(f"{self.path}/{folder.name}")
        return folder.name

    def _publish(
        self, schema, partition_by, kept, new_folder, marks, audit=None
    ) -> "Table":
        def has_hashed_value(name: str) -> bool:
            parent_glob = "*/" * partition_by.index(name)
            pattern = f"{self.path}/{new_folder}/{parent_glob}*={partition_names.HASH_PREFIX}*"
            return HadoopPath(self.spark, pattern).has_match()

        string_columns = partition_names.get_string_partition_columns(
            schema, partition_by
        )
        state = {
            "version": self.version + 1,
            "partition_by": list(partition_by),
            "folders": [*kept, new_folder],
            "marks": {**self.marks, **(marks or {})},
            "has_stand_ins": bool(kept and self.has_stand_ins)
            or any(map(has_hashed_value, string_columns)),
        }
        snapshot = Table(self.spark, self.path, schema=schema, **state)
        if audit:
            audit(snapshot.read())
        if Table.open(self.spark, self.path).version != self.version:
            raise FileExistsError(f"Another writer has changed {self.path}")
        pointer_json = json.dumps({"schema": schema.jsonValue(), **state})
        _pointer(self.spark, self.path, snapshot.version).write_text(pointer_json)
        return snapshot


def _pointer(spark: SparkSession, path: str, version: int) -> HadoopPath:
    return HadoopPath(spark, f"{path}/_pointer/{version % 2}.json")


def _parse_folder_version(folder: str) -> int:
    return int(re.match(r"_write=v(\d+)", folder)[1])


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a tierlake table, plain Parquet, or a Delta table if the session has Delta Lake.

    Pass `schema` for partitioned plain Parquet: it preserves the column order and prevents a
    partition value like `007` from being inferred as a number.
    """
    table = Table.open(spark, path)
    if table.exists:
        return table.read()
    if table.unused_folders():
        raise FileNotFoundError(f"The first write to {path} has not finished")
    if HadoopPath(spark, f"{path}/_delta_log").exists():
        return spark.read.format("delta").load(path)
    if schema is None:
        return spark.read.parquet(path)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(df: DataFrame, path: str) -> Table:
    """Create or overwrite an unpartitioned table with `df`."""
    return Table.open(df.sparkSession, path).replace(df)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> Table:
    """Create or overwrite a table with `df`, partitioned by the `by` columns."""
    return Table.open(df.sparkSession, path).replace(df, by)
