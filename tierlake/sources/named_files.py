"""A source and sink with one file per row, where a column provides the file name.

Spark lists input files on the driver, generates output file names itself and commits the files from
the driver. Here, tasks list, read and write files directly, so throughput scales with the cluster.
Writes are idempotent: a retried task just rewrites the same files.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from tierlake.filesystem import HadoopPath
from tierlake.operators.ranking import get_shuffle_partitions
from tierlake.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Object stores have no directories, and an object becomes visible only once fully written.
_OBJECT_STORES = ("s3", "gcs", "abfs")

# A batch is flushed once it reaches either limit. Files are never split across batches.
_FILES_PER_BATCH = 64
_BYTES_PER_BATCH = 1 << 20
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": _FILES_PER_BATCH,
    "spark.sql.execution.arrow.maxBytesPerBatch": _BYTES_PER_BATCH,
}

_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_file": pa.bool_(),
    }
)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI. The two differ for S3 and Azure Blob Storage."""
    uri = re.sub(r"^s3[an]:", "s3:", uri)
    return re.sub(r"^wasb(s?://[^/.]+)\.blob\.", r"abfs\1.dfs.", uri)


def _read_bytes(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def read_named_file(uri: str) -> bytes:
    """Read a single file as bytes. Intended for use inside a task."""
    return _read_bytes(*FileSystem.from_uri(to_arrow_uri(uri)))


def iter_file_batches(
    files: Iterable, size_fn: Callable[..., int] = len
) -> Iterator[list]:
    """Lazily yield `files` in order, in batches limited by file count and total size."""
    batch, batch_bytes = [], 0
    for file in files:
        batch.append(file)
        batch_bytes += size_fn(file)
        if len(batch) == _FILES_PER_BATCH or batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _folder_uri(spark: SparkSession, folder: str) -> str:
    return to_arrow_uri(quote(HadoopPath(spark, folder).qualified(), safe=":/@"))


def _list_entries(
    fs: FileSystem, root: str, folder: str, recursive: bool
) -> pa.RecordBatch:
    entries = fs.get_file_info(
        FileSelector(posixpath.join(root, folder), recursive=recursive)
    )
    named_entries = ((entry.path[len(root) :].lstrip("/"), entry) for entry in entries)
    rows = [
        {"name": name, "modified_at": entry.mtime, "is_file": entry.is_file}
        for name, entry in named_entries
        if not re.search(r"(^|/)[._]", name)
    ]
    return pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def list_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative `name` and `modified_at` of all files under a folder.

    Subfolders are distributed across tasks and listed in parallel. As in Spark's built-in readers,
    files and folders whose names start with `.` or `_` are ignored.
    """
    uri = _folder_uri(spark, folder)

    def list_top_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Drain the single-row input: Spark only reuses a Python worker that has consumed all of it.
        for _ in batches:
            yield _list_entries(*FileSystem.from_uri(uri), "", recursive=False)

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.cast(_ENTRY_SCHEMA)
            for entry in batch.to_pylist():
                if not entry["is_file"]:
                    yield _list_entries(fs, root, entry["name"], recursive=True)

    top_level = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, from_arrow_schema(_ENTRY_SCHEMA)
    )
    entries = top_level.repartition(get_shuffle_partitions(top_level)).mapInArrow(
        list_subfolders, top_level.schema
    )
    return entries.where("is_file").drop("is_file")


def read_file_content(spark: SparkSession, folder: str, file_name: Column) -> Column:
    """Read `file_name` under `folder` as a string. No file is opened for filtered-out rows."""
    uri = _folder_uri(spark, folder)

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = FileSystem.from_uri(uri)
        for names in batches:
            contents = (_read_bytes(fs, f"{root}/{name}") for name in names.to_pylist())
            for content_batch in iter_file_batches(contents):
                yield pa.array(content_batch, pa.binary())

    return read_files(file_name).cast("string")


def _write_file(fs: FileSystem, path: str, content: pa.Buffer) -> None:
    if fs.type_name in _OBJECT_STORES:
        staging_path = path
    else:
        folder = posixpath.dirname(path)
        fs.create_dir(folder)
        staging_path = f"{folder}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(staging_path, compression=None) as stream:
        stream.write(content)
    if staging_path != path:
        fs.move(staging_path, path)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink Arrow batches. The default suits small rows; only config can change it."""
    original_settings = {name: spark.conf.get(name) for name in _BATCH_SETTINGS}
    for name, value in _BATCH_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to its relative path `name`. Each file is written atomically.

    Rows that share a name must be exact duplicates. Each task deduplicates its own rows, so no
    shuffle is needed. A task buffers about 1 MB of files at a time, or a single larger file.
    """
    HadoopPath(files.sparkSession, folder).make_folder()
    uri = _folder_uri(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        written_names = set()
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                if name not in written_names:
                    _write_file(fs, f"{root}/{name}", content.as_buffer())
                    written_names.add(name)
            yield batch.select(["name"])

    written_df = files.select("name", "content").mapInArrow(
        write_partition, "name string"
    )
    with _limit_arrow_batch_size(files.sparkSession):
        written_df.write.format("noop").mode("append").save()
