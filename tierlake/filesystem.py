"""Hadoop FileSystem wrappers for local, HDFS and object store paths."""

import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=32)
def _get_hadoop_class(sc: SparkContext, class_name: str):
    return getattr(sc._jvm, f"org.apache.hadoop.fs.{class_name}")


class HadoopPath:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = _get_hadoop_class(spark.sparkContext, "Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List a directory's entry names or a file's own name. Empty if the path does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def has_match(self) -> bool:
        """Return whether this path matches anything as a glob pattern."""
        return bool(self._fs.globStatus(self._path))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write via a temp file and rename to avoid partial reads. An existing file may be briefly absent."""
        temp_path = HadoopPath(
            self._spark, f"{self._path.getParent()}/.{uuid.uuid4().hex}"
        )._path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        sc = self._spark.sparkContext
        rename_enum = _get_hadoop_class(sc, "Options$Rename")
        options = sc._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        _get_hadoop_class(sc, "FileUtil").rename(
            self._fs, temp_path, self._path, options
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)


class ManagedFolder(HadoopPath):
    """A uniquely named directory created by this run. The library never deletes any other path."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, temporary: bool = True
    ):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()
        if temporary:
            self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now. Temporary directories are otherwise deleted on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
