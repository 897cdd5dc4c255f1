"""Materialize intermediate results in the cluster's shared checkpoint directory.

Data written there survives executor loss, so only the executor's running tasks need to be rerun.
"""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tierlake.filesystem import ManagedFolder
from tierlake.session import is_local_mode

# Disabling dictionary encoding speeds up writes and keeps file sizes closer to in-memory sizes.
FAST_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}

# Spark reads row groups in batches of up to 4,096 rows, regardless of row size. When each row holds
# a whole response page, small row groups are needed to keep a batch from exhausting the heap.
LARGE_ROW_PARQUET_OPTIONS = FAST_PARQUET_OPTIONS | {
    "parquet.block.size": str(4 << 20),
    "parquet.block.row.count.limit": "256",
    "parquet.page.size.row.check.min": "8",
}

# Environment variable that sets the scratch directory for local-mode sessions with no checkpoint
# directory. If it is unset, they fall back to the warehouse directory.
LOCAL_SCRATCH_ENV_VAR = "TIERLAKE_LOCAL_SCRATCH"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir := configured_dir or spark.sparkContext.getCheckpointDir():
        return checkpoint_dir
    if is_local_mode(spark):
        return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """Create an empty folder accessible to all executors and return its path.

    It is deleted when the enclosing `scratch_scope` exits or, without one, on application shutdown.
    """
    folder = ManagedFolder(spark, _get_shared_folder(spark), f"tierlake-{label}")
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder.qualified()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block or decorated function when it exits."""
    created_folders: list[ManagedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def _write_and_read_back(
    path: str, rows: DataFrame, options: Mapping = FAST_PARQUET_OPTIONS
) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, options: Mapping = FAST_PARQUET_OPTIONS) -> DataFrame:
    """Write `rows` to scratch Parquet files with the given `options` and read them back.

    This computes the rows once, truncates lineage, enables column pruning downstream, and gives
    Spark accurate size statistics for choosing between a broadcast and a shuffle join.
    """
    return _write_and_read_back(create_scratch_folder(rows.sparkSession), rows, options)


@contextmanager
def materialized_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files when the block exits. Intended for large results."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, _get_shared_folder(spark), "tierlake-scratch")
    try:
        yield _write_and_read_back(folder.qualified(), rows)
    finally:
        folder.remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count."""
    materialized, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized, metrics["count"]
