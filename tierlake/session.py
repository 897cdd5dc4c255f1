"""SparkSession configuration tuned for this library's jobs. Using it is optional."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Raw pages are small files. The default open cost would pack only 32 of them per task.
    "spark.sql.files.openCostInBytes": "256k",
    # A row can hold a full JSON page, so the default batch of 4,096 rows can exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streaming state grows with the number of distinct records, so it must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, listing directories on the driver is cheaper than launching a listing job, and
# small inputs still benefit from running on all cores.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and cluster config override the recommended defaults."""
    builder = SparkSession.builder.appName("tierlake").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_settings = SINGLE_MACHINE_SETTINGS if is_local_mode(spark) else {}
    for name, value in (RECOMMENDED_SETTINGS | local_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
