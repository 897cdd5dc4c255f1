"""Replay archived tables through a streaming job, e.g. for backfills or testing."""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tierlake.scratch import FAST_PARQUET_OPTIONS, create_scratch_folder, scratch_scope


@scratch_scope()
def replay(
    job: Callable[..., DataStreamWriter],
    *sources: tuple[DataFrame, str],
    deliveries: int = 3
) -> None:
    """Run `job` with one stream per source, given as (DataFrame, arrival timestamp column).

    The rows are split by arrival time into `deliveries` batches of similar size. Each batch is
    written to the streams' input directories; the job then resumes from its checkpoint, processes
    the new files and stops.
    """
    spark = sources[0][0].sparkSession
    arrival_dfs = (
        df.select(unix_micros(arrival_col).alias("micros"))
        for df, arrival_col in sources
    )
    fractions = [i / deliveries for i in range(1, deliveries + 1)]
    quantiles = (
        reduce(DataFrame.union, arrival_dfs)
        .agg(percentile_approx("micros", fractions, 100))
        .first()[0]
    )
    boundaries = [timestamp_micros(lit(end)) for end in (quantiles or [])[:-1]]

    input_dirs = [create_scratch_folder(spark, "inbox") for _ in sources]
    streams = [
        spark.readStream.schema(df.schema).parquet(input_dir)
        for (df, _), input_dir in zip(sources, input_dirs)
    ]
    writer = job(*streams).option(
        "checkpointLocation", create_scratch_folder(spark, "stream")
    )
    for start, end in pairwise([None, *boundaries, None]):
        for (df, arrival_col), input_dir in zip(sources, input_dirs):
            if start is not None:
                df = df.filter(col(arrival_col) > start)
            if end is not None:
                df = df.filter(col(arrival_col) <= end)
            df.write.mode("append").options(**FAST_PARQUET_OPTIONS).parquet(input_dir)
        writer.trigger(availableNow=True).start().awaitTermination()
