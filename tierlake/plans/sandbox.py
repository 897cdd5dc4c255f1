"""A temporary lake seeded from exports, for running jobs without affecting production data."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tierlake.breweries import BREWERIES
from tierlake.plans.refresh import Lake
from tierlake.scratch import create_scratch_folder
from tierlake.sources.exports import read_export
from tierlake.sources.raw_folder import write_raw_pages
from tierlake.sources.tables import Table
from tierlake.spec import DatasetSpec

# The named queries use fixed run times so that their results are reproducible.
CURATION_TIME = datetime(2024, 3, 12, 21, tzinfo=UTC)
REFRESH_TIME = datetime(2024, 3, 15, 23, tzinfo=UTC)


def create_sandbox_lake(
    spark: SparkSession,
    exports_dir: str,
    spec: DatasetSpec = BREWERIES,
    *,
    raw: bool = False,
    curated: bool = False,
    summary: bool = False,
) -> Lake:
    """Create a lake in scratch space, seeding only the selected layers from their exports."""
    lake = Lake.under(create_scratch_folder(spark, "lake"))
    if raw:
        write_raw_pages(read_export(spark, exports_dir, "raw_files"), lake.raw)
    if curated:
        df = read_export(spark, exports_dir, "stored_breweries")
        Table.open(spark, lake.curated).replace(
            df, spec.partition_by, layout=spec.curated_layout
        )
    if summary:
        df = read_export(spark, exports_dir, "stored_counts")
        Table.open(spark, lake.summary).replace(df, layout=spec.summary_layout)
    return lake
