import os
from contextlib import contextmanager

import pytest

from tests.awkward_exports import generate_edge_case_tables
from tests.support import write_exports
from tierlake.filesystem import HadoopPath
from tierlake.plans.refresh import Lake
from tierlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs run faster with C1-only JIT compilation and a large codegen cache.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory that contains the exports for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def exports(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_exports(spark, tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def path(tmp_path) -> str:
    """Return a path that does not exist yet, for a table or a raw data directory."""
    return str(tmp_path / "data set")


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Inject a crash between a table's data write and its commit, and expect the block to raise."""
    original_write_text = HadoopPath.write_text

    @contextmanager
    def fail_before_commit(table_path: str):
        def write_or_fail(file: HadoopPath, text: str) -> None:
            if f"{table_path}/_pointer/" in file.qualified():
                raise RuntimeError("killed by the test")
            original_write_text(file, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="killed by the test"
        ):
            patch.setattr(HadoopPath, "write_text", write_or_fail)
            yield

    return fail_before_commit
