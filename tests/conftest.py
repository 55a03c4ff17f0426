import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from pricetide.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from pricetide.session import build_session
from pricetide.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, which gain nothing from the optimizing JIT.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.showConsoleProgress": "false",
            # A half-hour offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def hot_keys(spark):
    """Force small inputs through the skew-handling paths: slicing, salting and no broadcast."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "3")
    spark.conf.set(BROADCAST_BYTES_SETTING, "0")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)
    spark.conf.unset(BROADCAST_BYTES_SETTING)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    with ExitStack() as stack:

        def set_conf(name: str, value: object) -> None:
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield set_conf
