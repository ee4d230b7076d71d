import os

import pytest

from tabrisk import get_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving and small Arrow batches to check that results depend on neither.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "400",
        # The tests run many short jobs, which finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_folder):
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def tables(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up.write_tables(
        made_up.awkward_tables(), tmp_path_factory.mktemp("awkward")
    )
