import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from citerate.runtime import get_session
from tests.support.awkward_tables import write_edge_case_tables

# Only the library is shipped to executors, so plugins defined in tests must be pickled by value.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # Retry failed tasks once to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=300m",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root folder of the test tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Folder of the smallest-scale tables, each extended with synthetic edge-case rows."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", folder)
    return str(folder)
