import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from reelyard.session import build_session
from reelyard.sinks.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import CLUSTER_LIKE_CONF, session_settings, write_tables

# Each example runs a Spark job over a batch of values, so a few are enough. Shrinking is skipped as it takes minutes.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.001,awkward",
        help="data to run every job on: folders of TEST_DATA_DIR, 'awkward' and 'empty', separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "dataset_name" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset_name", metafunc.config.getoption("datasets").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reelyard tests",
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A time zone with daylight saving time exposes unintended conversions of timestamp_ntz values.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def cluster_like(spark):
    """Force large-data query plans by disabling automatic broadcast joins and partition coalescing."""
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def dataset(request, dataset_name, tmp_path):
    """Return the dataset's directory. The ``awkward`` edge-case dataset also enables large-data query plans."""
    if dataset_name == "awkward":
        request.getfixturevalue("cluster_like")
        return request.getfixturevalue("awkward_dir")
    if dataset_name == "empty":
        return write_tables(tmp_path / "empty")
    return str(request.getfixturevalue("data_root") / dataset_name)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
