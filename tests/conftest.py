import os
from pathlib import Path

import pytest

from starsift.session import build_session
from starsift.sources.warehouse import Warehouse
from tests.support.datasets import Dataset, make_dirty_copy
from tests.support.odd_shop import make_edge_case_shop
from tests.support.rows import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder instead of a roughened copy of sf0.01",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[3]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so limit retained plans and reduce file creation overhead.
        "spark.sql.ui.retainedExecutions": "200",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork -XX:ReservedCodeCacheSize=512m",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("starsift-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request, tmp_path_factory):
    """Return a realistic dataset with a few thousand rows."""
    tables_dir = request.config.getoption("--tables")
    if tables_dir:
        return Dataset(tables_dir)
    return make_dirty_copy(
        Path(os.environ["TEST_DATA_DIR"], "sf0.01"), tmp_path_factory.mktemp("sample")
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a small dataset of edge cases."""
    return make_edge_case_shop(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample", "odd"])
def data(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse_with(spark, tmp_path):
    """Return a factory that builds a warehouse from input tables given as lists of rows."""

    def build_warehouse(**tables):
        write_tables(tmp_path / "input", **tables)
        return Warehouse(spark, str(tmp_path / "input"), str(tmp_path / "output"))

    return build_warehouse


@pytest.fixture
def settings(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    """Simulate a cluster by using more shuffle partitions and disabling coalescing and automatic broadcast joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
