"""Shared fixtures for the Spark session and crawl datasets."""

import os
from pathlib import Path

import pytest

from tests.odd_crawl import write_edge_case_crawl
from tests.support import write_crawl
from viewledger.session import build_session
from viewledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow two attempts per task so that it is retried, as it would be after executor loss.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            # The test datasets are too small to justify the optimising JIT compiler's overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so use one with a fractional-hour UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_crawl(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_crawl(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_crawl(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_crawl(tmp_path_factory):
    return write_edge_case_crawl(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_crawl(tmp_path_factory):
    return write_crawl(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "analytics"))
