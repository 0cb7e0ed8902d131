"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.made_up import EDGE_CASE_ROWS, write_sources
from wardlake.session import build_session
from wardlake.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a DST time zone, to verify that results are time zone independent."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test inputs are too small to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory):
    """A source directory containing only the synthetic edge-case rows."""
    return write_sources(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture
def lake(spark, tmp_path):
    """An empty lake at a path that requires URI escaping."""
    return Lake(spark, str(tmp_path / "the lake+1"))


@pytest.fixture
def configure(spark):
    """A function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)
