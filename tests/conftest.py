"""Shared pytest fixtures for the Spark session and test datasets."""

import contextlib
import os
from pathlib import Path

import pytest

from shelfrank.operators.splitting import create_holdout
from shelfrank.session import build_session
from shelfrank.sources.dataset import Dataset
from shelfrank.sources.store import Store
from tests.building import TINY_LIMITS, settings, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC.

    It starts in a temporary directory so that, as on a cluster, the package is not on the workers' path.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    overrides = {
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with contextlib.chdir(work_dir):
        return build_session("local[*]", overrides)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def medium_split(spark, medium_dir):
    return create_holdout(Dataset(spark, medium_dir).ratings)


@pytest.fixture(scope="session")
def awkward_split(spark, awkward_dir):
    return create_holdout(Dataset(spark, awkward_dir).ratings)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_limits(spark):
    with settings(spark, TINY_LIMITS):
        yield
