import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playlake.functions.slicing import SLICE_ROWS_SETTING
from playlake.session import JOB_SETTINGS, default_settings
from playlake.sources.scratch import SHARED_FOLDER_SETTING
from tests.support.awkward import generate_edge_case_tables
from tests.support.build import write_dataset
from tests.support.site import Deployment


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session whose time zone has a half-hour offset and DST, to catch time-zone-dependent results.

    Failed tasks are retried, as on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=JOB_SETTINGS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def dataset_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> Deployment:
    return Deployment(spark, tmp_path)


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that a few dozen rows exercise the skew-handling path."""
    with default_settings(spark, {SLICE_ROWS_SETTING: "12"}):
        yield
