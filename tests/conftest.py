"""Fixtures for the shared Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from clientela.operators.skew import HOT_KEY_ROWS_SETTING
from clientela.sources.lake import Lake
from tests import made_up
from tests.tables import session_settings, write_data_folder

pytest.register_assert_rewrite("tests.compare")
settings.register_profile(
    "spark", max_examples=4, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")

# Exercise cluster-scale code paths on small inputs: no auto-broadcast and a low hot-key threshold.
_LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS_SETTING: 4}
# Tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, _LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), made_up.STORED_RECORDS, made_up.FILES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {}, {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
