import pytest

from atalaya.session import build_session
from tests import odd_tables
from tests.support import LARGE_DATA_CONF, get_sample_data_dir, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a time zone with DST to expose time-zone-dependent behavior."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Tests run thousands of short plans once each, so the optimizing JIT only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tests", "local[*]", overrides) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def two_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_folder):
    return get_sample_data_dir("sf0.01") if request.param == "sample" else odd_folder


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.make_all_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
