import contextlib
import os

import pytest

from hoopline.scratch import CHECKPOINT_DIR_KEY
from hoopline.session import build_session
from hoopline.sources.landed import LandingZone
from hoopline.sources.warehouse import Warehouse
from tests.odd_league import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the mid-sized sample tables, which are big enough to evaluate a model."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small synthetic tables with edge cases and hot keys, and return their directory."""
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return LandingZone(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
