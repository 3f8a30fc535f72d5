import os

import pytest

from sightline.session import build_session
from tests import made_up
from tests.helpers import SMALL_LIMITS, session_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "sightline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xms1500m -Xmn600m -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Synthetic tables with hot keys, negative and very large ids, dangling foreign keys and edge-case text."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Populated lookups, travelers and requests, with empty visit and workbook tables."""
    tables = {**made_up.make_skewed_tables(), "visits": [], "visit_workbooks": []}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def small_limits(spark):
    """Lower the size limits so that small inputs exercise the code paths for very large tables."""
    with session_settings(spark, SMALL_LIMITS):
        yield


@pytest.fixture(params=["direct", "partitioned"])
def both_paths(request):
    """Run a test once with the default limits and once with ``small_limits``."""
    if request.param == "partitioned":
        request.getfixturevalue("small_limits")


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def any_data(request):
    """Parametrize a test over the medium, edge-case and empty data folders."""
    return request.getfixturevalue(request.param)
