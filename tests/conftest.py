import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fleetlake.session import local_session
from fleetlake.sources.lake import Lake
from tests import awkward_fleet
from tests.building import write_tables

_RESULT_FUTURE_KEY = pytest.StashKey[Future]()
_MAX_CONCURRENT_CASES = 4


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run the cases of a test marked ``overlapped`` concurrently, each in its own Spark session.

    Small jobs spend most of their time in single-threaded query planning. Fixtures are shared across cases.
    """
    if not pyfuncitem.get_closest_marker("overlapped"):
        return None
    if _RESULT_FUTURE_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
            for case in (
                item for item in pyfuncitem.session.items if item.function is test_func
            ):
                kwargs = (
                    fixtures
                    | case.callspec.params
                    | {"spark": fixtures["spark"].newSession()}
                )
                case.stash[_RESULT_FUTURE_KEY] = pool.submit(test_func, **kwargs)
    pyfuncitem.stash[_RESULT_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), *awkward_fleet.build_fleet_data()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {}, {})


@pytest.fixture(scope="session")
def data_dirs(sample_dir, large_sample_dir, awkward_dir):
    return {
        "sample": sample_dir,
        "large_sample": large_sample_dir,
        "awkward": awkward_dir,
    }
