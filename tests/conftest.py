"""Shared SparkSession and dataset fixtures, and a marker to run parametrized cases concurrently."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from qxbook.session import build_session
from tests.awkward_book import generate_edge_case_book
from tests.support import write_book

OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem):
    """Run all selected cases of a ``concurrent`` test in a thread pool and report each separately.

    Jobs on tiny datasets are dominated by single-threaded query planning. All cases run when
    pytest reaches the first one, so they share its fixtures.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        test_func = pyfuncitem.function
        shared_args = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_func).parameters
        }
        with ThreadPoolExecutor(os.cpu_count()) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_func:
                    item.stash[OUTCOME_KEY] = pool.submit(
                        test_func, **{**shared_args, **item.callspec.params}
                    )
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.maxMetadataStringLength": "999",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with DST: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_book(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_book(seed=1)
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    """Parametrize a test over the realistic sample dataset and the edge-case dataset."""
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.001")


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
