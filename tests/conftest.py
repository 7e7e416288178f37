import os
from pathlib import Path

import pytest

from searoom.session import build_session
from searoom.sources import scratch
from tests import made_up

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "searoom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many code paths briefly, so the optimising JIT compiler is not worth its cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module", autouse=True)
def awkward_time_zone(spark):
    """Run tests at UTC-03:30 to catch results that depend on the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def scratch_dir(tmp_path_factory, monkeypatch):
    """Redirect scratch tables to a per-test directory so the test can check for leftover files."""
    scratch_root = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(scratch, "_shared_root", lambda spark: scratch_root.as_uri())
    return scratch_root
