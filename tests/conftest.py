"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import io
import os

import pytest
from pyspark.sql import DataFrameWriter

from flowcast.session import build_session
from tests.support.awkward import write_edge_case_network

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to three weeks of sample data for about forty stations."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the path to three weeks of sample data for a few stations."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small hand-built station network that is mostly edge cases, and return its path."""
    return write_edge_case_network(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plans of a test's Parquet writes and checkpoints, which a job's result does not expose."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            with contextlib.redirect_stdout(io.StringIO()) as plan:
                get_df(self).explain("formatted")
            plans.append(plan.getvalue())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    return plans
