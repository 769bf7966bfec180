import os
from functools import cache
from pathlib import Path

import hypothesis
import pytest

from cotejo.session import build_session, run_concurrently
from cotejo.sinks.store import Store
from tests.checks import QueryResult, get_final_plan
from tests.inputs import messy_tables, write_tables

# Each Hypothesis example runs a Spark job, so use a small number of large examples.
hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the folder containing the medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Write small tables with many nulls, duplicates, key collisions and unparseable values."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(request) -> str:
    """Return the input folder selected through indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def on_every_input(spark, messy, sample, empty):
    """Return a cached function that runs a report on the three standard inputs concurrently."""

    def run_report(folder, report) -> QueryResult:
        df = report(spark, folder)
        return QueryResult(df.columns, df.collect(), get_final_plan(df))

    folders = (messy, sample, empty)
    return cache(
        lambda report: run_concurrently(
            spark, run_report, dict.fromkeys(folders, report)
        )
    )


@pytest.fixture
def result(on_every_input, folder):
    """Return a function that gets a report's rows for the test's input folder."""
    return lambda report: on_every_input(report)[folder].rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
