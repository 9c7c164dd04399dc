from __future__ import annotations

import itertools

import pytest

from coachlake import build_session
from tests.oddities import make_edge_case_tables
from tests.support import LARGE_SCALE_CONFIG, data_folder, settings, write_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(params=["small", "large"])
def either_path(request, spark):
    """Run a test twice: with the default config and with the large-table code paths enabled."""
    with settings(spark, LARGE_SCALE_CONFIG if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def business() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_database(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def database(tmp_path):
    """Return a factory that writes the given tables to a new database and returns its path."""
    counter = itertools.count()
    return lambda **tables: write_database(
        tmp_path / f"source{next(counter)}", **tables
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
