"""Shared Spark session and campaign fixtures."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rankgauge.queries.catalog import all_queries
from rankgauge.session import build_session
from tests.support.builders import CLUSTER_LIKE_CONF
from tests.support.campaigns import Campaign, generate_edge_case_tables, write_campaign
from tests.support.compare import collect_rows

SYNTHETIC = "made-up"


def _sample_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--campaign",
        action="append",
        help=f"a folder in TEST_DATA_DIR, or {SYNTHETIC!r}, to check the queries on; may be repeated",
    )
    parser.addoption(
        "--as-on-a-cluster",
        action="store_true",
        help="check the queries without automatic broadcasts, colocated and with many hot keys",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "campaign" in metafunc.fixturenames:
        names = metafunc.config.getoption("campaign", None) or [SYNTHETIC, "sf0.01"]
        metafunc.parametrize("campaign", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(
    pytestconfig: pytest.Config, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[SparkSession]:
    settings = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    if pytestconfig.getoption("as_on_a_cluster", False):
        settings |= CLUSTER_LIKE_CONF
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_campaign(tmp_path_factory: pytest.TempPathFactory) -> Campaign:
    return write_campaign(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def sample_campaign() -> Campaign:
    return Campaign(_sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def campaign(request: pytest.FixtureRequest) -> Campaign:
    if request.param == SYNTHETIC:
        return request.getfixturevalue("odd_campaign")
    return Campaign(_sample_folder(request.param))


@pytest.fixture(scope="module")
def answers(
    request: pytest.FixtureRequest, spark: SparkSession, campaign: Campaign
) -> Iterator[dict[str, Future]]:
    """Yield futures of ``(columns, rows)``, keyed by query name, for the module's selected tests.

    Small queries mostly wait on scheduling, so several run concurrently.
    """

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        df = all_queries()[name](spark, campaign.folder)
        return df.columns, collect_rows(df)

    query_names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module and "answers" in test.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)
