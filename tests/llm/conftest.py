"""Fixtures for the corpus tests."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from rankgauge.llm.queries import ALL_QUERIES
from tests.llm.corpora import LARGE_SCALE_CONF
from tests.support.builders import settings


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths. Tests without this fixture use the small-table paths."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def sample(sample_campaign) -> str:
    """Return the directory containing the sample tables."""
    return sample_campaign.folder


@pytest.fixture(scope="session")
def on_sample(spark: SparkSession, sample: str) -> dict[str, DataFrame]:
    """Run all queries on the sample tables, concurrently because they mostly wait on scheduling."""
    with ThreadPoolExecutor(len(ALL_QUERIES)) as pool:
        return dict(
            pool.map(lambda query: (query.__name__, query(spark, sample)), ALL_QUERIES)
        )
