"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rankgauge.queries import (
    agreement,
    collection,
    differences,
    effectiveness,
    file_jobs,
    predictions,
    profiles,
    run_files,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    run_files,
    file_jobs,
    profiles,
    effectiveness,
    agreement,
    differences,
    collection,
    predictions,
    updates,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
