"""Temporary Spark config overrides that a job needs, regardless of who built the session.

Spark estimates a table's size from its files, which says little about its size in memory.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import wraps
from threading import Lock
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from rankgauge.workspace import get_size_in_bytes, find_dataframes

TASK_BYTES_SETTING = "spark.rankgauge.inputBytesPerTask"

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")

# About a million result rows: each takes roughly six bytes in Parquet but hundreds in task memory.
_DEFAULT_TASK_BYTES = "6m"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_BROADCAST_THRESHOLD_SETTINGS = [
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
]

# Maps (session, config key) to (original value, number of active overrides).
_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_lock = Lock()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override settings. If contexts overlap, the last to exit restores a setting."""
    with _lock:
        for key, value in settings.items():
            original, ref_count = _overrides.get(
                (spark, key), (spark.conf.get(key, None), 0)
            )
            _overrides[spark, key] = original, ref_count + 1
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _lock:
            for key in settings:
                original, ref_count = _overrides.pop((spark, key))
                if ref_count > 1:
                    _overrides[spark, key] = original, ref_count - 1
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def disable_auto_broadcast(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable automatic broadcasts, so only hinted tables pass through the driver."""
    return overridden(spark, dict.fromkeys(_BROADCAST_THRESHOLD_SETTINGS, -1))


def limit_task_size(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes, so larger inputs create more tasks instead of spilling.

    Session settings that already produce smaller tasks are preserved.
    """
    spark = inputs[0].sparkSession
    bytes_per_task = _parse_byte_size(
        spark.conf.get(TASK_BYTES_SETTING, _DEFAULT_TASK_BYTES)
    )
    limits = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.openCostInBytes": bytes_per_task // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * bytes_per_task,
    }
    settings = {
        key: min(limit, _parse_byte_size(spark.conf.get(key)))
        for key, limit in limits.items()
    }
    min_partitions = math.ceil(get_size_in_bytes(inputs) / bytes_per_task)
    settings[_SHUFFLE_PARTITIONS_SETTING] = max(
        min_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    )
    return overridden(spark, settings)


def in_small_tasks(job: Callable[_Arguments, _Result]) -> Callable[_Arguments, _Result]:
    """Decorate a job to run under ``limit_task_size``, sized for its DataFrame arguments."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        with limit_task_size(*find_dataframes([args, kwargs])):
            return job(*args, **kwargs)

    return wrapper


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
