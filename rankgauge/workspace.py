"""Intermediate tables, stored in the checkpoint directory shared by all executors.

A result that is read several times, or that feeds the next iteration, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, protects it against executor loss, and gives
Spark the table's actual size, which determines whether it can be broadcast in a join.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import is_dataclass
from functools import wraps
from pathlib import Path
from typing import ParamSpec, TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankgauge.sources.filesystem import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")

# Scratch tables written by this process, keyed by unique name. No other table is ever deleted.
_scratch_paths: dict[str, SharedPath] = {}
_created_in_scope: ContextVar[set[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="rankgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_schema: StructType | None = None) -> DataFrame:
    """Compute ``df`` once, write it to the checkpoint directory as Parquet and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    name = path.rpartition("/")[2]
    _scratch_paths[name] = SharedPath(spark, path)
    created = _created_in_scope.get()
    if created is not None:
        created.add(name)
    df.write.parquet(path)
    return spark.read.schema(read_schema or df.schema).parquet(path)


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only when nothing will read them again."""
    _remove_scratch_paths(_get_input_dir_names(dfs))


def checkpoint_iteration(state: DataFrame, next_state: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration and release the state it was computed from."""
    materialized = materialize(next_state)
    release(state)
    return materialized


@contextmanager
def scratch_scope() -> Iterator[list[object]]:
    """On exit, delete the tables that ``materialize`` wrote inside this context.

    Tables read by a result appended to the yielded list are retained and move to the outer scope.
    """
    created: set[str] = set()
    results: list[object] = []
    token = _created_in_scope.set(created)
    try:
        yield results
    finally:
        _created_in_scope.reset(token)
        referenced = created and created & _get_input_dir_names(results)
        _remove_scratch_paths(created - referenced)
        if (outer_scope := _created_in_scope.get()) is not None:
            outer_scope |= referenced


def tidy(job: Callable[_Arguments, _Result]) -> Callable[_Arguments, _Result]:
    """Decorate a job to clean up its scratch tables, except those its result still reads."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        with scratch_scope() as results:
            results.append(result := job(*args, **kwargs))
        return result

    return wrapper


def _remove_scratch_paths(names: Iterable[str]) -> None:
    for name in names:
        if path := _scratch_paths.pop(name, None):
            path.remove()


def get_size_in_bytes(obj: object) -> int:
    """Return the total input file size of a DataFrame, or of those in a dataclass or collection."""
    return sum(file_index.sizeInBytes() for file_index in _get_file_indexes(obj))


def find_dataframes(obj: object) -> list[DataFrame]:
    """Return all DataFrames in ``obj``, recursing into dataclasses, mappings, lists and tuples."""
    if is_dataclass(obj):
        obj = vars(obj)
    if isinstance(obj, Mapping):
        obj = list(obj.values())
    if isinstance(obj, list | tuple):
        return [df for item in obj for df in find_dataframes(item)]
    return [obj] if isinstance(obj, DataFrame) else []


def _get_input_dir_names(obj: object) -> set[str]:
    """Return the base names of the paths read by the DataFrames in ``obj``."""
    root_paths = (
        file_index.rootPaths().take(1) for file_index in _get_file_indexes(obj)
    )
    return {
        path.getName() for paths in root_paths for path in _scala_seq_to_list(paths)
    }


def _get_file_indexes(obj: object) -> list[JavaObject]:
    plans = (df._jdf.queryExecution().analyzed() for df in find_dataframes(obj))
    return [
        leaf.relation().location()
        for plan in plans
        for subplan in [plan, *_scala_seq_to_list(plan.subqueriesAll())]
        for leaf in _scala_seq_to_list(subplan.collectLeaves())
        if leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    ]


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
