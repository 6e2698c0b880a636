"""Publish a job's tables atomically, as one version of its output folder."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankgauge.sources.versions import VersionedOutput

# Standard CSV that preserves IDs verbatim: quotes are doubled and whitespace is never trimmed.
CSV_OPTIONS = {
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted IDs.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MAX_PARALLEL_WRITES = 4


@dataclass(frozen=True)
class Published:
    """A job's published output: the folder containing everything it wrote, and its main table."""

    folder: str
    table: DataFrame


def add_timestamp(name: str) -> str:
    """Append the current UTC timestamp to ``name``."""
    return f"{name}_{datetime.now(UTC):%Y%m%d_%H%M%S}"


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Write CSV part files with headers, sorted by ``order_by`` or else in the existing order."""
    sorted_df = df.orderBy(*order_by) if order_by else df
    sorted_df.write.options(header=True, **CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv``. Fails if a header or value does not match the schema."""
    reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    )
    return reader.schema(schema).csv(path)


class ReportWriter:
    """Writes one output version. Its tables are independent, so they are written concurrently."""

    def __init__(self, spark: SparkSession, folder: str, pool: ThreadPoolExecutor):
        self.folder = folder
        self._spark = spark
        self._pool = pool
        self._writes: list[Future] = []

    def add(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Schedule ``write_fn`` with the output path for ``name``, and return that path."""
        path = f"{self.folder}/{name}"
        write_in_job_group = inheritable_thread_target(self._spark)(write_fn)
        self._writes.append(
            self._pool.submit(copy_context().run, write_in_job_group, path)
        )
        return path

    def csv(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> str:
        return self.add(f"{name}.csv", lambda path: write_csv(df, path, order_by))

    def parquet(self, name: str, df: DataFrame) -> str:
        return self.add(f"{name}.parquet", df.write.parquet)

    def wait(self) -> None:
        """Wait for all submitted writes, and re-raise the first failure."""
        for future in self._writes:
            future.result()


@contextmanager
def publish(
    spark: SparkSession, output: str, label: str = ""
) -> Iterator[ReportWriter]:
    """Yield a writer for a new report version, and commit the version once all writes succeed."""
    with (
        VersionedOutput(spark, output).add(label) as version,
        ThreadPoolExecutor(_MAX_PARALLEL_WRITES) as pool,
    ):
        report = ReportWriter(spark, version.path, pool)
        yield report
        report.wait()


def publish_table(df: DataFrame, output: str, name: str) -> Published:
    """Publish a single table as Parquet, and read it back from the published path."""
    spark = df.sparkSession
    with publish(spark, output) as report:
        path = report.parquet(name, df)
    return Published(report.folder, spark.read.schema(df.schema).parquet(path))
