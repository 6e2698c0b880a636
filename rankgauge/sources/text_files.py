"""Read text files into a DataFrame of lines with their source file names and line numbers."""

import logging
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankgauge.functions.kernels import stream_lines
from rankgauge.operators.skew import broadcast_if_small
from rankgauge.schema import RUN_LINES_SCHEMA
from rankgauge.sources.filesystem import SharedPath, escape_glob
from rankgauge.workspace import create_dataframe, materialize

logger = logging.getLogger(__name__)

# File names that Spark's readers skip, and compressed formats that PyArrow can validate on read.
_HIDDEN_FILE_PATTERN = r"^[_.]|\._COPYING_$"
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst)$"


def _decoded_file_name() -> Column:
    """Return each row's source file name, decoded from Spark's percent-encoded form."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name).alias("file_name")


def _list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    root = SharedPath(spark, path)
    hidden_names = [
        name for name in root.names() if re.search(_HIDDEN_FILE_PATTERN, name)
    ]
    entries = [
        root if root.is_file() else SharedPath(spark, f"{path}/{n}")
        for n in hidden_names
    ]
    return [entry.uri() for entry in entries if entry.is_file()]


def _list_file_uris(spark: SparkSession, path: str, hidden: bool) -> DataFrame:
    SharedPath(spark, path).require()
    uris = spark.read.text(path).inputFiles() + (
        _list_hidden_files(spark, path) if hidden else []
    )
    uri_by_name = {unquote(uri.rpartition("/")[2]): uri for uri in uris}
    return create_dataframe(spark, uri_by_name.items(), "file_name string, uri string")


def get_source_fingerprint(df: DataFrame) -> DataFrame:
    """Return the path, size and modification time of each input file, for change detection.

    Falls back to ``df`` itself if it has no input files.
    """
    paths = [escape_glob(unquote(uri)) for uri in df.inputFiles()]
    if not paths:
        return df
    return df.sparkSession.read.format("binaryFile").load(paths).drop("content")


def list_files(spark: SparkSession, path: str, hidden: bool = False) -> DataFrame:
    """List each file's ``file_name`` and ``modified_at``, including hidden files if ``hidden``.

    ``modified_at`` is null for empty and hidden files.
    """
    file_names = _list_file_uris(spark, path, hidden).select("file_name")
    modification_times = (
        spark.read.format("binaryFile")
        .load(path)
        .select(_decoded_file_name(), F.col("modificationTime").alias("modified_at"))
    )
    return file_names.join(modification_times, "file_name", "left")


def read_lines(
    spark: SparkSession,
    path: str,
    *,
    only: Column | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read a plain or compressed file, or a folder, as ``file_name``, ``line_no``, ``line_text``.

    ``only`` is a filter on ``file_name``. ``line_no`` is null unless ``numbered`` is set, which
    requires materializing the lines. A file that cannot be decompressed fails the job.
    """
    SharedPath(spark, path).require()
    raw_lines = spark.read.text(path, lineSep="\n")
    lines = raw_lines.select(
        _decoded_file_name(),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
    if only is not None:
        lines = lines.where(only)
    lines = (
        _add_line_numbers(lines)
        if numbered
        else lines.withColumn("line_no", F.lit(None))
    )
    return lines.select("file_name", F.col("line_no").cast("long"), "line_text")


def read_intact_files(
    spark: SparkSession, path: str, only: Column | None = None
) -> DataFrame:
    """Read numbered lines from every fully readable file, including hidden files.

    Corrupt files are logged and skipped entirely, so a partial read is never taken as complete.
    """
    only = F.lit(True) if only is None else only
    use_arrow = F.col("file_name").rlike(
        f"{_HIDDEN_FILE_PATTERN}|{_COMPRESSED_FILE_PATTERN}"
    )
    files = _list_file_uris(spark, path, hidden=True).where(only & use_arrow)
    repartitioned = files.repartition(spark.sparkContext.defaultParallelism)
    arrow_lines = materialize(repartitioned.mapInArrow(stream_lines, RUN_LINES_SCHEMA))
    corrupt_files = materialize(
        arrow_lines.where(F.isnull("line_no")).select("file_name")
    )
    for row in corrupt_files.toLocalIterator():
        logger.warning("%s cannot be read to its end", row.file_name)
    intact_lines = arrow_lines.join(
        broadcast_if_small(corrupt_files), "file_name", "left_anti"
    )
    return read_lines(spark, path, only=only & ~use_arrow, numbered=True).union(
        intact_lines
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number lines within each file split, offset by the line count of the preceding splits."""
    split_key = ["file_name", "split_start"]
    lines = materialize(lines.withColumn("serial", F.monotonically_increasing_id()))
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets = lines.groupBy(*split_key).agg(
        (F.sum(F.count("*")).over(cumulative_window) - F.max("serial")).alias("shift")
    )
    lines_with_offsets = lines.join(broadcast_if_small(materialize(offsets)), split_key)
    return lines_with_offsets.withColumn("line_no", F.col("serial") + F.col("shift"))
