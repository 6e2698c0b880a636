"""Pivot long-format tables into CSV matrices with one column per system, and read them back.

Columns are written and read by position and the header is treated as a data row, because run IDs
that differ only in case, or that equal a margin's label, would collide as Spark column names.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankgauge.errors import ValidationError
from rankgauge.functions.text import to_number
from rankgauge.operators.skew import hot_keys_removed, number_rows
from rankgauge.operators.summaries import (
    OVERALL,
    extract_metric_depth,
    extract_metric_family,
)
from rankgauge.sources.reports import CSV_OPTIONS
from rankgauge.sources.versions import resolve_current_version_path
from rankgauge.workspace import create_dataframe, materialize

ROWS_PER_PAGE = 100_000

_POSITION_DIGITS = 4
_PARTITIONED_PATH_PATTERN = re.compile(
    r"/family=(?P<family>\w+)/depth=(?P<depth>\d+)/page=\d+/[^/]+$"
)
_SINGLE_FILE_PATTERN = re.compile(
    r"/(?P<family>[a-z]+)_at_(?P<depth>\d+)(?:_matrix)?\.csv$", re.I
)
_FAMILY_ALIASES = {"p": "P", "precision": "P", "map": "MAP", "ndcg": "nDCG"}


def build_sortable_label(label: Column | str, position: Column | None = None) -> Column:
    """Build a row or column label that sorts by ``position`` and then by code point."""
    position = F.lit(0) if position is None else position.cast("int")
    return F.concat(F.lpad(position.cast("string"), _POSITION_DIGITS, "0"), label)


def write_matrices(
    cells: DataFrame, path: str, partition_cols: Sequence[str], index_label: str
) -> None:
    """Write one CSV matrix per distinct value of ``partition_cols``, in partition directories.

    ``cells`` has a ``value`` column, plus ``row`` and ``column`` labels from
    ``build_sortable_label``. ``index_label`` is the header of the first column. The rows are
    systems or metrics, so each matrix is pivoted in a single task.
    """
    pivoted, labels = _pivot(cells, partition_cols, together=partition_cols)
    with hot_keys_removed():
        _write_pages(
            pivoted, [index_label, *labels], path, partition_cols, ROWS_PER_PAGE
        )


def write_score_matrices(
    scores: DataFrame, path: str, rows_per_page: int = ROWS_PER_PAGE
) -> None:
    """Write a topic-by-system matrix per metric family and depth, with ``Overall`` margins last.

    The margins are the means of the non-null cells in each row and column.
    """
    partition_cols = ["family", "depth"]
    cells = scores.select(
        extract_metric_family(),
        extract_metric_depth(),
        build_sortable_label("topic_id"),
        build_sortable_label("run_id"),
        "value",
    )
    topic_rows, run_ids = _pivot(
        cells.toDF(*partition_cols, "row", "column", "value"),
        partition_cols,
        together=["row"],
    )
    *score_cols, margin_col = _positional_column_names(len(run_ids) + 1)
    non_null_scores = F.array_compact(F.array(*score_cols).cast("array<double>"))
    row_sum = F.aggregate(non_null_scores, F.lit(0.0), lambda acc, x: acc + x)
    topic_rows = materialize(
        topic_rows.withColumn(margin_col, row_sum / F.size(non_null_scores))
    )
    column_means = map(F.avg, [*score_cols, margin_col])
    margin_rows = topic_rows.groupBy(*partition_cols).agg(
        build_sortable_label(F.lit(OVERALL), F.lit(1)), *column_means
    )
    _write_pages(
        topic_rows.union(margin_rows),
        ["topic_id", *run_ids, OVERALL],
        path,
        partition_cols,
        rows_per_page,
    )


def _positional_column_names(count: int) -> list[str]:
    return [f"_c{position}" for position in range(count)]


def _pivot(
    cells: DataFrame, group_cols: Sequence[str], together: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Pivot cells into positional columns, and return the result with the column labels.

    Repartitioning by ``together`` first lets both steps of the pivot share one shuffle.
    """
    max_columns = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pivot_values = sorted(
        row.column for row in cells.select("column").distinct().take(max_columns + 1)
    )
    if len(pivot_values) > max_columns:
        raise ValueError(
            f"A matrix has over {max_columns} columns; raise spark.sql.pivotMaxValues"
        )
    pivoted = (
        cells.repartition(*together)
        .groupBy(*group_cols, "row")
        .pivot("column", pivot_values)
        .max("value")
    )
    labels = [value[_POSITION_DIGITS:] for value in pivot_values]
    return (
        pivoted.toDF(*group_cols, "row", *_positional_column_names(len(labels))),
        labels,
    )


def _write_pages(
    df: DataFrame,
    header: Sequence[str],
    path: str,
    partition_cols: Sequence[str],
    rows_per_page: int,
) -> None:
    """Write sorted rows in pages, each with a header, so that tasks can write in parallel."""
    field_exprs = [
        f"substr(row, {_POSITION_DIGITS + 1})",
        *_positional_column_names(len(header) - 1),
    ]
    data_row = F.expr(
        "array({})".format(", ".join(f"string({expr})" for expr in field_exprs))
    )
    row_index = F.col("pos") - 1
    header_and_row = F.array(F.lit(list(header)), data_row)
    lines = F.when(row_index % rows_per_page == 0, header_and_row).otherwise(
        F.array(data_row)
    )
    page_key = [*partition_cols, "page"]
    (
        number_rows(df, partition_cols, [F.asc("row")])
        .withColumn("page", F.floor(row_index / rows_per_page))
        .select(*page_key, "pos", F.posexplode(lines).alias("part", "line"))
        .repartition(*page_key)
        .sortWithinPartitions(*page_key, "pos", "part")
        .selectExpr(
            *page_key, *[f"line[{position}]" for position in range(len(header))]
        )
        .write.options(**CSV_OPTIONS)
        .partitionBy(*page_key)
        .csv(path)
    )


class SavedMatrices(NamedTuple):
    """The ``metric`` and ``run_id`` of every column, even empty ones, and the per-topic scores."""

    systems: DataFrame
    scores: DataFrame


def read_score_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the scores from ``read_saved_matrices``."""
    return read_saved_matrices(spark, folder).scores


def read_saved_matrices(spark: SparkSession, folder: str) -> SavedMatrices:
    """Read all matrices under a folder, excluding their margins.

    Discovers the output of ``write_score_matrices`` and single files named like ``MAP_at_10.csv``.
    A cell that is empty or not a finite number is treated as a missing score.
    """
    folder = resolve_current_version_path(spark, folder)
    paths_by_metric = defaultdict(list)
    for uri in sorted(spark.read.text(folder, recursiveFileLookup=True).inputFiles()):
        path = unquote(uri)
        match = _PARTITIONED_PATH_PATTERN.search(path) or _SINGLE_FILE_PATTERN.search(
            path
        )
        family = match and _FAMILY_ALIASES.get(match["family"].lower())
        if family:
            paths_by_metric[f"{family}@{match['depth']}"].append(path)
    if not paths_by_metric:
        raise ValidationError("no_matrices", f"There are no score matrices in {folder}")
    headers = {
        metric: _read_header(spark, paths[0])
        for metric, paths in paths_by_metric.items()
    }
    systems = [
        (metric, run_id)
        for metric, header in headers.items()
        for run_id in _extract_run_ids(header)
    ]
    rows = reduce(
        DataFrame.union,
        (_read_rows(spark, m, headers[m], paths_by_metric[m]) for m in paths_by_metric),
    )
    value = to_number(F.trim("cell"))
    scores = (
        _drop_margin_rows(materialize(rows))
        .select("metric", "topic_id", F.inline(F.arrays_zip("run_id", "cell")))
        .select("run_id", "topic_id", "metric", value.alias("value"))
        .where(F.abs("value") < float("inf"))
    )
    return SavedMatrices(
        create_dataframe(spark, systems, "metric string, run_id string"), scores
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    header_row = spark.read.options(multiLine=True, **CSV_OPTIONS).csv(path).first()
    return [label or "" for label in header_row]


def _extract_run_ids(header: list[str]) -> list[str]:
    return header[1:-1] if header[-1] == OVERALL else header[1:]


def _read_rows(
    spark: SparkSession, metric: str, header: list[str], paths: list[str]
) -> DataFrame:
    """Read a matrix's rows, each with parallel arrays of run IDs and cell values."""
    options = {**CSV_OPTIONS, "multiLine": "true"}
    run_ids = _extract_run_ids(header)
    topic_col, *value_cols = _positional_column_names(len(header))
    schema = ", ".join(f"{name} string" for name in [topic_col, *value_cols])
    page = F.regexp_extract("_metadata.file_path", r"/page=(\d+)/[^/]+$", 1).try_cast(
        "long"
    )
    return (
        spark.read.options(header=True, **options)
        .csv(paths, schema)
        .select(
            F.lit(metric).alias("metric"),
            F.struct(
                page.alias("page"), F.monotonically_increasing_id().alias("row")
            ).alias("place"),
            F.coalesce(topic_col, F.lit("")).alias("topic_id"),
            F.lit(run_ids).alias("run_id"),
            F.array(*value_cols[: len(run_ids)]).alias("cell"),
        )
    )


def _drop_margin_rows(df: DataFrame) -> DataFrame:
    """Drop each matrix's last ``Overall`` row. An earlier one is a real topic with that ID."""
    is_overall = F.col("topic_id") == OVERALL
    last_position = F.max("place").over(Window.partitionBy("metric"))
    overall_rows = df.where(is_overall).withColumn(
        "is_last", F.col("place") == last_position
    )
    return df.where(~is_overall).union(
        overall_rows.where(~F.col("is_last")).drop("is_last")
    )
