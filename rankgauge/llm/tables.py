"""DataFrame helpers shared by the operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankgauge.operators.skew import broadcast_if_small

_LANE_BITS = 12
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return the composite document key: a struct of ``doc_id`` and a hash of ``text``.

    Struct fields use null-safe equality, so a row with a null ID is still a valid document. Rows
    that share only an ID are different documents, and duplicate rows are the same document.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each row's key, aliased as ``document``, and its ``text``."""
    return documents.select(
        document_key().alias("document"), F.col("text").alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {col.lower() for col in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join on the first column of ``lookup_df``, nesting its columns in a struct.

    Return the joined DataFrame and the name of the struct column.
    """
    struct_col = unique_column_name(df, "_found")
    struct_df = lookup_df.select(F.struct("*").alias(struct_col))
    return (
        df.join(struct_df, join_key == F.col(struct_col)[lookup_df.columns[0]], how),
        struct_col,
    )


def without(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join against the ``document`` keys of a materialized table, preserving all columns."""
    keys_df = broadcast_if_small(rejected_df.select("document"))
    return join_as_struct(documents, document_key(), keys_df, "left_anti")[0]


def add_shuffled_row_number(
    materialized_df: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    seed: int,
    step: Column | None = None,
) -> DataFrame:
    """Add a zero-based row ``number`` within each group, ordered by a seeded hash of ``id_cols``.

    Each row advances the count by ``step`` (default 1). The top bits of the hash assign rows to
    4,096 buckets that are numbered in parallel, so no task sorts a whole group.
    """
    bucketed_df = materialized_df.withColumns(
        {
            "_draw": F.xxhash64(F.lit(seed), *id_cols),
            "_step": F.lit(1) if step is None else step,
        }
    ).withColumn("_lane", F.shiftright("_draw", 64 - _LANE_BITS))
    running_window = Window.rowsBetween(Window.unboundedPreceding, 0)
    group_window = running_window.partitionBy(group_col).orderBy("_lane")
    bucket_window = running_window.partitionBy(group_col, "_lane").orderBy(
        "_draw", *id_cols
    )
    bucket_offsets_df = (
        bucketed_df.groupBy(group_col, "_lane")
        .agg(F.sum("_step").alias("_step"))
        .select(
            group_col,
            "_lane",
            (F.sum("_step").over(group_window) - F.col("_step")).alias("_start"),
        )
    )
    return (
        bucketed_df.withColumn(
            "_before", F.sum("_step").over(bucket_window) - F.col("_step")
        )
        .join(bucket_offsets_df, [group_col, "_lane"])
        .select(
            *materialized_df.columns,
            (F.col("_start") + F.col("_before")).alias("number")
        )
    )


@contextmanager
def spent_shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, so iterative jobs do not fill the disks.

    Only the context that enabled the setting disables it, so contexts may nest and overlap.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
