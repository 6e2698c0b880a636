"""Skew-aware joins, sorts and row numbering.

Windows and shuffle joins send all rows with the same key to one task. A single ranking or a heavily
duplicated document may account for a third of the table, so operators on result rows use these
helpers. Skew handling only affects how rows are partitioned, never which rows are returned.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.workspace import materialize

MIN_HOT_KEY_ROWS_CONF = "spark.rankgauge.minHotKeyRows"
MAX_BROADCAST_ROWS_CONF = "spark.rankgauge.maxBroadcastRows"

_DEFAULT_MIN_HOT_KEY_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 50
# One task may merge up to this multiple of the hot key threshold (a million rows by default).
_MERGE_FACTOR = 20
_SALT_BUCKETS = 1000
_DEFAULT_MAX_BROADCAST_ROWS = 100_000
_MAX_PUSHDOWN_VALUES = 200
_ROWS_PER_TASK = 1_000_000

_skew_is_possible: ContextVar[bool] = ContextVar("skew_is_possible", default=True)


@contextmanager
def hot_keys_removed() -> Iterator[None]:
    """Disable skew handling for plans built in this block, for data known to have no hot keys."""
    token = _skew_is_possible.set(False)
    try:
        yield
    finally:
        _skew_is_possible.reset(token)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(
    rows: DataFrame, key_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition about ``n_rows`` rows into bounded-size partitions by a non-skewed key."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(n_rows / _ROWS_PER_TASK)), *key_cols
    )


def _get_min_hot_key_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_HOT_KEY_ROWS_CONF, str(_DEFAULT_MIN_HOT_KEY_ROWS))
    )


def find_hot_keys(rows: DataFrame, *keys: Sequence[str]) -> list[list[int]]:
    """Return the hashes of the hot keys for each list of key columns.

    A hot key fills at least half a shuffle partition, so there are at most twice as many hot keys
    as partitions. Counts are estimated from a small sample in one scan. A wrong estimate or a hash
    collision only affects how a key is processed, not the result.
    """
    if not _skew_is_possible.get():
        return [[] for _ in keys]
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / _get_min_hot_key_rows(rows))
    return find_hot_keys_from_counts(
        rows.sample(fraction, seed=0), F.lit(1 / fraction), *keys
    )


def find_hot_keys_from_counts(
    df: DataFrame, weight: Column, *keys: Sequence[str]
) -> list[list[int]]:
    """Return hot key hashes without sampling, counting each input row as ``weight`` rows."""
    hashes = F.array(*[F.xxhash64(*key_cols) for key_cols in keys])
    key_counts = (
        df.select(F.posexplode(hashes).alias("key_no", "hash"), weight.alias("size"))
        .groupBy("key_no", "hash")
        .agg(F.sum("size").alias("size"))
    )
    rows_per_partition = (
        key_counts.agg(F.sum("size")).scalar() / len(keys) / get_shuffle_partitions(df)
    )
    threshold = F.greatest(rows_per_partition / 2, F.lit(_get_min_hot_key_rows(df)))
    hot_keys = key_counts.where(F.col("size") >= threshold).collect()
    return [
        [row.hash for row in hot_keys if row.key_no == index]
        for index in range(len(keys))
    ]


def is_hot_key(key_cols: Sequence[str], hot: Sequence[int]) -> Column:
    """Return whether the row's key is among those found by ``find_hot_keys``. Never null."""
    return F.xxhash64(*key_cols).isin(list(hot))


def _get_max_broadcast_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_CONF, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    )


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count a materialized DataFrame and add a broadcast hint if it is within the row limit."""
    max_rows = _get_max_broadcast_rows(df) if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= max_rows else df


def filter_by_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Keep the rows that match a single-column DataFrame of distinct values.

    ``values`` should be materialized or cheap to compute. Small sets are pushed down as a filter,
    which lets the scan skip whole files. Larger sets use a semi-join.
    """
    (column,) = values.columns
    first_values = [row[column] for row in values.take(_MAX_PUSHDOWN_VALUES + 1)]
    if len(first_values) <= _MAX_PUSHDOWN_VALUES:
        return rows.where(F.col(column).isin(first_values))
    return filter_by_keys(rows, values, "left_semi").select(rows.columns)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join rows to an aggregated lookup table that has one row per join key.

    Rows with ``hot`` keys, from ``find_hot_keys``, avoid the shuffle through a broadcast join on
    just those keys. For the rest, Spark broadcasts the lookup if it is small enough and otherwise
    splits skewed partitions. Splitting requires both sides to come directly from a shuffle, which
    an aggregate on the join keys does not, so ``coalesce`` is used to force a new shuffle.
    """
    if not hot:
        return rows.join(lookup.coalesce(get_shuffle_partitions(rows)), list(on), how)
    is_hot = is_hot_key(on, hot)
    hot_joined = rows.where(is_hot).join(
        F.broadcast(lookup.where(is_hot)), list(on), how
    )
    return lookup_join(rows.where(~is_hot), lookup, on, how).union(hot_joined)


def join_materialized(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, width: float = 1
) -> DataFrame:
    """Join a potentially skewed DataFrame to a materialized lookup table.

    The lookup is broadcast if its row count times ``width``, its relative row size, is within the
    broadcast limit. Otherwise, hot keys are detected and joined separately.
    """
    if lookup.count() * width <= _get_max_broadcast_rows(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    (hot,) = find_hot_keys(rows, on)
    return lookup_join(rows, lookup, on, how, hot)


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join a potentially skewed DataFrame to a materialized table of keys."""
    return join_materialized(rows, keys, keys.columns, how)


def _with_input_split(rows: DataFrame) -> DataFrame:
    """Add ``_split``, which tells apart copies of one row that were read by different tasks.

    Unlike a random salt, it is the same when a lost task is run again.
    """
    return rows.withColumn("_split", F.spark_partition_id())


def sort_rows(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """All rows in order, without sending all the copies of one row to the same task."""
    return _with_input_split(rows).orderBy(*order, "_split").drop("_split")


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``pos``.

    Spark applies the window group limit to every input split before the shuffle, so a hot group
    shuffles only ``limit`` rows per split. If there are enough splits to overload a task anyway,
    the limit is first applied per salt bucket, which preserves the group's overall top rows.
    Limits above Spark's window group limit threshold fall back to ``number_rows``.
    """
    spark = rows.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        return number_rows(rows, group, order).where(F.col("pos") <= limit)
    parallelism = max(
        get_shuffle_partitions(rows), spark.sparkContext.defaultParallelism
    )
    if (
        _skew_is_possible.get()
        and limit * parallelism > _MERGE_FACTOR * _get_min_hot_key_rows(rows)
    ):
        salted = rows.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)
        rows = _limit_per_group(salted, [*group, "_lane"], order, limit).select(
            rows.columns
        )
    return _limit_per_group(rows, group, order, limit).withColumn(
        "pos", F.col("pos").cast("long")
    )


def _limit_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    pos = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("pos", pos).where(F.col("pos") <= limit)


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    running_counts: Mapping[str, Column] | None = None,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Add a 1-based row number ``pos`` within each group, for groups of any size.

    ``running_counts`` maps additional column names to conditions; each counts the matching rows up
    to and including the current row. Non-skewed groups use a plain window. The ``hot`` groups,
    detected automatically unless provided, are range-partitioned and numbered in parallel.
    """
    conditions = {"pos": F.lit(True), **(running_counts or {})}
    if hot is None:
        (hot,) = find_hot_keys(rows, group)
    if not hot:
        return _with_running_counts(rows, group, order, conditions)
    is_hot = is_hot_key(group, hot)
    non_skewed = _with_running_counts(rows.where(~is_hot), group, order, conditions)
    return non_skewed.unionByName(
        _with_range_partitioned_counts(rows.where(is_hot), group, order, conditions)
    )


def number_and_sort(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Number rows as in ``number_rows`` and order them by group and ``pos``, sharing one sort.

    Non-skewed groups are numbered within the sort's partitions. Hot groups are numbered first,
    then split into fixed-size chunks for the sort.
    """
    if hot is None:
        (hot,) = find_hot_keys(rows, group)
    chunked = rows.withColumn("_before", F.lit(0).cast("long"))
    if hot:
        is_hot = is_hot_key(group, hot)
        chunk_size = _get_min_hot_key_rows(rows)
        numbered = _with_range_partitioned_counts(
            rows.where(is_hot), group, order, {"pos": F.lit(True)}
        )
        offset = F.expr(f"(pos - 1) div {chunk_size} * {chunk_size}")
        chunked = chunked.where(~is_hot).union(numbered.select(*rows.columns, offset))
    partition_cols = [*group, "_before"] if hot else group
    pos = F.col("_before") + F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    )
    return (
        chunked.repartitionByRange(*partition_cols)
        .withColumn("pos", pos)
        .sortWithinPartitions(*partition_cols, *order)
        .drop("_before")
    )


def _with_running_counts(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    conditions: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {
            name: F.count_if(condition).over(window)
            for name, condition in conditions.items()
        }
    )


def _with_range_partitioned_counts(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute running counts per range partition, then add the preceding partitions' totals."""
    n_partitions = max(get_shuffle_partitions(rows), 2)
    partitioned = materialize(
        _with_input_split(rows)
        .repartitionByRange(n_partitions, *group, *order, "_split")
        .select(*rows.columns, F.spark_partition_id().alias("_slice"))
    )
    group_key = F.struct(*group).alias("_group")
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per range and per boundary between hot groups: at most three per shuffle partition.
    offsets = (
        partitioned.groupBy(group_key, "_slice")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .select(
            "_group",
            "_slice",
            *[F.sum(c).over(offset_window).alias(f"_{c}") for c in conditions],
        )
        .fillna(0)
    )
    repartitioned = partitioned.repartitionById(n_partitions, "_slice")
    return (
        _with_running_counts(repartitioned, ["_slice", *group], order, conditions)
        .select("*", group_key)
        .join(F.broadcast(offsets), ["_group", "_slice"])
        .select(
            *rows.columns, *[(F.col(f"_{c}") + F.col(c)).alias(c) for c in conditions]
        )
    )
