"""Split a corpus into shards of near-equal size using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are assigned, largest first, to the least loaded shard. The
largest shard then exceeds the smallest by at most the size of its own smallest group.

Equal-sized groups are interchangeable, so the heap only needs the group count per size. A corpus of
B bytes has at most sqrt(2B) distinct sizes, which stream through a single task that tracks one load
per shard. The groups themselves are matched to their shards by a distributed join.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.llm.tables import add_shuffled_row_number, unique_column_name
from rankgauge.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    is_hot_key,
    join_materialized,
    lookup_join,
    number_rows,
)
from rankgauge.workspace import materialize, tidy

_SCHEDULE_SCHEMA = "size long, shards array<long>, ends array<long>"
_PLACEMENTS_PER_BATCH = 1_000_000


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null), plus one for a separator."""
    return F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, treating null as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


@tidy
def assign_shards(
    rows: DataFrame,
    n_shards: int,
    group: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered contiguously from 0.

    Rows with the same ``group``, by default the same text, share a shard. ``size`` defaults to
    ``text_size``. Slots follow a seeded shuffle of ``doc_id`` and group.

    Null group keys form one group, and a null or non-positive size counts as 1. Equal-sized groups
    are assigned in a seeded order, and load ties go to the lower shard ID. Rows with the same ID
    and group always get consecutive slots. Existing ``shard`` or ``slot`` columns are overwritten.
    With fewer groups than shards, the last shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    group = F.struct((text_digest() if group is None else group).alias("value"))
    size = F.greatest((text_size() if size is None else size).cast("long"), F.lit(1))
    row_key = F.struct(F.col("doc_id").alias("doc_id"), group.alias("group"))
    key_stats_df = materialize(
        rows.select(row_key.alias("unit"), size.alias("size"))
        .groupBy("unit")
        .agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
        .withColumn("group", F.col("unit.group"))
    )
    groups_df = materialize(
        key_stats_df.groupBy("group").agg(F.sum("size").alias("size"))
    )
    group_shards_df = materialize(_assign_groups_to_shards(groups_df, n_shards, seed))
    assigned_df = materialize(
        join_materialized(key_stats_df, group_shards_df, ["group"], "inner").drop(
            "group"
        )
    )
    offsets_df = add_shuffled_row_number(
        assigned_df, "shard", ["unit"], seed, step=F.col("copies")
    )
    (hot_keys,) = find_hot_keys_from_counts(
        key_stats_df.where(F.col("copies") > 1), F.col("copies"), ["unit"]
    )
    return _assign_row_slots(
        rows, row_key, offsets_df.select("unit", "shard", "number"), hot_keys
    )


def write_shards(
    assigned_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet files to a new directory, partitioned as ``shard=S/part=P`` and sorted by slot.

    If the input already has a ``part`` column, the partition column is named ``part_`` instead.
    """
    part_col = unique_column_name(assigned_df, "part")
    parts_df = assigned_df.withColumn(part_col, F.floor(F.col("slot") / rows_per_file))
    sorted_df = parts_df.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    sorted_df.write.partitionBy("shard", part_col).parquet(output_dir)


def _assign_row_slots(
    rows: DataFrame, row_key: Column, offsets_df: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Assign the rows of each ``row_key`` their ``shard`` and consecutive slots from ``number``.

    To avoid skew, rows with hot keys use a broadcast join and are numbered in parallel slices.
    """
    # Matching the key types exactly lets the row numbering reuse the join's shuffle.
    join_key = row_key.cast(offsets_df.schema["unit"].dataType)
    keyed_df = rows.select(join_key.alias("_unit"), F.struct("*").alias("row"))
    is_hot = is_hot_key(["_unit"], hot_keys)
    join_condition = F.col("_unit") == F.col("unit")
    hot_offsets_df = F.broadcast(offsets_df.where(is_hot_key(["unit"], hot_keys)))
    hot_joined_df = keyed_df.where(is_hot).join(hot_offsets_df, join_condition)
    joined_df = (
        keyed_df.where(~is_hot).join(offsets_df, join_condition).union(hot_joined_df)
    )
    numbered_df = number_rows(joined_df, ["_unit"], [F.col("_unit")], hot=hot_keys)
    slot = F.col("number") + F.col("pos") - 1
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return numbered_df.select(row.alias("row")).select("row.*")


def _assign_groups_to_shards(
    groups_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    schedule_df = materialize(
        groups_df.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
        .mapInArrow(partial(_schedule_sizes, n_shards), _SCHEDULE_SCHEMA)
    )
    (hot_keys,) = find_hot_keys(groups_df, ["size"])
    numbered_df = add_shuffled_row_number(groups_df, "size", ["group"], seed)
    shard_index = F.size(F.filter("ends", lambda end: end <= F.col("number")))
    return lookup_join(numbered_df, schedule_df, ["size"], "inner", hot_keys).select(
        "group", F.get("shards", shard_index).cast("int").alias("shard")
    )


def _schedule_sizes(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each group size, yield the assigned shards and their cumulative group counts."""
    loads = [(0, shard) for shard in range(n_shards)]
    chunk_size = max(1, _PLACEMENTS_PER_BATCH // n_shards)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            sizes, counts = batch[start : start + chunk_size].to_pydict().values()
            assignments = [
                assign_equal_size_groups(loads, *pair)
                for pair in zip(sizes, counts, strict=True)
            ]
            ends = [
                list(accumulate(shard_counts.values())) for shard_counts in assignments
            ]
            yield pa.record_batch(
                {"size": sizes, "shards": list(map(list, assignments)), "ends": ends}
            )


def assign_equal_size_groups(
    loads: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Add equal-sized groups to a (load, shard) heap and return the group count per shard.

    Equivalent to assigning the groups one at a time. Shards within ``size`` of the minimum load
    would be filled round-robin, so rounds are applied in bulk until another shard becomes eligible.
    """
    shard_counts: Counter[int] = Counter()
    while count:
        least_loaded = [heapq.heappop(loads)]
        next_round_start = (least_loaded[0][0] + size, least_loaded[0][1])
        while loads and len(least_loaded) < count and loads[0] < next_round_start:
            least_loaded.append(heapq.heappop(loads))
        n_rounds = count // len(least_loaded)
        if loads:
            n_rounds = min(
                n_rounds, max(1, (loads[0][0] - least_loaded[-1][0]) // size)
            )
        for load, shard in least_loaded:
            shard_counts[shard] += n_rounds
            heapq.heappush(loads, (load + n_rounds * size, shard))
        count -= n_rounds * len(least_loaded)
    return shard_counts
