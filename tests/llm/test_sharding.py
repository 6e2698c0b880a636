"""Tests for shard assignment, checked against sequential longest-processing-time (LPT) scheduling."""

import heapq
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankgauge.llm import queries
from rankgauge.llm.sharding import assign_shards, assign_equal_size_groups, write_shards
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import builders
from tests.support.compare import assert_same_rows, get_query_plan


def _reference_shard_loads(sizes, n_shards):
    loads = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, (loads[0][0] + size, loads[0][1]))
    return {shard: load for load, shard in loads if load}


def _assert_valid_shard_assignment(assignments, n_shards):
    group_sizes = Counter()
    loads = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for text, shard, slot in assignments:
        size = len((text or "").encode()) + 1
        group_sizes[text or ""] += size
        loads[shard] += size
        shards_by_text[text or ""].add(shard)
        slots_by_shard[shard].append(slot)
    assert loads == _reference_shard_loads(group_sizes.values(), n_shards)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 200), st.integers(1, 60)), st.integers(1, 9))
def test_bulk_assignment_of_equal_size_groups_matches_sequential(counts, n_shards):
    loads = [(0, shard) for shard in range(n_shards)]
    for size in sorted(counts, reverse=True):
        assert (
            assign_equal_size_groups(loads, size, counts[size]).total() == counts[size]
        )
    expected = _reference_shard_loads(Counter(counts).elements(), n_shards)
    assert {shard: load for load, shard in loads if load} == expected


def test_handles_edge_case_rows_and_skewed_texts_and_sizes(spark, as_if_huge):
    rows = [(n, "the same") for n in range(100)] + [
        (n, f"é{n}") for n in range(100, 300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, "no id"),
        (None, "no id"),
        (302, "x" * 1_000_000),
    ]
    rows += [(303, "one text"), (303, "another")]
    documents = with_clashing_columns(make_texts_df(spark, rows), "shard", "slot")
    assigned_rows = assign_shards(documents, 5).collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    _assert_valid_shard_assignment(
        [(row.text, row.shard, row.slot) for row in assigned_rows], 5
    )
    assert_clashing_columns_preserved(assigned_rows)


def test_custom_groups_are_written_in_order_regardless_of_partitioning(spark, tmp_path):
    documents = make_texts_df(spark, [(n, "text") for n in range(60)])
    group_key = F.nullif(F.col("doc_id") % 3, F.lit(0))
    assigned_df = assign_shards(documents, 4, group_key, size=F.lit(None))
    assert_same_rows(
        assigned_df, assign_shards(documents.repartition(7), 4, group_key, F.lit(1))
    )
    write_shards(assigned_df, str(tmp_path / "out"), rows_per_file=15)
    files = sorted(tmp_path.glob("out/shard=*/part=*/*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert slots == [list(range(15)), list(range(15, 20))] * 3


def test_duplicate_rows_are_spread_across_tasks(spark, as_if_huge):
    doc_id = F.when(F.col("id") % 10 == 0, F.col("id"))
    documents = spark.range(0, 2000, 1, 16).select(
        doc_id.alias("doc_id"), F.concat_ws(" ", F.lit("text"), doc_id).alias("text")
    )
    with builders.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned_df = assign_shards(
            with_clashing_columns(documents, "pos", "_slice", "row"), 3
        )
        assigned_rows = assigned_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in assigned_rows).values()) < 1000
    _assert_valid_shard_assignment(
        [(row.text, row.shard, row.slot) for row in assigned_rows], 3
    )
    assert len(assigned_rows) == 2000
    assert_clashing_columns_preserved(assigned_rows)


def test_texts_are_shuffled_once(spark, as_if_huge):
    plan = get_query_plan(assign_shards(make_texts_df(spark, [(1, "text")]), 2))
    assert plan.count("Exchange hashpartitioning(_unit") == 1
    assert "hashpartitioning(cast" not in plan


def test_write_shards_preserves_existing_part_column(spark, tmp_path):
    assigned_df = spark.range(3).selectExpr(
        "0 AS shard", "id AS slot", "'mine' AS part"
    )
    write_shards(assigned_df, str(tmp_path / "out"), rows_per_file=2)
    written_df = spark.read.parquet(str(tmp_path / "out")).select(
        "slot", "part", "part_"
    )
    assert_same_rows(written_df, [(0, "mine", 0), (1, "mine", 0), (2, "mine", 1)])


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_texts_df(spark, []), 3).collect() == []


def test_sample_shards_match_reference(spark, sample, on_sample):
    texts = dict(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assigned_rows = on_sample["balanced_shards"].collect()
    _assert_valid_shard_assignment(
        [(texts[row.doc_id], row.shard, row.slot) for row in assigned_rows], 8
    )
    assert_same_rows(
        [(*row[:4], row.grown_shard) for row in assigned_rows],
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )
