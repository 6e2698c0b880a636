"""Build a nearest neighbour graph using NN-descent (Dong, Charikar and Li, 2011).

Every node starts with random neighbours. In each pass, a join gathers the vectors of each node's
forward and reverse neighbours at that node (the *pivot*), where they are compared pairwise: a
neighbour of a neighbour is likely to be a neighbour. Each node keeps its top-scoring candidates.

Similarity is the inner product. Nodes are numbered in a seeded order and processed in *blocks* of
consecutive ids, so task memory is bounded and a vector is sent to a block only once. The reverse
neighbours of high in-degree hubs are resampled in each pass, so a pass shuffles at most
2 * degree + 1 vectors per node, regardless of graph size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from rankgauge.llm.arrays import as_lists, flatten_lists, get_span_indices
from rankgauge.llm.tables import add_shuffled_row_number, spent_shuffles_dropped
from rankgauge.operators.skew import (
    find_hot_keys,
    top_n_per_group,
    lookup_join,
    get_shuffle_partitions,
)
from rankgauge.tuning import disable_auto_broadcast
from rankgauge.workspace import (
    checkpoint_iteration,
    create_dataframe,
    materialize,
    tidy,
)

_COMPONENTS_PER_BLOCK = 1 << 18
_MIN_BLOCKS = 16
_CANDIDATE_FACTOR = 5
_PIVOTS_PER_BATCH = 128
_NODE_BITS = 40
_TABLES = ["vectors", "members", "edges"]
_METADATA_SCHEMA = "n_nodes long, dimension int, hubs array<long>"
_CANDIDATES_SCHEMA = "node long, neighbours array<long>, scores array<double>"


@dataclass(frozen=True)
class NeighbourGraph:
    """An index of ``n_nodes`` distinct vectors, all zero-padded to ``dimension``.

    ``vectors`` maps each ``node`` to its ``vector``, ``members`` maps each ``vec_id`` to its
    ``node``, and ``edges`` maps each ``node`` to the ``neighbours`` a search can visit next.
    ``hubs`` are the hot keys: nodes with a very high in-degree or shared by very many rows.
    """

    vectors: DataFrame
    members: DataFrame
    edges: DataFrame
    n_nodes: int
    dimension: int
    hubs: list[int]

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory."""
        metadata = [(self.n_nodes, self.dimension, self.hubs)]
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        create_dataframe(
            self.edges.sparkSession, metadata, _METADATA_SCHEMA
        ).write.parquet(f"{path}/facts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourGraph":
        tables = [spark.read.parquet(f"{path}/{name}") for name in _TABLES]
        return cls(*tables, *spark.read.parquet(f"{path}/facts").first())

    @property
    def block_size(self) -> int:
        return _choose_block_size(self.n_nodes, self.dimension)


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def resize_vector(vector: Column, dimension: int) -> Column:
    """Zero-pad or truncate a vector to ``dimension`` components."""
    zeros = F.array_repeat(F.lit(0).cast("float"), dimension - F.size(vector))
    return F.slice(F.concat(vector, zeros), 1, dimension)


@tidy
def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    min_change: float = 0.2,
    max_passes: int = 30,
    seed: int = 0,
) -> NeighbourGraph:
    """Index each row's ``embedding`` by its ``vec_id``, with ``degree`` neighbours per node.

    Iteration stops once the fraction of new edges falls below ``min_change``. Identical vectors
    always share one node. Rows with a null id or an invalid vector are skipped, duplicate rows
    count once, and other columns are ignored. Empty input produces an empty graph.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "vec_id", "vector"
    )
    rows = materialize(
        rows.where(F.col("vec_id").isNotNull() & is_valid_vector(F.col("vector")))
    )
    distinct_vectors = materialize(
        rows.select("vector").distinct().withColumn("all", F.lit(0))
    )
    n_nodes, dimension = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    dimension = dimension or 1
    nodes = materialize(
        add_shuffled_row_number(distinct_vectors, "all", ["vector"], seed).selectExpr(
            "number AS node", "vector"
        )
    )
    (hot_keys,) = find_hot_keys(rows, ["vector"])
    members = lookup_join(rows, nodes, ["vector"], "inner", hot_keys).select(
        "vec_id", "node"
    )
    vectors = nodes.withColumn("vector", resize_vector(F.col("vector"), dimension))

    random_neighbours = F.transform(
        F.sequence(F.lit(1), F.lit(degree)),
        lambda i: F.pmod(F.xxhash64(F.lit(seed), "node", i), F.lit(max(n_nodes, 1))),
    )
    initial_scores = F.lit([-np.inf] * degree).alias("scores")
    graph = materialize(
        nodes.select("node", random_neighbours.alias("neighbours"), initial_scores)
    )
    block_size = _choose_block_size(n_nodes, dimension)
    spark = embeddings.sparkSession
    with spent_shuffles_dropped(spark), disable_auto_broadcast(spark):
        for iteration in range(max_passes):
            graph = checkpoint_iteration(
                graph,
                _run_nn_descent_step(
                    graph, vectors, degree, block_size, seed + iteration
                ),
            )
            n_new, n_edges = graph.agg(
                F.sum("n_new"), F.sum(F.size("neighbours"))
            ).first()
            if not n_edges or n_new < min_change * n_edges:
                break
        # Link each node to the next id so that the graph is strongly connected.
        ring_edges = nodes.select(
            "node", ((F.col("node") + 1) % max(n_nodes, 1)).alias("other")
        )
        edge_pairs = _add_reverse_neighbours(graph, degree, seed).union(ring_edges)
        edges = materialize(
            edge_pairs.groupBy("node").agg(F.collect_set("other").alias("neighbours"))
        )
    members = materialize(members.distinct())
    node_references = members.select("node").union(
        edges.select(F.explode("neighbours"))
    )
    (hubs,) = find_hot_keys(node_references, ["node"])
    return NeighbourGraph(vectors, members, edges, n_nodes, dimension, hubs)


def get_block_id(node_col: str, block_size: int) -> Column:
    return F.expr(f"int({node_col} div {block_size})").alias("block")


def _choose_block_size(n_nodes: int, dimension: int) -> int:
    """Return the most nodes that fit in a task, capped so small graphs still run in parallel."""
    return max(
        1, min(_COMPONENTS_PER_BLOCK // max(dimension, 64), -(-n_nodes // _MIN_BLOCKS))
    )


def _partition_by_block(df: DataFrame) -> GroupedData:
    """Group by block, assigning the equal-sized blocks to partitions round-robin, not by hash."""
    return df.repartitionById(get_shuffle_partitions(df), "block").groupBy("block")


def _add_reverse_neighbours(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return all forward edges and a seeded sample of reverse edges as (``node``, ``other``)."""
    forward_edges = graph.select("node", F.explode("neighbours").alias("other"))
    reverse_edges = forward_edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    sampled = top_n_per_group(
        reverse_edges, ["node"], [F.xxhash64(F.lit(seed), "node", "other")], degree
    )
    return forward_edges.union(sampled.select("node", "other"))


def _run_nn_descent_step(
    graph: DataFrame, vectors: DataFrame, degree: int, block_size: int, seed: int
) -> DataFrame:
    """Run one pass and return the updated graph, with each node's new neighbour count as ``n_new``."""
    block_assignments = (
        _add_reverse_neighbours(graph, degree, seed)
        .union(graph.select("node", "node"))
        .toDF("host", "node")
        .groupBy("node", get_block_id("host", block_size))
        .agg(F.collect_set("host").alias("hosts"))
    )
    min_score = F.coalesce(F.get("scores", degree - 1), F.lit(-np.inf)).alias("floor")
    node_vectors = graph.select("node", min_score).join(vectors, "node")
    neighbourhoods = _partition_by_block(
        lookup_join(block_assignments, node_vectors, ["node"], "inner")
    )
    candidates = neighbourhoods.applyInArrow(
        lambda block: _propose_neighbours(degree, block), _CANDIDATES_SCHEMA
    )

    def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_top_neighbours(degree, batches)

    existing = graph.select(
        "node", "neighbours", "scores", F.lit(True).alias("is_known")
    )
    combined = existing.union(candidates.withColumn("is_known", F.lit(False)))
    by_block = _partition_by_block(
        combined.select("*", get_block_id("node", block_size))
    )
    return by_block.applyInArrow(merge_block, f"{_CANDIDATES_SCHEMA}, n_new long")


def as_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def top_k_per_group(
    group_ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct nodes per group, ordered by group and then descending score."""
    pair_keys = group_ids << _NODE_BITS | nodes
    order = np.argsort(pair_keys)
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    group_ids = group_ids[order[starts]]
    nodes = nodes[order[starts]]
    scores = np.maximum.reduceat(scores[order], starts)
    order = np.lexsort((-scores, group_ids))
    top_indices = order[
        np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids) < k
    ]
    return group_ids[top_indices], nodes[top_indices], scores[top_indices]


def _propose_neighbours(degree: int, block: pa.Table) -> pa.Table:
    """Run each pivot's local join and return candidates that outscore a node's worst neighbour."""
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    min_scores = block["floor"].to_numpy()
    vectors = as_matrix(block["vector"])
    pivots, bounds = flatten_lists(block["hosts"].combine_chunks())
    order = np.argsort(pivots, kind="stable")
    pivots = pivots[order] - pivots.min()
    slots = np.arange(len(pivots)) - np.searchsorted(pivots, pivots)
    neighbourhoods = np.full(
        (pivots[-1] + 1, max(slots.max() + 1, _CANDIDATE_FACTOR)), -1
    )
    neighbourhoods[pivots, slots] = get_span_indices(bounds)[order]

    candidates = []
    for batch in np.split(
        neighbourhoods, range(_PIVOTS_PER_BATCH, len(neighbourhoods), _PIVOTS_PER_BATCH)
    ):
        batch_vectors = vectors[batch].astype(np.float64)
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        scores[(batch < 0)[:, None, :] | np.eye(batch.shape[1], dtype=bool)] = -np.inf
        top_slots = np.argpartition(scores, -_CANDIDATE_FACTOR)[
            ..., -_CANDIDATE_FACTOR:
        ]
        scores = np.take_along_axis(scores, top_slots, axis=2)
        is_candidate = (scores > min_scores[batch][..., None]) & (batch >= 0)[..., None]
        pivot, slot, _ = np.nonzero(is_candidate)
        candidates.append(
            (
                batch[pivot, slot],
                nodes[batch[pivot, top_slots[is_candidate]]],
                scores[is_candidate],
            )
        )
    node_indices, neighbours, scores = top_k_per_group(
        *map(np.concatenate, zip(*candidates)), degree
    )
    return pa.Table.from_batches(
        [_to_adjacency_batch(nodes[node_indices], neighbours, scores)]
    )


def _merge_top_neighbours(
    degree: int, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Merge the existing and candidate neighbours of a block's nodes, one batch at a time."""
    top_edges = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    existing_keys = []
    base_id = None
    for batch in batches:
        neighbours, bounds = flatten_lists(batch["neighbours"])
        row_indices = get_span_indices(bounds)
        # A base one maximum block length below any node keeps local ids small and non-negative.
        base_id = (
            batch["node"][0].as_py() - _COMPONENTS_PER_BLOCK
            if base_id is None
            else base_id
        )
        local_ids = batch["node"].to_numpy()[row_indices] - base_id
        is_existing = batch["is_known"].to_numpy(zero_copy_only=False)[row_indices]
        existing_keys.append((local_ids << _NODE_BITS | neighbours)[is_existing])
        batch_edges = (local_ids, neighbours, flatten_lists(batch["scores"])[0])
        top_edges = top_k_per_group(
            *map(np.concatenate, zip(top_edges, batch_edges)), degree
        )
    local_ids, neighbours, scores = top_edges
    is_new = ~np.isin(
        local_ids << _NODE_BITS | neighbours, np.concatenate(existing_keys)
    )
    n_new = np.add.reduceat(is_new, np.flatnonzero(np.diff(local_ids, prepend=-1)))
    return _to_adjacency_batch(local_ids + base_id, neighbours, scores).append_column(
        "n_new", pa.array(n_new)
    )


def _to_adjacency_batch(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    to_lists = partial(as_lists, bounds=np.append(starts, len(nodes)))
    return pa.record_batch(
        {
            "node": nodes[starts],
            "neighbours": to_lists(neighbours),
            "scores": to_lists(scores),
        }
    )
