"""Evaluate graph search against brute force, and grow the candidate pool to meet a recall target.

With a fixed pool size, recall drops as the index grows. To measure it, exact results are computed
for a bounded sample of the queries (the *probes*) in one batched scan of the vectors. If recall is
below the target, all queries are rerun with a larger pool.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.llm.arrays import flatten_lists
from rankgauge.llm.graph_search import get_valid_queries, get_top_k_rows, search_graph
from rankgauge.llm.neighbour_graph import NeighbourGraph, as_matrix
from rankgauge.operators.skew import top_n_per_group
from rankgauge.workspace import materialize, scratch_scope, tidy

logger = logging.getLogger(__name__)

# Relative score tolerance: matrix multiplication sums in a different order than the graph search.
_ROUNDING_TOLERANCE = 1e-9


class SearchEvaluation(NamedTuple):
    """The ``answers`` from ``search_graph``, their ``recall``, and the final ``pool_size``."""

    answers: DataFrame
    recall: float
    pool_size: int


@tidy
def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.93,
    n_probes: int = 200,
    pool_size: int = 256,
    max_pool_size: int = 16_384,
) -> SearchEvaluation:
    """Search the graph for all queries, doubling ``pool_size`` until recall reaches ``min_recall``.

    Recall is the fraction of the true k nearest neighbours retrieved, over a seeded sample of at
    most ``n_probes`` queries. A row tied with the last true neighbour counts as a hit, and recall
    is 1 if the ground truth is empty. Query IDs with multiple vectors are not sampled. If doubling
    would exceed ``max_pool_size``, the current results are returned and a warning is logged.

    All results come from the graph, including those for probes. See ``search_graph`` for edge cases.
    """
    ground_truth_df = materialize(
        _compute_exact_top_k(graph, _sample_probe_queries(graph, queries, n_probes), k)
        .groupBy("query_id")
        .agg(F.min("score").alias("least"), F.count("*").alias("n_true"))
    )
    (n_true,) = ground_truth_df.agg(F.sum("n_true")).first()
    is_hit = F.col("score") >= F.col("least") - _ROUNDING_TOLERANCE * F.abs("least")
    while True:
        with scratch_scope() as retained:
            search_df = search_graph(
                graph, queries, k, pool_size, width=max(1, pool_size // 2)
            )
            retained.append(results_df := materialize(search_df))
        n_hits = (
            results_df.join(F.broadcast(ground_truth_df), "query_id")
            .where(is_hit)
            .count()
        )
        recall = n_hits / n_true if n_true else 1.0
        if recall >= min_recall or 2 * pool_size > max_pool_size:
            break
        pool_size *= 2
    level = logging.INFO if recall >= min_recall else logging.WARNING
    logger.log(level, "Recall is %.3f with a pool of %d nodes", recall, pool_size)
    return SearchEvaluation(results_df, recall, pool_size)


def _sample_probe_queries(
    graph: NeighbourGraph, queries: DataFrame, n_probes: int
) -> pa.Table:
    return (
        get_valid_queries(graph, queries)
        .groupBy("query_id")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("n_vectors"))
        .where(F.col("n_vectors") == 1)
        .orderBy(F.xxhash64("query_id"))
        .limit(n_probes)
        .toArrow()
    )


def _compute_exact_top_k(graph: NeighbourGraph, probes: pa.Table, k: int) -> DataFrame:
    """Return the exact top k rows per probe, shuffling only each task's top k + 1 nodes."""
    matrix = flatten_lists(probes["vector"].combine_chunks())[0].reshape(
        -1, graph.dimension
    )
    scan = partial(
        _find_nearest_nodes,
        probes["query_id"].to_numpy(),
        matrix.astype(np.float64),
        k + 1,
    )
    scored_df = graph.vectors.mapInArrow(
        scan, "query_id long, distance double, node long"
    )
    pools_df = (
        top_n_per_group(
            scored_df, ["query_id"], [F.col("distance"), F.col("node")], k + 1
        )
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("distance", "node"))).alias("pool"))
    )
    return get_top_k_rows(graph, pools_df.withColumn("query", F.col("query_id")), k)


def _find_nearest_nodes(
    ids: np.ndarray, probes: np.ndarray, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    distances, nodes = np.zeros((len(ids), 0)), np.zeros((len(ids), 0), np.int64)
    for batch in filter(len, batches):
        distances = np.hstack([distances, -(probes @ as_matrix(batch["vector"]).T)])
        nodes = np.hstack([nodes, np.tile(batch["node"].to_numpy(), (len(ids), 1))])
        if nodes.shape[1] > limit:
            top_indices = np.argpartition(distances, limit)[:, :limit]
            distances, nodes = (
                np.take_along_axis(arr, top_indices, 1) for arr in (distances, nodes)
            )
    columns = [ids.repeat(nodes.shape[1]), distances.ravel(), nodes.ravel()]
    yield pa.record_batch(columns, ["query_id", "distance", "node"])
