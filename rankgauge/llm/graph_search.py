"""Batch approximate nearest-neighbour search using greedy traversal of a neighbour graph.

Each query keeps a candidate *pool* of the best nodes seen so far. Each iteration takes the best
unexpanded nodes, joins them to the graph to get their neighbours, and scores those in the partitions
that hold their vectors. A query finishes once all its results and 90% of its pool are expanded.
Neither the graph nor the vectors are ever collected on one machine, and the cost of a query depends
on its pool size rather than the index size.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.llm.arrays import as_lists, lengths_to_bounds, flatten_lists
from rankgauge.llm.neighbour_graph import (
    NeighbourGraph,
    as_matrix,
    get_block_id,
    is_valid_vector,
    resize_vector,
)
from rankgauge.llm.tables import spent_shuffles_dropped
from rankgauge.operators.skew import top_n_per_group, lookup_join
from rankgauge.tuning import disable_auto_broadcast
from rankgauge.workspace import materialize, tidy

_REQUESTS_PER_LANE = 200_000
_UNEXPANDED_SHARE = 0.1
_FOUND = "query long, found array<struct<distance: double, node: long>>"


@tidy
def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    pool_size: int = 256,
    width: int = 128,
) -> DataFrame:
    """Find the approximate top k rows by inner product for each ``query_id`` and ``embedding``.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision.
    Each iteration expands ``width`` nodes per pool. A larger pool improves recall at a higher cost.

    The row with the query's own id is used as an entry point but excluded from the results. If there
    are fewer than k other rows, all are returned. Ties go to the smaller id. Queries with a null id
    or invalid vector return no rows, and repeated queries are deduplicated. Missing vector
    components are treated as zeros.
    """
    pool_size = max(pool_size, k + 1)
    searches = materialize(_init_searches(graph, queries))
    n_active = searches.count() if graph.n_nodes else 0
    # Consecutive node ids are unrelated, so a range is a sample. In a small graph it covers all nodes.
    start = F.pmod("query", F.lit(max(graph.n_nodes, 1)))
    node_range = F.sequence(start, start + min(graph.n_nodes, pool_size) - 1)
    entry_points = F.concat(
        "own", F.transform(node_range, lambda node: node % graph.n_nodes)
    )
    candidates = searches.select("query", entry_points.alias("nodes"))

    finished = [searches.select("query", "query_id", "pool")]
    is_active = F.arrays_overlap("frontier", F.slice("pool.node", 1, k + 1)) | (
        F.size("frontier") >= min(width, math.ceil(_UNEXPANDED_SHARE * pool_size))
    )
    spark = queries.sparkSession
    # Spark's size estimate assumes one element per array, so the pools would look small enough to broadcast.
    with spent_shuffles_dropped(spark), disable_auto_broadcast(spark):
        while n_active:
            n_salts = math.ceil(n_active / _REQUESTS_PER_LANE)
            scored = _score_candidates(
                graph, searches.join(candidates, "query"), pool_size, n_salts
            )
            updated = materialize(_update_pools(searches, scored, pool_size, width))
            finished.append(
                updated.where(~is_active).select("query", "query_id", "pool")
            )
            searches = updated.where(is_active)
            n_active = searches.count()
            candidates = _expand_frontier(graph, searches)
    return get_top_k_rows(graph, reduce(DataFrame.union, finished), k)


def get_valid_queries(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Return distinct valid ``query_id`` and ``vector`` pairs, resized to the graph's dimension."""
    query_id = F.col("query_id").cast("long")
    vector = F.col("embedding")
    return (
        queries.where(query_id.isNotNull() & is_valid_vector(vector))
        .select(query_id, resize_vector(vector, graph.dimension))
        .toDF("query_id", "vector")
        .distinct()
    )


def _init_searches(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Initialize each ``query`` with an empty pool and, if indexed, its ``own`` node and neighbours."""
    valid_queries = get_valid_queries(graph, queries)
    query_nodes = graph.members.toDF("query_id", "node").join(
        valid_queries, "query_id", "left_semi"
    )
    entry_points = (
        lookup_join(query_nodes, graph.edges, ["node"], "inner", graph.hubs)
        .groupBy("query_id")
        .agg(
            F.max(F.array_append(F.sort_array("neighbours"), F.col("node"))).alias(
                "own"
            )
        )
    )
    empty_array = F.array().cast("array<long>")
    return valid_queries.join(entry_points, "query_id", "left").select(
        F.xxhash64("query_id", "vector").alias("query"),
        "query_id",
        "vector",
        F.coalesce("own", empty_array).alias("own"),
        F.array().cast("array<struct<distance: double, node: long>>").alias("pool"),
        empty_array.alias("expanded"),
    )


def _expand_frontier(graph: NeighbourGraph, searches: DataFrame) -> DataFrame:
    frontier_nodes = searches.select("query", F.explode("frontier").alias("node"))
    return (
        lookup_join(frontier_nodes, graph.edges, ["node"], "inner", graph.hubs)
        .groupBy("query")
        .agg(F.flatten(F.collect_list("neighbours")).alias("nodes"))
    )


def _score_candidates(
    graph: NeighbourGraph, searches: DataFrame, pool_size: int, n_salts: int
) -> DataFrame:
    """Score each query's candidate ``nodes`` and return those close enough to enter its pool.

    Requests to a block are salted into ``n_salts`` groups, with the block's vectors replicated to each.
    """
    max_distance = F.coalesce(
        F.get("pool", pool_size - 1)["distance"], F.lit(math.inf)
    ).alias("worst")
    new_nodes = F.sort_array(F.array_except("nodes", "pool.node")).alias("nodes")
    nodes = F.col("nodes")

    def get_block_at(index: Column) -> Column:
        return F.floor(F.get(nodes, index) / graph.block_size)

    def build_request(start: Column, end: Column) -> Column:
        block_nodes = F.slice(nodes, start + 1, F.coalesce(end, F.size(nodes)) - start)
        return F.struct(get_block_at(start).alias("block"), block_nodes.alias("nodes"))

    indices = F.transform(nodes, lambda _, index: index)
    block_starts = F.filter(
        indices, lambda index: ~get_block_at(index).eqNullSafe(get_block_at(index - 1))
    )
    block_requests = F.zip_with(
        "starts", F.slice("starts", 2, F.size("starts")), build_request
    )
    requests = (
        searches.select("query", "vector", max_distance, new_nodes)
        .withColumn("starts", block_starts)
        .select("query", "vector", "worst", F.inline(block_requests))
    )
    block_shape = graph.block_size, graph.dimension

    def score_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score_requests(np.zeros(block_shape), pool_size, batches)

    replicated_vectors = graph.vectors.select(
        "node",
        "vector",
        get_block_id("node", graph.block_size),
        F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("lane"),
    )
    return (
        requests.withColumn("lane", F.pmod("query", F.lit(n_salts)))
        .unionByName(replicated_vectors, allowMissingColumns=True)
        .repartition("block", "lane")
        .sortWithinPartitions("block", "lane", F.asc_nulls_last("node"))
        .groupBy("block", "lane")
        .applyInArrow(score_block, _FOUND)
        .groupBy("query")
        .agg(F.flatten(F.collect_list("found")).alias("found"))
    )


def _update_pools(
    searches: DataFrame, found: DataFrame, pool_size: int, width: int
) -> DataFrame:
    """Merge scored candidates into each pool and select the ``frontier`` for the next iteration."""
    pool = F.slice(
        F.sort_array(F.coalesce(F.concat("pool", "found"), "pool")), 1, pool_size
    )
    return (
        searches.join(found, "query", "left")
        .select("query", "query_id", "vector", pool.alias("pool"), "expanded")
        .withColumn(
            "frontier", F.slice(F.array_except("pool.node", "expanded"), 1, width)
        )
        .withColumn("expanded", F.concat("expanded", "frontier"))
    )


def get_top_k_rows(graph: NeighbourGraph, pools: DataFrame, k: int) -> DataFrame:
    """Return the top k rows for each ``query``, ``query_id`` and sorted ``pool`` of (distance, node).

    Only the k + 1 smallest ids of each node can appear in the results.
    """
    max_distance = F.coalesce(F.get("pool", k)["distance"], F.lit(math.inf))
    top_entries = F.filter("pool", lambda entry: entry["distance"] <= max_distance)
    ids = top_n_per_group(graph.members, ["node"], [F.col("vec_id")], k + 1)
    ids = ids.groupBy("node").agg(F.collect_list("vec_id").alias("ids"))
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy("distance", "vec_id")
    )
    nearest = pools.select("query", "query_id", F.inline(top_entries))
    return (
        lookup_join(nearest.hint("merge"), ids, ["node"], "inner", graph.hubs)
        .withColumn("vec_id", F.explode("ids"))
        .where(F.col("vec_id") != F.col("query_id"))
        .select(
            "query_id",
            rank.alias("rank"),
            "vec_id",
            (0.0 - F.col("distance")).alias("score"),
        )
        .where(F.col("rank") <= k)
    )


def _score_requests(
    block_vectors: np.ndarray, pool_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score the requests to one block. Its vector rows must precede the requests in ``batches``."""
    for batch in batches:
        n_vectors = len(batch) - batch["node"].null_count
        if len(vector_rows := batch[:n_vectors]):
            block_vectors[vector_rows["node"].to_numpy() % len(block_vectors)] = (
                as_matrix(vector_rows["vector"])
            )
        if len(requests := batch[n_vectors:]):
            yield _find_nearest_candidates(block_vectors, requests, pool_size)


def _find_nearest_candidates(
    block_vectors: np.ndarray, requests: pa.RecordBatch, limit: int
) -> pa.RecordBatch:
    nodes, bounds = flatten_lists(requests["nodes"])
    candidates = np.split(nodes, bounds[1:-1])
    query_vectors = as_matrix(requests["vector"]).astype(np.float64)
    results = []
    for vector, max_distance, nodes in zip(
        query_vectors, requests["worst"].to_numpy(), candidates, strict=True
    ):
        distances = 0.0 - (block_vectors[nodes % len(block_vectors)] * vector).sum(
            axis=1
        )
        nearest = np.flatnonzero(distances <= max_distance)
        nearest = nearest[np.argsort(distances[nearest], kind="stable")[:limit]]
        results.append((distances[nearest], nodes[nearest]))
    entries = pa.StructArray.from_arrays(
        map(np.concatenate, zip(*results)), ["distance", "node"]
    )
    entry_lists = as_lists(
        entries, lengths_to_bounds([len(nodes) for _, nodes in results])
    )
    return pa.record_batch({"query": requests["query"], "found": entry_lists})
