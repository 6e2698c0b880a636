"""Tests for neighbour graph construction and search, checked against brute-force inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankgauge.llm import graph_search, queries, tables
from rankgauge.llm.neighbour_graph import NeighbourGraph, build_graph
from rankgauge.llm.recall import search_to_recall
from rankgauge.workspace import create_dataframe
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_same_rows, get_query_plan
from tests.support.watching import written_plans

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def _brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        yield from (
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        )


def _assert_valid_neighbours(neighbours, vectors, query_ids, k):
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in _brute_force_knn(vectors, query_ids, k)
    }
    assert len(neighbours) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(exact_pairs)
    for row in neighbours:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def _as_queries(embeddings):
    return embeddings.withColumn("query_id", F.col("vec_id"))


def test_nn_descent_and_search_across_blocks_with_hubs_and_duplicates(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(graph_search, "_REQUESTS_PER_LANE", 20)
    rng = np.random.default_rng(0)
    # The high dimensionality forces multiple blocks, and unequal norms create hub nodes.
    matrix = rng.normal(size=(1500, 10)) @ rng.normal(size=(10, 600))
    vectors = dict(enumerate([*matrix.tolist(), *[matrix[0].tolist()] * 700]))
    embeddings = create_dataframe(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    graph = build_graph(embeddings, degree=12)

    assert (graph.n_nodes, graph.members.count()) == (1500, 2200)
    node_by_vec_id = dict(graph.members.collect())
    edges = dict(graph.edges.collect())
    distinct_vectors = {n: vectors[n] for n in range(1500)}
    exact_edges = [
        (node_by_vec_id[a], node_by_vec_id[b])
        for a, _, b, _ in _brute_force_knn(distinct_vectors, range(0, 1500, 10), 5)
    ]
    assert np.mean([b in edges[a] for a, b in exact_edges]) > 0.9

    queries_df = _as_queries(embeddings.where("vec_id % 50 = 0"))
    neighbours = graph_search.search_graph(
        graph, queries_df, k=10, pool_size=40, width=20
    ).collect()
    _assert_valid_neighbours(neighbours, vectors, range(0, 2200, 50), 10)


def test_search_measures_recall_and_grows_pool_when_below_target(spark, caplog):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(400, 32)).tolist()))
    embeddings = create_dataframe(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    # With no refinement passes the edges are random, so a small candidate pool gives low recall.
    graph = build_graph(embeddings, degree=2, max_passes=0)
    queries_df = _as_queries(embeddings.where("vec_id % 20 = 0"))
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in _brute_force_knn(vectors, range(0, 400, 20), 5)
    }

    capped_result = search_to_recall(
        graph, queries_df, k=5, pool_size=50, max_pool_size=50
    )
    retrieved_pairs = {
        (row.query_id, row.vec_id) for row in capped_result.answers.collect()
    }
    assert (
        capped_result.recall
        == len(retrieved_pairs & exact_pairs) / len(exact_pairs)
        < 0.9
    )
    assert "Recall is" in caplog.text

    expanded_result = search_to_recall(graph, queries_df, k=5, pool_size=50)
    assert expanded_result.pool_size > 50 and expanded_result.recall >= 0.93
    _assert_valid_neighbours(
        expanded_result.answers.collect(), vectors, range(0, 400, 20), 5
    )


def test_candidate_pools_and_neighbour_lists_are_not_broadcast(spark):
    vectors = enumerate(np.random.default_rng(2).normal(size=(30, 4)).tolist())
    embeddings = create_dataframe(spark, vectors, EMBEDDINGS_SCHEMA)
    conf_before = spark.conf.getAll
    with written_plans() as plans:
        graph = build_graph(embeddings, max_passes=1)
        neighbours = graph_search.search_graph(graph, _as_queries(embeddings))
    arrow_plans = [plan for plan in plans if "InArrow" in plan]
    assert len(arrow_plans) > 1
    assert not any(
        "BroadcastExchange" in plan
        for plan in [*arrow_plans, get_query_plan(neighbours)]
    )
    assert spark.conf.getAll.keys() - conf_before.keys() <= {
        tables._SHUFFLE_CLEANUP_SETTING
    }


def test_search_handles_edge_case_rows_ties_and_fewer_than_k_candidates(
    spark, tmp_path
):
    valid_vectors = {
        1: [1, 0],
        2: [1, 0],
        3: [0, 2],
        4: [-1, 0],
        5: [0, 2],
        6: [3, 0],
        7: [0, -1],
    }
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, np.nan], [np.inf, 1]]
    rows = [
        *{**valid_vectors, 6: [3]}.items(),
        (1, [1, 0]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = with_clashing_columns(
        create_dataframe(spark, rows, EMBEDDINGS_SCHEMA), "query", "score"
    )
    build_graph(embeddings).save(str(tmp_path))
    graph = NeighbourGraph.load(spark, str(tmp_path))
    neighbours = graph_search.search_graph(graph, _as_queries(embeddings), k=20)
    assert_same_rows(neighbours, _brute_force_knn(valid_vectors, valid_vectors, 20))
    result = search_to_recall(graph, _as_queries(embeddings), k=2, n_probes=5)
    assert_same_rows(result.answers, _brute_force_knn(valid_vectors, valid_vectors, 2))
    assert result.recall == 1
    assert search_to_recall(graph, _as_queries(embeddings.limit(0))).answers.isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_index_returns_only_non_self_matches(spark, rows):
    graph = build_graph(create_dataframe(spark, rows, EMBEDDINGS_SCHEMA))
    queries_df = _as_queries(
        create_dataframe(spark, [(1, [1.0]), (2, [2.0, 5.0])], EMBEDDINGS_SCHEMA)
    )
    assert graph_search.search_graph(graph, queries_df).collect() == [
        (2, 1, 1, 2.0)
    ] * len(rows)
    assert search_to_recall(graph, queries_df).recall == 1


def test_recall_on_sample_embeddings(spark, sample, on_sample):
    embeddings = queries.read_table(spark, sample, "embeddings")
    vectors = dict(embeddings.select("vec_id", "embedding").collect())
    neighbours = on_sample["nearest_neighbours"].collect()
    _assert_valid_neighbours(
        neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
