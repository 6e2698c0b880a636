"""Tests for token budgets and source mixing, checked against exact fractions and a global sort."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rankgauge.llm import queries
from rankgauge.llm.mixing import MixtureLevel, mix_sources, plan_budgets
from rankgauge.workspace import create_dataframe
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_preserved,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, get_query_plan


def _reference_weighted_allocation(budget, capacities, get_weight, path=()):
    """Allocate the budget recursively by weight, redistributing any excess over a child's capacity."""
    if path in capacities:
        return {path: budget}
    child_capacities = Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacities[leaf[: len(path) + 1]] += capacity
    allocated = dict.fromkeys(child_capacities, Fraction(0))
    while remaining := min(budget, child_capacities.total()) - sum(allocated.values()):
        unsaturated = [
            child
            for child in child_capacities
            if allocated[child] < child_capacities[child]
        ]
        total_weight = sum(map(get_weight, unsaturated))
        for child in unsaturated:
            allocated[child] = min(
                child_capacities[child],
                allocated[child] + remaining * get_weight(child) / total_weight,
            )
    child_allocations = (
        _reference_weighted_allocation(allocated[child], capacities, get_weight, child)
        for child in child_capacities
    )
    return {
        leaf: share for shares in child_allocations for leaf, share in shares.items()
    }


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    leaf_tokens = {
        ("web", "en", "small"): 50,
        ("web", "en", "large"): 5000,
        ("web", "de", "only"): 5000,
        ("books", "en", "rare"): 30,
        ("books", "de", "scarce"): 70,
        ("code", "en", "unwanted"): 5000,
    }
    rows = [(list(path), tokens) for path, tokens in leaf_tokens.items()]
    token_counts = create_dataframe(spark, rows, "path array<string>, tokens long")
    label = F.lit("unused")
    levels = [
        MixtureLevel(label, {"code": 0}),
        MixtureLevel(label, {"en": 3, ("web", "en"): 2}),
        MixtureLevel(label),
    ]
    budgets = {
        row.path[-1]: row.budget
        for row in plan_budgets(token_counts, levels, 1000, 1).collect()
    }
    assert budgets == {"rare": 30, "scarce": 70, "only": 300, "small": 50, "large": 550}


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark, as_if_huge):
    sources = ["hot"] * 6 + ["scarce", None]
    rows = [(n, "w " * (1 + n * 7 % 23), "en", sources[n % 8]) for n in range(400)]
    documents = create_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    levels = [MixtureLevel(F.col("source"), {"hot": 2, "scarce": 3})]
    mixture = mix_sources(documents.repartition(5), levels, 3000, max_epochs=3, seed=7)

    doc_hash = F.xxhash64(F.lit(7), "doc_id", "text")
    ordered_df = documents.withColumn(
        "epoch", F.explode(F.lit([0, 1, 2]).cast("array<long>"))
    ).orderBy("epoch", F.shiftrightunsigned(F.xxhash64(doc_hash, "epoch"), 1))
    remaining_budget = {"hot": 1000, "scarce": 1500, None: 500}
    expected = []
    for row in ordered_df.collect():
        if tokens_used := min(len(row.text.split()), remaining_budget[row.source]):
            remaining_budget[row.source] -= tokens_used
            expected.append((row.doc_id, row.epoch, tokens_used))
    assert_same_rows(mixture.select("doc_id", "epoch", "tokens_used"), expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_handles_edge_case_rows_when_budget_exceeds_available_tokens(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (None, "no id", None, None),
        (3, "said twice", "en", "a"),
        (3, "said twice", "en", "a"),
        (4, "long " * 200_000, "de", "b"),
    ]
    documents = with_clashing_columns(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA), "epoch", "N_TOKENS"
    )
    levels = [MixtureLevel(F.col("lang")), MixtureLevel(F.col("source"))]
    mixed_rows = mix_sources(documents, levels, total_tokens=10**12).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {None: 2, 3: 4, 4: 2}
    assert all(row.tokens_used == row.n_tokens for row in mixed_rows)
    assert_clashing_columns_preserved(mixed_rows)
    assert mix_sources(documents.limit(0), levels).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel(F.col("source"), {"a": -1})


def test_sample_mixture_meets_budgets_without_python_udfs(spark, sample, on_sample):
    labels = [level.label for level in queries.build_mixture_levels()]
    available_tokens = Counter()
    documents = queries.read_table(spark, sample, "documents")
    for *path, text in documents.select(*labels, "text").collect():
        available_tokens[tuple(path)] += len(text.split())
    weights = [queries.DOMAIN_WEIGHTS, queries.LANGUAGE_WEIGHTS, defaultdict(lambda: 1)]
    expected = _reference_weighted_allocation(
        available_tokens.total(),
        {leaf: 2 * tokens for leaf, tokens in available_tokens.items()},
        lambda path: Fraction(weights[len(path) - 1][path[-1]]),
    )
    mixture = on_sample["source_mixture"]
    token_usage = (
        mixture.groupBy("domain", "lang", "source").sum("tokens_used").collect()
    )
    assert sum(row[3] for row in token_usage) == available_tokens.total()
    assert len(token_usage) == len(expected)
    assert all(abs(row[3] - expected[row[:3]]) < 3 for row in token_usage)
    assert not any(
        keyword in get_query_plan(mixture)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )
