"""Tests for quality scoring: held-out accuracy, weight recovery and filtering. Low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankgauge.llm import queries
from rankgauge.llm.quality import (
    FEATURES,
    classify_quality,
    fit_feature_weights,
    build_preference_pairs,
)
from rankgauge.workspace import create_dataframe
from tests.llm.corpora import generate_text, make_texts_df, with_clashing_columns
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


def _make_text(n):
    text = generate_text(n, 20 + n % 40)
    return text if n % 4 else text.replace(" ", "$$$ ")


def test_fit_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, len(FEATURES)))
    true_weights = rng.normal(size=len(FEATURES)) / 3
    a, b = rng.integers(0, 300, (2, 30_000))
    a_wins = rng.logistic(size=len(a)) < (features[a] - features[b]) @ true_weights
    pairs = zip(
        np.where(a_wins, a, b).tolist(), np.where(a_wins, b, a).tolist(), strict=True
    )
    features_df = create_dataframe(
        spark,
        [(n, True, row) for n, row in enumerate(features.tolist())],
        "doc_id long, has_words boolean, features array<double>",
    )
    pairs = create_dataframe(spark, pairs, "winner long, loser long")
    fitted_weights = fit_feature_weights(features_df, pairs, max_pairs=20_000)
    assert fitted_weights == pytest.approx(true_weights, abs=0.05)


def test_pair_count_scales_linearly_with_label_count(spark):
    labels = create_dataframe(
        spark, [(n, int(n < 10)) for n in range(110)], LABELS_SCHEMA
    )
    pairs = build_preference_pairs(labels, rivals=3).collect()
    assert len(set(pairs)) == len(pairs) == 300
    assert {pair.winner for pair in pairs} == set(range(10))
    assert {pair.loser for pair in pairs} == set(range(10, 110))


def test_classify_quality_handles_edge_case_rows(spark, as_if_huge):
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, "?!"),
        (None, _make_text(1)),
        (1, _make_text(1)),
        (203, _make_text(4)),
    ]
    edge_case_rows.append((204, generate_text(0, 3000) + " " + "junk$$$ " * 200_000))
    rows = [(n, _make_text(n)) for n in range(120)] + edge_case_rows
    label_rows = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (200, 1),
        (61, None),
        (None, 0),
        (62, 7),
    ]
    documents = with_clashing_columns(make_texts_df(spark, rows), "quality", "strength")
    scored_df = classify_quality(
        documents,
        with_clashing_columns(create_dataframe(spark, label_rows, LABELS_SCHEMA)),
    )
    expected = [(n, bool(text) and "$" not in text and n != 202) for n, text in rows]
    assert_same_rows(scored_df.select("doc_id", "kept"), expected)
    assert {row.score for row in scored_df.where("strength IS NULL").collect()} == {0.0}


def test_drop_share_drops_lowest_scoring_documents(spark):
    documents = make_texts_df(spark, [(n, _make_text(n)) for n in range(200)])
    labels = create_dataframe(
        spark, [(n, int(n % 4 > 0)) for n in range(60)], LABELS_SCHEMA
    )
    scored_rows = (
        classify_quality(documents, labels, drop_share=0.4)
        .orderBy("strength")
        .collect()
    )
    kept_flags = [row.kept for row in scored_rows]
    assert kept_flags == sorted(kept_flags)
    assert kept_flags.count(False) == pytest.approx(80, abs=1)


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, "other words")]])
def test_keeps_all_documents_when_labels_have_one_class(spark, rows):
    scored_df = classify_quality(
        make_texts_df(spark, rows), create_dataframe(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert_same_rows(scored_df.select("strength", "kept"), [(0.0, True)] * len(rows))


def test_held_out_labels_are_predicted_without_leakage(
    spark, sample, on_sample, tmp_path
):
    scores = on_sample["quality_scores"]
    labels = queries.read_table(spark, sample, "labels")
    held_out = scores.where("held_out").join(labels, "doc_id")
    accuracy_by_class = (
        held_out.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(accuracy_by_class) == 2 and all(
        accuracy >= 0.9 for _, accuracy in accuracy_by_class
    )
    assert scores.where(
        "score NOT BETWEEN 0 AND 1 OR predicted != int(score >= 0.3)"
    ).isEmpty()

    flipped_quality = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents = queries.read_table(spark, sample, "documents").select("doc_id", "text")
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)
