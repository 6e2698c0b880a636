"""End-to-end pipeline tests on a synthetic corpus with a defect for each stage to detect."""

from collections import Counter

import pytest

import corpus_pipeline
from rankgauge.llm.queries import DOCUMENT_COLUMNS
from rankgauge.sources.filesystem import SharedPath
from rankgauge.workspace import create_dataframe, materialize, get_checkpoint_dir
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def _make_documents_df(spark, rows):
    return create_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def test_every_stage_takes_effect_and_filters_keep_clean_documents(spark, folder):
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, "src12" if n < 6 else "src0")
        for n, lang in enumerate(["en", "de", "fr"] * 20)
    ]
    clean_rows += [
        (None, generate_text("no id", 100), None, None),
        (60, generate_text(60, 2000), "en", "src0"),
    ]
    bad_rows_by_stage = {
        "language_id": [(100, None, "en", "src0"), (101, "", None, None)],
        "near_dedup": [
            clean_rows[7],
            (102, *clean_rows[9][1:]),
            (103, replace_random_words(clean_rows[9][1], 0, 1), "en", "a"),
        ],
        "decontamination": [
            (
                104,
                f"{generate_text(104, 90)} {replace_random_words(BENCHMARK_ITEM, 0, 3)}",
                "en",
                "src0",
            )
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    docs = with_clashing_columns(
        _make_documents_df(spark, rows), "epoch", "shard", "kept"
    )
    id_counts = Counter(row[0] for row in rows)
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        previous_counts, id_counts = id_counts, Counter(
            row.doc_id for row in docs.collect()
        )
        if name in bad_rows_by_stage:
            assert id_counts == previous_counts - Counter(
                row[0] for row in bad_rows_by_stage[name]
            )
        elif name == "mixing":
            assert [id_counts[n] for n in range(6)] == [2] * 6
            assert set(id_counts) < set(previous_counts)
        assert docs.columns == DOCUMENT_COLUMNS + ["shard", "slot"] * (
            name == "sharding"
        )
    assert id_counts == previous_counts
    assert docs.select("shard").distinct().count() == 8


def test_empty_input_produces_no_shards_and_leaves_one_checkpoint(spark, folder):
    _make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    checkpoint_dir = SharedPath(spark, get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.names())
    assert corpus_pipeline.run(spark, folder).collect() == []
    assert len(set(checkpoint_dir.names()) - existing_checkpoints) == 1
