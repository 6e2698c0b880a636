"""Five-stage pipeline that turns raw documents into training shards.

Each stage consumes the output of the previous one. All but the last return only the columns
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. Every stage returns an empty DataFrame
for empty input and processes texts of any length without truncation.

    python corpus_pipeline.py --local 8 run TABLES OUTPUT
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rankgauge.llm.command_line import main
from rankgauge.llm.decontamination import drop_contaminated
from rankgauge.llm.language import keep_identified, train_language_model
from rankgauge.llm.mixing import mix_sources
from rankgauge.llm.near_duplicates import drop_near_duplicates
from rankgauge.llm.queries import (
    DOCUMENT_COLUMNS,
    N_SHARDS,
    build_mixture_levels,
    read_table,
)
from rankgauge.llm.sharding import assign_shards
from rankgauge.workspace import checkpoint_iteration, tidy

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents without a confident prediction.

    Null, empty and evenly mixed-language texts are dropped. A missing ``lang`` or ``source`` only
    reduces the available evidence.
    """
    return keep_identified(docs.select(DOCUMENT_COLUMNS), train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest ID per cluster.

    Texts without words are kept. Duplicate rows with the same ID are collapsed into one.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights, preserving the total word count.

    Documents from underrepresented sources may appear twice. Texts without words are dropped, and
    a null language or source is treated as a separate group.
    """
    return mix_sources(docs, build_mixture_levels()).select(DOCUMENT_COLUMNS)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, duplicates included, a ``shard`` and ``slot``, balancing shards by bytes."""
    return assign_shards(docs.select(DOCUMENT_COLUMNS), N_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each to the shared directory."""

    @tidy
    def run_stage(stage: Stage, docs: DataFrame) -> DataFrame:
        return checkpoint_iteration(docs, stage(spark, docs, sf_dir))

    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(stage, docs)
    return docs


if __name__ == "__main__":
    main([run])
