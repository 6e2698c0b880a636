"""Detect benchmark items in training documents, including edited or paraphrased copies.

Matching uses a seed-and-extend approach. An item's *seeds* are its word n-grams that are unlikely
to occur by chance, given the corpus frequencies of their words. Rarity is estimated from unigram
frequencies because the n-gram's own count would make a widely leaked item look common.

Candidate passages are joined to items on these seeds, then aligned with word-level Smith-Waterman,
so substitutions, insertions and deletions lower the score without ending the match. Case,
punctuation and whitespace are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.llm.arrays import as_lists, hash_ngrams
from rankgauge.llm.scanning import Texts, iter_text_chunks, scan_texts
from rankgauge.llm.tables import select_keyed_texts, without
from rankgauge.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_materialized,
    lookup_join,
)
from rankgauge.workspace import materialize, tidy

# Alignment score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, PENALTY = 2, 1

_MIN_SEEDS = 4
_FILTER_BITS_PER_HASH = 256
_MAX_FILTER_WORDS = 1 << 22
_ALIGNMENT_SCHEMA = "document struct<doc_id: long, hash: long>, item long, score long, start long, end long"


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection, candidate generation and leak detection.

    A seed is an n-gram of ``seed_words`` words. Shorter items are indistinguishable from chance
    matches and are ignored. An n-gram qualifies if it is expected to occur by chance at most
    ``max_chance`` times per corpus word, or once in the whole corpus, regardless of how many items
    share it. Each item's four rarest n-grams always qualify. When picking those four, n-grams
    shared by more than ``max_items`` distinct items rank last, so item-specific text is seeded too.

    A document containing ``min_seeds`` of an item's seeds is aligned with that item. The alignment
    is a leak if its score reaches ``min_similarity`` times the score of a verbatim copy, or the
    score of ``enough_words`` verbatim words.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    max_items: int = 20
    min_seeds: int = 2
    min_similarity: float = 0.5
    enough_words: int = 13


@tidy
def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best alignment for each ``document`` key and leaked ``item_id``.

    Each row has the alignment ``score``, its ``similarity`` as a fraction of a verbatim copy's
    score, and its ``start`` and exclusive ``end`` as code point offsets into the document. Ties go
    to the alignment that ends first.

    Null or empty texts and empty tables, on either side, produce no matches. Duplicate rows count
    once, and ids may be null. Columns other than the ids and ``text`` are ignored.
    """
    texts = select_keyed_texts(documents)
    benchmark_items = materialize(_read_items(benchmark, rules.seed_words))
    items = materialize(benchmark_items.drop("item_id").dropDuplicates(["item"]))
    seeds = materialize(_choose_seeds(items, texts, rules))
    candidates = materialize(_join_on_seeds(texts, seeds, rules))

    (hot_keys,) = find_hot_keys(candidates, ["item"])
    items_by_doc = (
        lookup_join(
            candidates, items.select("item", "words"), ["item"], "inner", hot_keys
        )
        .groupBy("document")
        .agg(F.collect_list(F.struct("item", "words", "passages")).alias("items"))
    )
    candidate_keys = broadcast_if_small(candidates.select("document"))
    candidate_texts = texts.join(candidate_keys, "document", "left_semi")
    aligned = materialize(
        candidate_texts.join(items_by_doc, "document").mapInArrow(
            _align_batches, _ALIGNMENT_SCHEMA
        )
    )
    verbatim_scores = benchmark_items.select(
        "item", "item_id", (MATCH * F.size("words")).alias("verbatim")
    )
    similarity = F.col("score") / F.col("verbatim")
    is_long_match = F.col("score") >= MATCH * rules.enough_words
    return (
        join_materialized(aligned.distinct(), verbatim_scores, ["item"], "inner")
        .where((similarity >= rules.min_similarity) | is_long_match)
        .select(
            "document",
            "item_id",
            "score",
            similarity.alias("similarity"),
            "start",
            "end",
        )
    )


def flag_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag, ``n_items`` and most similar leak.

    Clean documents have a similarity of 0 and nulls in the other leak columns. Ties go to the
    larger item id.
    """
    best_match = F.max(
        F.struct("similarity", "score", "item_id", "start", "end")
    ).alias("closest")
    leak_summary = leaks.groupBy("document").agg(
        F.count("*").alias("n_items"), best_match
    )
    return (
        select_keyed_texts(documents)
        .join(leak_summary, "document", "left")
        .select(
            "document.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("closest.similarity", F.lit(0.0)).alias("similarity"),
            *[f"closest.{name}" for name in ("score", "item_id", "start", "end")],
        )
    )


@tidy
def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns."""
    return without(documents, materialize(find_leaks(documents, benchmark, rules)))


def _read_items(benchmark: DataFrame, n: int) -> DataFrame:
    """Return distinct benchmark rows of at least n words, with hashed ``words`` and ``grams``.

    Rows with the same words share an ``item`` key, so they are seeded and aligned only once.
    """

    def tokenize(texts: Texts) -> tuple:
        words = texts.words()
        ngrams = hash_ngrams(words.hashes, words.bounds, n)
        list_columns = [
            as_lists(hashes.view(np.int64), bounds)
            for hashes, bounds in (words[:2], ngrams)
        ]
        return texts.rows, *list_columns

    distinct_items = benchmark.select("item_id", F.col("text").alias("text")).distinct()
    tokenized = scan_texts(
        distinct_items, tokenize, "words array<long>, grams array<long>"
    )
    return tokenized.where(F.size("words") >= n).withColumn("item", F.xxhash64("words"))


def _choose_seeds(
    items: DataFrame, texts: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return each seed's ``gram``, ``item`` and ``place``, plus the item's ``length`` and ``n_seeds``."""
    words = items.select("item", "grams", F.posexplode("words").alias("place", "word"))
    word_counts, total_words = _count_words(texts, words.select("word"))
    item_window = Window.partitionBy("item")
    ngram_window = item_window.orderBy("place").rowsBetween(0, rules.seed_words - 1)
    log_frequency = F.log(F.coalesce("count", F.lit(1)) / total_words)
    word_positions = words.select(
        "item", "place", "word", F.get("grams", "place").alias("gram")
    )
    ngrams = materialize(
        join_materialized(word_positions, word_counts, ["word"], "left")
        .withColumn("chance", F.exp(F.sum(log_frequency).over(ngram_window)))
        .withColumn("length", F.count("*").over(item_window))
        .where(F.col("gram").isNotNull())
    )
    common_ngrams = materialize(
        ngrams.groupBy("gram")
        .agg(F.count_distinct("item").alias("sharers"))
        .where(F.col("sharers") > rules.max_items)
    )
    is_rare = F.col("chance") <= max(rules.max_chance, 1 / total_words)
    rarity_rank = F.row_number().over(
        item_window.orderBy(F.asc_nulls_first("sharers"), "chance", "place")
    )
    return (
        join_materialized(ngrams, common_ngrams, ["gram"], "left")
        .withColumn("rarity", rarity_rank)
        .where(is_rare | (F.col("rarity") <= _MIN_SEEDS))
        .select(
            "gram",
            "item",
            "place",
            "length",
            F.count("*").over(item_window).alias("n_seeds"),
        )
    )


def _count_words(texts: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, int]:
    """Return corpus counts for at least the words in ``vocabulary``, and the total word count."""
    bitmap = _build_bitmap_filter(vocabulary)

    def count_chunk(chunk: Texts) -> tuple:
        hashes = chunk.words().hashes.view(np.int64)
        # Words rejected by the filter are counted together as word 0.
        words, counts = np.unique(
            hashes * _might_contain(bitmap.value, hashes), return_counts=True
        )
        return np.zeros(len(words), int), words, counts

    counts = materialize(
        scan_texts(texts.select("text"), count_chunk, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return counts, counts.agg(F.sum("count")).first()[0] or 1


def _join_on_seeds(
    texts: DataFrame, seeds: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return ``document`` and ``item`` pairs with enough seed hits, and their candidate ``passages``.

    Passage p means that a copy would start between p and p + 1 item lengths into the document.
    """
    bitmap = _build_bitmap_filter(seeds.select("gram"))

    def find_seed_hits(chunk: Texts) -> tuple:
        words = chunk.words()
        ngrams, bounds = hash_ngrams(words.hashes, words.bounds, rules.seed_words)
        hit_indices = np.flatnonzero(
            _might_contain(bitmap.value, ngrams.view(np.int64))
        )
        rows = np.searchsorted(bounds, hit_indices, side="right") - 1
        return rows, hit_indices - bounds[rows], ngrams.view(np.int64)[hit_indices]

    hits = materialize(scan_texts(texts, find_seed_hits, "position long, gram long"))
    passage = F.floor((F.col("position") - F.col("place")) / F.col("length"))
    return (
        join_materialized(hits, seeds, ["gram"], "inner")
        .groupBy("document", "item", "n_seeds")
        .agg(
            F.collect_set("place").alias("found"),
            F.collect_set(passage).alias("passages"),
        )
        .where(F.size("found") >= F.least("n_seeds", F.lit(rules.min_seeds)))
        .select("document", "item", "passages")
    )


def _build_bitmap_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a bitmap (at most 32 MB) with a bit set per hash, to prefilter rows before a join."""
    (hash_col,) = map(F.col, hashes.columns)
    size = min(
        1 << (hashes.count() * _FILTER_BITS_PER_HASH // 64).bit_length(),
        _MAX_FILTER_WORDS,
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
    )
    word_index = F.shiftright(hash_col, 6).bitwiseAND(size - 1)
    word_masks = hashes.groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow()
    bitmap = np.zeros(size, np.int64)
    bitmap[word_masks.column(0).to_numpy()] = word_masks.column(1).to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def _might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bitmap.take(hashes >> 6 & len(bitmap) - 1) >> (hashes & 63) & 1


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, texts in iter_text_chunks(batch):
            words = texts.words()
            alignments = []
            for row, items in enumerate(chunk.column("items").to_pylist()):
                doc_span = slice(words.bounds[row], words.bounds[row + 1])
                for item in items:
                    score, first, last = _align(
                        words.hashes[doc_span].view(np.int64), item
                    )
                    start = words.starts[doc_span][first]
                    end = words.ends[doc_span][last]
                    offset = texts.bounds[row]
                    alignments.append(
                        (row, item["item"], score, start - offset, end - offset)
                    )
            rows, *columns = np.array(alignments, np.int64).T.copy()
            names = ["document", "item", "score", "start", "end"]
            yield pa.record_batch(
                [chunk.column("document").take(rows), *columns], names
            )


def _align(document: np.ndarray, item: dict) -> tuple[int, int, int]:
    """Return the score and first and last word indices of the best alignment near the item's passages."""
    words, length = item["words"], len(item["words"])
    search_mask = np.zeros(len(document), bool)
    for passage in item["passages"]:
        search_mask[max(passage - 1, 0) * length : (passage + 3) * length] = True
    best = (0, 0, 0)
    for start, end in np.flatnonzero(
        np.diff(search_mask, prepend=False, append=False)
    ).reshape(-1, 2):
        score, last = smith_waterman(words, document[start:end])
        if score > best[0]:
            _, reverse_offset = smith_waterman(
                words[::-1], document[start : start + last + 1][::-1]
            )
            best = (score, start + last - reverse_offset, start + last)
    return best


def smith_waterman(item: list[int], passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment score and the earliest passage index where it is reached.

    Each row of the scoring matrix is vectorized: gaps along the row are computed as a running
    maximum, offset by the cumulative gap penalty.
    """
    gap_penalties = PENALTY * np.arange(len(passage))
    row = np.zeros(len(passage) + 1, np.int64)
    best_scores = np.zeros(len(passage), np.int64)
    for word in item:
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, -PENALTY)
        scores = np.maximum(np.maximum(diagonal_scores, row[1:] - PENALTY), 0)
        row[1:] = np.maximum.accumulate(scores + gap_penalties) - gap_penalties
        np.maximum(best_scores, row[1:], out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())
