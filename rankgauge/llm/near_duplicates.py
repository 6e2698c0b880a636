"""Cluster near-duplicate documents using HyperMinHash.

1. A single scan computes the size, digest and sketch of each text's set of word shingles. Documents
   with identical sets are collapsed into one *item*.
2. The sketch registers are split into LSH bands, and items that match on a band share a bucket. A
   bucket's leader is the member with the largest total bucket size, which in a cluster of edited
   copies is the least edited one.
3. Items in a bucket are compared using the collision-corrected Jaccard estimate. Pairs that pass
   are verified against their full shingle sets, which a second scan builds for candidates only.

There are no false positives. Banding and estimation each miss a true match with probability below
one in a million. Shingles are compared as 64-bit hashes.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.llm import hyperminhash
from rankgauge.llm.arrays import (
    as_lists,
    distinct_in_spans,
    flatten_lists,
    mix64,
    hash_ngrams,
    sum_spans,
)
from rankgauge.llm.linking import link_stars
from rankgauge.llm.scanning import SPACE, Texts, scan_texts
from rankgauge.llm.tables import (
    join_as_struct,
    document_key,
    select_keyed_texts,
    spent_shuffles_dropped,
    without,
)
from rankgauge.operators.skew import broadcast_if_small, join_materialized
from rankgauge.workspace import materialize, tidy

MAX_FALSE_NEGATIVE_RATE = 1e-6

_SKETCH_SCHEMA = "digest binary, size long, registers binary"


@tidy
def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``document`` key, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a
    single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null or blank texts have no shingles and no links. Duplicate rows count as one document but are
    reported once per row. If different texts share an id, only one is kept per component. Null ids
    sort first. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = select_keyed_texts(documents)
    with spent_shuffles_dropped(documents.sparkSession):
        sketches = materialize(
            scan_texts(texts, partial(_compute_sketches, shingle_words), _SKETCH_SCHEMA)
        )
        items = materialize(
            sketches.where(F.col("size") > 0)
            .groupBy("digest")
            .agg(
                F.min("document").alias("document"),
                F.first("registers").alias("registers"),
            )
            .withColumn("item", F.monotonically_increasing_id())
        )
        candidate_pairs = materialize(_find_lsh_candidates(items, threshold))
        details = materialize(
            _fetch_shingle_sets(texts, items, candidate_pairs, shingle_words)
        )
        matcher_factory = partial(
            _build_matcher, Fraction(threshold).limit_denominator(1_000_000)
        )
        prune = partial(_drop_isolated, details, threshold)
        components = materialize(
            items.join(
                link_stars(candidate_pairs, details, matcher_factory, prune),
                "item",
                "left",
            ).select(
                "digest", "document", F.coalesce("component", "item").alias("component")
            )
        )
        canonical_docs = materialize(
            components.groupBy("component").agg(F.min("document").alias("first"))
        )
        canonical_by_digest = join_materialized(
            components, canonical_docs, ["component"], "inner"
        ).drop("document")
        doc_digests = sketches.drop("registers")
        with_canonical = join_materialized(
            doc_digests, materialize(canonical_by_digest), ["digest"], "left"
        )
    canonical_key = F.coalesce("first", "document")
    return with_canonical.select(
        "document",
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("document")).alias("kept"),
    )


@tidy
def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row, with all input columns, per document kept by ``group_near_duplicates``."""
    groups = group_near_duplicates(documents, shingle_words, threshold)
    row_counts = groups.groupBy("document", "kept").count()
    duplicate_keys = materialize(
        row_counts.where(~F.col("kept") | (F.col("count") > 1))
    )
    unique_rows = without(documents, duplicate_keys)
    repeated_keys = duplicate_keys.where("kept").select("document")
    if repeated_keys.isEmpty():
        return unique_rows
    repeated_rows, key_col = join_as_struct(
        documents, document_key(), broadcast_if_small(repeated_keys), "inner"
    )
    return unique_rows.union(repeated_rows.dropDuplicates([key_col]).drop(key_col))


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that meet the false negative limit at ``threshold``."""
    n_buckets = hyperminhash.N_BUCKETS
    valid_widths = (
        r
        for r in range(1, n_buckets + 1)
        if (1 - threshold**r) ** (n_buckets // r) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def _build_shingle_sets(
    shingle_words: int, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    codes = texts.codes
    is_upper = (codes >= ord("A")) & (codes <= ord("Z"))
    is_word_char = (codes != SPACE) & ((codes < ord("\t")) | (codes > ord("\r")))
    lowercased = Texts(codes + is_upper * np.uint8(ord("a") - ord("A")), texts.bounds)
    words = lowercased.runs(is_word_char, is_word_char)
    return distinct_in_spans(*hash_ngrams(words.hashes, words.bounds, shingle_words))


def _compute_sketches(
    shingle_words: int, texts: Texts, with_sets: bool = False
) -> list:
    hashes, bounds = _build_shingle_sets(shingle_words, texts)
    digests = np.column_stack(
        [sum_spans(hashes, bounds), sum_spans(mix64(hashes), bounds)]
    )
    registers = hyperminhash.sketch(hashes, bounds)
    columns = [texts.rows, _as_binary(digests), np.diff(bounds), _as_binary(registers)]
    return [*columns, as_lists(hashes.view(np.int64), bounds)] if with_sets else columns


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _find_lsh_candidates(items: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct (``leader``, ``item``) pairs from LSH buckets with multiple items."""
    band_width = choose_band_width(threshold)
    band_starts = range(
        1, 2 * (hyperminhash.N_BUCKETS - band_width + 1), 2 * band_width
    )
    band_hash = F.xxhash64(
        "start", F.substring("registers", F.col("start"), F.lit(2 * band_width))
    )
    band_start = F.explode(F.lit(list(band_starts))).alias("start")
    banded = items.select("item", "registers", band_start).select(
        "item", band_hash.alias("bucket")
    )
    shared_buckets = materialize(
        banded.groupBy("bucket").count().where(F.col("count") > 1)
    )
    members = materialize(
        join_materialized(banded, shared_buckets, ["bucket"], "inner")
        .groupBy("item")
        .agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets"))
        .select("item", "company", F.explode("buckets").alias("bucket"))
    )
    leader = F.max(F.struct("company", "item"))["item"].alias("leader")
    leaders = materialize(members.groupBy("bucket").agg(leader))
    return (
        join_materialized(members, leaders, ["bucket"], "inner")
        .select("leader", "item")
        .distinct()
    )


def _fetch_shingle_sets(
    texts: DataFrame, items: DataFrame, candidate_pairs: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the sketch and full ``shingles`` set of each item in a candidate pair."""
    candidate_items = materialize(
        items.join(candidate_pairs, "item", "left_semi").select("document", "item")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_items), "document"
    ).select("item", "text")
    kernel = partial(_compute_sketches, shingle_words, with_sets=True)
    shingle_sets = scan_texts(
        candidate_texts, kernel, f"{_SKETCH_SCHEMA}, shingles array<long>"
    )
    size_bytes = 8 * F.col("size") + F.length("registers")
    return (
        shingle_sets.drop("digest")
        .dropDuplicates(["item"])
        .withColumn("weight", size_bytes)
    )


def _build_matcher(threshold: Fraction, items: pa.StructArray) -> Callable:
    sizes = items.field("size").to_numpy()
    shingles = items.field("shingles")
    registers = np.frombuffer(b"".join(items.field("registers").to_pylist()), np.uint16)
    registers = registers.reshape(len(items), -1)

    def find_matches(probe: int, candidates: np.ndarray) -> np.ndarray:
        estimate, n_buckets = hyperminhash.estimate_jaccard(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        # Hoeffding bound on how far the estimate can fall below the true similarity.
        margin = np.sqrt(math.log(1 / MAX_FALSE_NEGATIVE_RATE) / (2 * n_buckets))
        candidates = candidates[estimate + margin >= float(threshold)]
        probe_shingles = shingles[probe].values.to_numpy().view(np.uint64)
        candidate_shingles, bounds = flatten_lists(shingles.take(candidates))
        candidate_shingles = candidate_shingles.view(np.uint64)
        is_shared = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = sum_spans(is_shared, bounds, np.int64)
        union_sizes = sizes[probe] + sizes[candidates] - intersection_sizes
        return candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]

    return find_matches


def _drop_isolated(
    details: DataFrame, threshold: float, members: DataFrame
) -> DataFrame:
    """Drop the items whose component shares too few shingles with the rest of its group.

    At threshold t, sets of sizes a and b need an overlap of t(a + b) / (1 + t) shingles, where b is
    at least t * a and at least the group's minimum size. This avoids comparing documents that only
    share a widely quoted passage.
    """
    with_sizes = members.join(details.select("item", "size"), "item")
    component_shingles = (
        members.join(details, "item")
        .select("group", "component", F.explode("shingles").alias("shingle"))
        .distinct()
    )
    unshared_shingles = (
        component_shingles.groupBy("group", "shingle")
        .agg(F.count("*").alias("holders"), F.min("component").alias("component"))
        .where(F.col("holders") == 1)
    )
    shared_counts = materialize(
        component_shingles.select("group", "component", F.lit(1).alias("shared"))
        .union(unshared_shingles.select("group", "component", F.lit(-1)))
        .groupBy("group", "component")
        .agg(F.sum("shared").alias("shared"))
    )
    min_sizes = materialize(
        with_sizes.groupBy("group").agg(F.min("size").alias("smallest"))
    )
    min_match_size = F.greatest("smallest", F.col("size") * threshold)
    min_overlap = F.floor(
        (F.col("size") + min_match_size) * threshold / (1 + threshold)
    )
    with_shared_counts = join_materialized(
        with_sizes, shared_counts, ["group", "component"], "inner"
    )
    return (
        join_materialized(with_shared_counts, min_sizes, ["group"], "inner")
        .where(F.col("shared") >= min_overlap)
        .select(members.columns)
    )
