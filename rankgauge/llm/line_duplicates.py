"""Remove exact and near-duplicate lines across a corpus.

1. One scan normalises every line to lower-case words and computes its digest and blocking keys.
   Similar lines always share at least one key (see ``edit_keys``). Lines with the same words in
   the same order are one *item*.
2. Items are joined on their keys, pruning those whose lengths and parities rule out a match.
3. A second scan fetches the words of the candidate items only. Candidates are linked if their edit
   similarity meets the threshold.
4. The texts are rewritten to keep only the first occurrence in each connected component.
"""

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import compress, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.llm import edit_keys
from rankgauge.llm.arrays import (
    as_lists,
    lengths_to_bounds,
    flatten_lists,
    iter_matrices,
    mix64,
    get_span_indices,
    sum_spans,
)
from rankgauge.llm.linking import SMALL_STAR, assign_slices, build_tiles, link_stars
from rankgauge.llm.scanning import Texts, iter_text_chunks, scan_texts
from rankgauge.llm.tables import (
    join_as_struct,
    document_key,
    select_keyed_texts,
    spent_shuffles_dropped,
    unique_column_name,
)
from rankgauge.operators.skew import broadcast_if_small, join_materialized
from rankgauge.workspace import materialize, release, tidy

_PARITIES = [f"parity{part}" for part in range(4)]
_LINE = ["digest", "length", *_PARITIES]
_SCANNED = ", ".join(["line int", *[f"{name} long" for name in _LINE], "keys binary"])
# A key and its line's length, capped to fit, are packed into one 64-bit integer.
_KEY_BYTES, _LENGTH_BITS = 5, 24
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
# Target number of keys per cell (hash bucket), and the size in bytes above which a cell is sliced.
_CELL_KEYS, _CELL_BYTES = 25_000, 8_000_000
_PACKED_AT_ONCE = 500_000
# A key shared by at most this many items is replaced by a hash of their ids.
_FEW_HOLDERS = 1000
# Number of shards used to aggregate the per-task count tables.
_COUNT_PARTS = 64
# Number of slots in the word membership table used when one line is compared with many.
_HELD_SLOTS = 1 << 18


@tidy
def drop_repeated_lines(documents: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Deduplicate the lines of ``text``, adding the original ``n_lines`` and ``n_removed`` per row.

    Two lines are linked if their word-level edit distance is at most 1 - ``min_similarity`` of the
    longer line's length, and every such link is found. Each component keeps its first occurrence,
    ordered by ``doc_id`` (nulls first) and then by line number.

    Lines without letters or digits are always kept. A null text stays null and has zero lines, and
    a text that loses all its lines becomes empty. Duplicate rows count as one document and all get
    the same text. Existing ``n_lines`` and ``n_removed`` columns are overwritten. Empty input
    returns an empty result.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    texts = select_keyed_texts(documents)
    with spent_shuffles_dropped(documents.sparkSession):
        extract_features = partial(
            _extract_line_features,
            min_similarity,
            _broadcast_frequency_levels(texts, min_similarity),
        )
        features = scan_texts(texts, extract_features, _SCANNED)
        position = F.struct("document", "line").alias("place")
        lines = materialize(features.select(position, *_LINE, "keys"))
        items = materialize(
            lines.groupBy(_LINE)
            .agg(
                F.min("place").alias("first"),
                F.count("*").alias("copies"),
                F.first("keys").alias("keys"),
            )
            .withColumn("item", F.monotonically_increasing_id())
        )
        duplicated_items = items.where(F.col("copies") > 1).select(*_LINE, "first")
        occurrences = join_materialized(
            lines.drop("keys"), duplicated_items, _LINE, "inner"
        )
        exact_duplicates = materialize(
            occurrences.where(F.col("place") != F.col("first")).select("place")
        )
        release(lines)
        lines_to_drop = materialize(
            exact_duplicates.union(_find_later_duplicates(texts, items, min_similarity))
            .groupBy("place.document")
            .agg(F.collect_set("place.line").alias("lines"))
        )
    return _remove_dropped_lines(documents, lines_to_drop)


def _broadcast_frequency_levels(texts: DataFrame, min_similarity: float) -> Broadcast:
    """Broadcast corpus frequency levels of words and windows. They only affect performance."""

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = 0
        for batch in batches:
            counts += sum(
                np.frombuffer(buffer, np.int64)
                for buffer in batch["counts"].to_pylist()
            )
        levels = edit_keys.compute_frequency_levels(counts).tobytes()
        yield pa.record_batch({"part": batch["part"][:1], "levels": [levels]})

    sc = texts.sparkSession.sparkContext
    shards = (
        texts.select(F.col("text").cast("string"))
        # Limit the number of tasks, since each allocates a full count table regardless of input size.
        .coalesce(2 * sc.defaultParallelism)
        .mapInArrow(partial(_count_slots, min_similarity), "part long, counts binary")
        .groupBy("part")
        .applyInArrow(merge_counts, "part long, levels binary")
        .collect()
    )
    levels = b"".join(shard.levels for shard in sorted(shards))
    return sc.broadcast(np.frombuffer(levels or bytes(edit_keys.N_SLOTS), np.uint8))


def _count_slots(
    min_similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(edit_keys.N_SLOTS, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch):
            words = texts.words()
            bounds = np.unique(np.searchsorted(words.starts, texts.line_bounds()))
            for hashes in (
                words.hashes,
                edit_keys.hash_windows(words.hashes, bounds, min_similarity),
            ):
                np.add.at(counts, edit_keys.hashes_to_slots(hashes), 1)
    if counts.any():
        for shard_id, shard_counts in enumerate(np.split(counts, _COUNT_PARTS)):
            yield pa.record_batch(
                {"part": [shard_id], "counts": [shard_counts.tobytes()]}
            )


def _extract_line_features(
    min_similarity: float, levels: Broadcast, texts: Texts
) -> tuple:
    words = texts.words()
    line_bounds = texts.line_bounds()
    word_bounds = np.searchsorted(words.starts, line_bounds)
    lines = np.flatnonzero(np.diff(word_bounds))
    bounds = np.append(word_bounds[lines], len(words.hashes))
    line_of_word = get_span_indices(bounds)
    positions = np.arange(len(line_of_word)) - bounds[line_of_word]
    digests = sum_spans(mix64(words.hashes + positions.view(np.uint64)), bounds).view(
        np.int64
    )
    parities = edit_keys.compute_parity_signatures(words.hashes, bounds)
    keys = _pack_keys(
        *edit_keys.select_blocking_keys(
            words.hashes, bounds, min_similarity, levels.value
        )
    )

    rows = np.searchsorted(texts.bounds, line_bounds[lines], side="right") - 1
    first_lines = np.searchsorted(line_bounds, texts.bounds)
    return rows, lines - first_lines[rows], digests, np.diff(bounds), *parities, keys


def _pack_keys(keys: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Truncate, deduplicate and concatenate each line's keys into one byte string."""
    tagged = (
        get_span_indices(bounds).view(np.uint64) << 8 * _KEY_BYTES
        | keys >> _LENGTH_BITS
    )
    # Line numbers can overflow the bits above the key, so sort in blocks split at each wraparound.
    for block in np.split(tagged, bounds[:: 1 << _LENGTH_BITS]):
        block.sort()
    is_distinct = np.ones(len(tagged), bool)
    is_distinct[1:] = tagged[1:] != tagged[:-1]
    packed = (
        tagged[is_distinct]
        .view(np.uint8)
        .reshape(-1, 8)[:, :_KEY_BYTES]
        .copy()
        .tobytes()
    )
    offsets = lengths_to_bounds(is_distinct)[bounds] * _KEY_BYTES
    return [packed[start:end] for start, end in pairwise(offsets.tolist())]


def _find_later_duplicates(
    texts: DataFrame, items: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the first position (``place``) of every item connected to an earlier item."""
    stars = materialize(_join_on_keys(items, min_similarity))
    candidates = materialize(
        items.join(stars, "item", "left_semi").select("item", "first")
    )
    details = materialize(_fetch_words(texts, candidates))
    components = link_stars(stars, details, partial(_build_matcher, min_similarity))
    labelled = materialize(
        candidates.join(components, "item", "left").select(
            F.col("first").alias("place"),
            F.coalesce("component", "item").alias("component"),
        )
    )
    first_occurrences = materialize(
        labelled.groupBy("component").agg(F.min("place").alias("first"))
    )
    joined = join_materialized(labelled, first_occurrences, ["component"], "inner")
    return joined.where(F.col("place") != F.col("first")).select("place")


def _join_on_keys(items: DataFrame, min_similarity: float) -> DataFrame:
    """Build candidate stars of ``leader`` and ``item`` so that every similar pair shares a star."""
    # Most keys belong to a single item, so find the shared keys before shuffling any parities.
    n_keys = (items.agg(F.sum(F.length("keys"))).first()[0] or 0) // _KEY_BYTES
    cells = _build_cell_tiles(
        items.select("item", "length", "keys"), n_keys, _explode_keys
    )
    shared_key_items = materialize(
        cells.mapInArrow(
            partial(_find_shared_key_entries, min_similarity), "entry long, item long"
        )
        .repartition("item")
        .groupBy("item")
        .agg(F.collect_set("entry").alias("entries"))
        .join(items.select("item", "length", *_PARITIES), "item")
    )
    n_entries = shared_key_items.agg(F.sum(F.size("entries"))).first()[0] or 0
    cells = _build_cell_tiles(shared_key_items, n_entries, _explode_entries)
    stars = cells.mapInArrow(
        partial(_find_candidate_groups, min_similarity), "leader long, item long"
    )
    return stars.distinct()


def _build_cell_tiles(
    materialized: DataFrame, n_keys: int, as_rows: Callable
) -> DataFrame:
    """Build tiles of packed rows so that any two rows with the same leading key share a tile."""
    n_cells = max(1, math.ceil(n_keys / _CELL_KEYS))
    is_probe = F.lit(True).alias("is_probe")
    packs = materialized.mapInArrow(
        partial(_pack_by_cell, n_cells, as_rows), "group long, pack binary"
    )
    weights = materialized.mapInArrow(
        partial(_compute_cell_sizes, n_cells, as_rows), "group long, weight long"
    )
    sliced = assign_slices(
        packs.select("*", is_probe),
        F.col("pack"),
        _CELL_BYTES,
        weights.select("*", is_probe),
    )
    return build_tiles(sliced, ["pack"])


def _explode_keys(items: pa.RecordBatch) -> pa.RecordBatch:
    """Return one ``entry`` per ``item`` and key: key in the high bits, length in the low bits."""
    keys = items.column("keys").to_pylist()
    counts = np.fromiter(map(len, keys), np.int64) // _KEY_BYTES
    # Each key is read as a full 64-bit integer, and the shift drops the extra trailing bytes.
    raw_keys = np.ndarray(
        counts.sum(), np.int64, b"".join([*keys, bytes(8)]), strides=_KEY_BYTES
    )
    lengths = np.minimum(items.column("length").to_numpy(), _LENGTH_MASK).repeat(counts)
    item_ids = items.column("item").to_numpy().repeat(counts)
    return pa.record_batch(
        {"entry": raw_keys << _LENGTH_BITS | lengths, "item": item_ids}
    )


def _explode_entries(sharers: pa.RecordBatch) -> pa.RecordBatch:
    entries, bounds = flatten_lists(sharers.column("entries"))
    item_rows = sharers.select(["item", "length", *_PARITIES]).take(
        get_span_indices(bounds)
    )
    return item_rows.add_column(0, "entry", pa.array(entries))


def _assign_cells(entries: np.ndarray, n_cells: int) -> np.ndarray:
    return ((entries.view(np.uint64) >> 32) * n_cells >> 32).view(np.int64)


def _compute_cell_sizes(
    n_cells: int, as_rows: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's packed size in bytes for each cell, without packing the rows."""
    cell_bytes = np.zeros(n_cells, np.int64)
    for rows in map(as_rows, batches):
        np.add.at(
            cell_bytes,
            _assign_cells(rows["entry"].to_numpy(), n_cells),
            8 * rows.num_columns,
        )
    yield pa.record_batch(
        {"group": np.flatnonzero(cell_bytes), "weight": cell_bytes[cell_bytes > 0]}
    )


def _pack_by_cell(
    n_cells: int, as_rows: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each item to one cell per key, and pack each cell's entries into one binary row.

    Entries are byte-transposed (all first bytes, then all second bytes, etc.) to compress better.
    """
    for rows in iter_matrices(map(as_rows, batches), _PACKED_AT_ONCE):
        cells = _assign_cells(rows[:, 0], n_cells)
        order = np.argsort(cells.astype(np.min_scalar_type(n_cells)), kind="stable")
        sizes = np.bincount(cells)
        groups, sorted_rows = np.flatnonzero(sizes), rows.take(order, axis=0).view(
            np.uint8
        )
        spans = pairwise(lengths_to_bounds(sizes[groups]).tolist())
        packs = [sorted_rows[start:end].T.copy().tobytes() for start, end in spans]
        yield pa.record_batch({"group": groups, "pack": packs})


def _iter_sorted_runs(
    min_similarity: float, n_columns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's sorted columns and the bounds of runs with one key and similar lengths."""
    for tile in (tile.values for batch in batches for tile in batch.column("members")):
        packs = [
            np.frombuffer(pack, np.uint8) for pack in tile.field("pack").to_pylist()
        ]
        byte_planes = np.hstack([pack.reshape(8 * n_columns, -1) for pack in packs])
        rows = byte_planes.T.copy().view(np.int64)
        columns = rows.take(np.argsort(rows[:, 0]), axis=0).T.copy()
        keys = columns[0] >> _LENGTH_BITS
        lengths = columns[0] & _LENGTH_MASK
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = (keys[:-1] != keys[1:]) | (
            lengths[:-1] / lengths[1:] < min_similarity
        )
        yield columns, np.flatnonzero(is_boundary)


def _find_shared_key_entries(
    min_similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entries whose key is shared by multiple items."""
    for (entries, items), runs in _iter_sorted_runs(min_similarity, 2, batches):
        sizes = np.diff(runs)
        is_shared = np.repeat(sizes > 1, sizes)
        sizes = sizes[sizes > 1]
        entries = entries[is_shared]
        items = items[is_shared]
        # Near-duplicates share many keys. Rekeying by a hash of the item ids collapses them into one.
        item_set_hashes = sum_spans(
            mix64(~items.view(np.uint64)), lengths_to_bounds(sizes)
        ).view(np.int64)
        rekeyed = item_set_hashes.repeat(sizes) & ~_LENGTH_MASK | entries & _LENGTH_MASK
        entries = np.where(np.repeat(sizes <= _FEW_HOLDERS, sizes), rekeyed, entries)
        yield pa.record_batch({"entry": entries, "item": items})


def _find_candidate_groups(
    min_similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns, runs in _iter_sorted_runs(min_similarity, 3 + len(_PARITIES), batches):
        items = columns[1]
        lengths = columns[2]
        parities = columns[3:]
        labels = edit_keys.group_within_runs(runs, lengths, parities, min_similarity)
        min_ids, max_ids = items.copy(), items.copy()
        np.minimum.at(min_ids, labels, items)
        np.maximum.at(max_ids, labels, items)
        # Drop single-item groups: a line that repeats a phrase may share a key only with itself.
        has_candidates = (min_ids != max_ids)[labels]
        yield pa.record_batch(
            {"leader": min_ids[labels[has_candidates]], "item": items[has_candidates]}
        )


def _fetch_words(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate ``item`` with its hashed ``words`` and estimated ``weight`` in bytes."""
    candidates_by_doc = materialize(
        candidates.groupBy("first.document").agg(
            F.collect_list(F.struct("first.line", "item")).alias("wanted")
        )
    )
    with_text = F.transform(
        "wanted",
        lambda x: x.withField("text", F.get("lines", x["line"])).dropFields("line"),
    )
    lines = (
        texts.join(
            broadcast_if_small(candidates_by_doc.select("document")),
            "document",
            "left_semi",
        )
        .join(candidates_by_doc, "document")
        # Explode a one-element array so the text is split once, rather than once per candidate line.
        .select("wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
        .select(F.inline(with_text))
    )

    def tokenize(texts: Texts) -> tuple:
        words = texts.words()
        return texts.rows, as_lists(words.hashes.view(np.int64), words.bounds)

    details = scan_texts(lines, tokenize, "words array<long>").dropDuplicates(["item"])
    return details.withColumn("weight", 8 * F.size("words") + 200)


def _build_matcher(min_similarity: float, items: pa.StructArray) -> Callable:
    word_lists = items.field("words")
    components = items.field("component").to_numpy().tolist()
    hashes, bounds = flatten_lists(word_lists)
    words = [hashes[start:end] for start, end in pairwise(bounds.tolist())]
    slots = hashes & _HELD_SLOTS - 1
    in_probe = np.zeros(_HELD_SLOTS, bool)

    def passes_overlap_filter(probe: int, candidates: np.ndarray) -> np.ndarray:
        """Check word overlap by hash slot. Collisions can only cause false positives."""
        probe_slots = slots[bounds[probe] : bounds[probe + 1]]
        first = candidates.min()
        spans = bounds[first : candidates.max() + 2]
        in_probe[probe_slots] = True
        overlap = sum_spans(
            in_probe.take(slots[spans[0] : spans[-1]]), spans - spans[0], np.int32
        )
        in_probe[probe_slots] = False
        overlap_ratio = np.minimum(overlap, len(probe_slots)) / np.maximum(
            np.diff(spans), len(probe_slots)
        )
        return overlap_ratio[candidates - first] >= min_similarity

    def find_matches(probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return one match per matching component, which is enough to connect them."""
        if len(candidates) > SMALL_STAR:
            candidates = candidates[passes_overlap_filter(probe, candidates)]
        match_by_component: dict[int, int] = {}
        for candidate in candidates.tolist():
            is_unmatched = components[candidate] not in match_by_component
            if is_unmatched and _are_similar(
                words[probe], words[candidate], min_similarity
            ):
                match_by_component[components[candidate]] = candidate
        return np.fromiter(match_by_component.values(), np.int64)

    return find_matches


def _are_similar(left: np.ndarray, right: np.ndarray, min_similarity: float) -> bool:
    """Check whether edit similarity meets the threshold, trying cheap bounds before computing it."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) / len(longer) < min_similarity:
        return False
    if _count_single_gap_matches(shorter, longer) / len(longer) >= min_similarity:
        return True
    shorter_list = shorter.tolist()
    longer_list = longer.tolist()
    if (
        sum(map(set(longer_list).__contains__, shorter_list)) / len(longer_list)
        < min_similarity
    ):
        return False
    return edit_similarity(longer_list, shorter_list) >= min_similarity


def _count_single_gap_matches(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Count the matches in the best alignment where the extra words of ``longer`` are contiguous."""
    suffix_matches = shorter == longer[len(longer) - len(shorter) :]
    if len(shorter) == len(longer):
        return np.count_nonzero(suffix_matches)
    gains = np.subtract(
        shorter == longer[: len(shorter)], suffix_matches, dtype=np.int64
    )
    return np.count_nonzero(suffix_matches) + gains.cumsum().max(initial=0)


def edit_similarity(left: Sequence[int], right: Sequence[int]) -> float:
    """Return 1 - Levenshtein distance / longer length, using Myers' bit-vector algorithm."""
    max_len = max(len(left), len(right))
    # Strip the common prefix and suffix: they add no distance and make up most of a near-duplicate.
    for _ in range(2):
        prefix_len = next(
            compress(count(), map(operator.ne, left, right)), min(len(left), len(right))
        )
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    mask = (1 << len(left)) - 1
    vert_pos, vert_neg = mask, 0
    for word in right:
        match_mask = position_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & mask
        vert_neg = diag_zero & horiz_pos & mask
    return (
        max_len - (len(right) + vert_pos.bit_count() - vert_neg.bit_count())
    ) / max_len


def _remove_dropped_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    joined, match_col = join_as_struct(documents, document_key(), lines_to_drop, "left")
    lines_col = unique_column_name(documents, "_lines")
    removed_indices = F.col(match_col)["lines"]
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_indices
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get(lines_col, i)), "\n"
    )
    output_columns = {
        "text": F.coalesce(deduped_text, "text"),
        "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)),
        "n_removed": F.coalesce(F.array_size(removed_indices), F.lit(0)),
    }
    with_lines = joined.withColumn(lines_col, F.explode(F.array(F.split("text", "\n"))))
    return with_lines.withColumns(output_columns).drop(match_col, lines_col)
