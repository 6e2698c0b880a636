"""Find connected components among candidate duplicates without enumerating all pairs.

Candidates are grouped into *stars*: a leader, and items that may match it or each other. A small
star is resolved by one task. In a large star, all items are first compared with the leader only,
which resolves a large cluster of near-duplicates in linear time. Only the items left outside the
leader's component are then compared with the rest, so that no link is missed.

Work is partitioned into *tiles*: one or two slices of a group, each of bounded size. A task skips
items that it already knows to be connected, and emits fewer edges than its tile has items.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.llm.arrays import (
    lengths_to_bounds,
    iter_matrices,
    union_labels,
    get_span_indices,
)
from rankgauge.operators.components import connected_components
from rankgauge.operators.skew import join_materialized
from rankgauge.workspace import materialize, tidy

# Takes item details and returns a function from (probe index, candidate indices) to matching indices.
Matcher = Callable[[pa.StructArray], Callable[[int, np.ndarray], np.ndarray]]

SMALL_STAR = 16

# Target number of slices per group, subject to the minimum and maximum slice size in bytes.
_SLICES = 32
_LEAST_SLICE, _MOST_SLICE = 128_000, 8_000_000
_LINKS_AT_ONCE = 1_000_000


@tidy
def link_stars(
    stars: DataFrame,
    details: DataFrame,
    matcher: Matcher,
    prune: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map each ``item`` connected to a smaller one to its ``component``, the smallest reachable id.

    ``stars`` is a materialized table of distinct ``leader`` and ``item`` rows, in which each leader
    is also an item of its own star. ``details`` is a materialized table with each ``item``, its
    ``weight`` in bytes and the columns the matcher needs. ``prune`` may drop rows of ``group``,
    ``item`` and ``component`` whose item cannot match any item of another component in that group.
    """
    large_stars = materialize(
        stars.groupBy("leader").count().where(F.col("count") > SMALL_STAR)
    )
    members = join_materialized(stars, large_stars, ["leader"], "left")
    is_leader = F.col("item") == F.col("leader")
    first_pass = members.select(
        F.col("leader").alias("group"),
        "item",
        F.col("item").alias("component"),
        (F.col("count").isNull() | is_leader).alias("is_probe"),
    )
    components = _compute_components(_compare(first_pass, details, matcher))
    if not large_stars.isEmpty():
        non_leaders = members.where(F.col("count").isNotNull() & ~is_leader)
        regrouped = materialize(
            _regroup_by_component(non_leaders, large_stars, components)
        )
        second_pass = (prune(regrouped) if prune else regrouped).withColumn(
            "is_probe", F.col("component") != F.col("group")
        )
        components = _compute_components(
            components.union(_compare(second_pass, details, matcher))
        )
    return components.toDF("item", "component")


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, contracting edges per partition first to save join rounds."""
    materialized = materialize(edges)
    coalesced = materialized.coalesce(
        max(1, math.ceil(materialized.count() / _LINKS_AT_ONCE))
    )
    return connected_components(
        coalesced.mapInArrow(_contract_edges, "node long, component long")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in iter_matrices(batches, _LINKS_AT_ONCE):
        nodes, endpoints = np.unique(edges, return_inverse=True)
        labels = union_labels(np.arange(len(nodes)), *endpoints.T)
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def _regroup_by_component(
    non_leaders: DataFrame, crowded: DataFrame, components: DataFrame
) -> DataFrame:
    """Merge stars whose leaders are connected into one ``group``, keyed by their component id."""
    groups = crowded.join(components.toDF("leader", "group"), "leader", "left").select(
        "leader", F.coalesce("group", "leader").alias("group")
    )
    return (
        join_materialized(non_leaders, materialize(groups), ["leader"], "inner")
        .select("group", "item")
        .distinct()
        .join(components.toDF("item", "component"), "item", "left")
        .select("group", "item", F.coalesce("component", "item").alias("component"))
    )


def _compare(members: DataFrame, details: DataFrame, matcher: Matcher) -> DataFrame:
    """Return enough edges between components to connect each probe to all matches in its group."""
    weighted = materialize(members.join(details.select("item", "weight"), "item"))
    payload = details.drop("weight")
    sliced = assign_slices(weighted, F.col("item")).join(payload, "item")
    tiles = build_tiles(sliced, ["component", *payload.drop("item").columns])
    return tiles.mapInArrow(partial(_link_tiles, matcher), "node long, component long")


def assign_slices(
    df: DataFrame,
    salt: Column,
    min_bytes: int = _LEAST_SLICE,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Add a ``slice`` column to rows of ``group``, ``weight`` and ``is_probe``.

    Probes go in the first ``probe_slices`` of the group's ``slices``. If ``df`` is expensive to
    compute, pass ``weights``, a cheaper table with those three columns and the same weight totals.
    """

    def count_slices(condition: Column) -> Column:
        slice_bytes = F.greatest(F.lit(min_bytes), F.sum("weight") / _SLICES)
        selected_bytes = F.sum(F.col("weight") * condition.cast("long"))
        return F.ceil(selected_bytes / F.least(slice_bytes, F.lit(_MOST_SLICE)))

    is_probe = F.col("is_probe")
    slice_counts = materialize(
        (df if weights is None else weights)
        .groupBy("group")
        .agg(
            count_slices(is_probe).alias("probe_slices"),
            (count_slices(is_probe) + count_slices(~is_probe)).alias("slices"),
        )
        .where((F.col("slices") > 1) | (F.col("probe_slices") == 0))
    )
    probe_slices = F.col("probe_slices")
    salt_hash = F.xxhash64(salt)
    slice_id = F.when(is_probe, F.pmod(salt_hash, probe_slices)).otherwise(
        probe_slices + F.pmod(salt_hash, F.col("slices") - probe_slices)
    )
    joined = join_materialized(df, slice_counts, ["group"], "left")
    return joined.fillna(1, ["probe_slices", "slices"]).withColumn("slice", slice_id)


def build_tiles(sliced: DataFrame, payload_cols: Sequence[str]) -> DataFrame:
    """Pair each probe slice with itself and every later slice of its group, one row per pair.

    ``members`` holds structs of ``payload_cols`` and ``is_later``, which marks the later slice.
    """
    max_partner = (
        F.when(F.col("is_probe"), F.col("slices")).otherwise(F.col("probe_slices")) - 1
    )
    first_slice = F.least("slice", "partner")
    member = F.struct(*payload_cols, (F.col("slice") > first_slice).alias("is_later"))
    tile_key = F.struct("group", first_slice, F.greatest("slice", "partner"))
    return (
        sliced.where(max_partner >= 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), max_partner)))
        .select(tile_key.alias("tile"), member.alias("member"))
        .repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list("member").alias("members"))
        .select("members")
    )


def _link_tiles(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's edges. Tiles are unpacked per batch, as most have two or three members."""
    for tiles in (batch.column("members") for batch in batches):
        members = tiles.flatten()
        bounds = lengths_to_bounds(tiles.value_lengths().to_numpy())
        is_later = members.field("is_later").to_numpy(zero_copy_only=False)
        components = members.field("component").to_numpy()
        tile_ids = get_span_indices(bounds)
        composite_keys = (
            tile_ids * len(members) + np.unique(components, return_inverse=True)[1]
        )
        _, first_indices, inverse = np.unique(
            composite_keys, return_index=True, return_inverse=True
        )
        labels = first_indices[inverse] - bounds[tile_ids]
        find_matches = matcher(members)
        for start, end in pairwise(bounds.tolist()):
            _link_tile(find_matches, start, is_later[start:end], labels[start:end])
        edges = components[
            np.stack([first_indices, (labels + bounds[tile_ids])[first_indices]])
        ]
        edges = edges.compress(edges[0] != edges[1], axis=1)
        yield pa.record_batch(list(edges), ["node", "component"])


def _link_tile(
    find_matches: Callable, start: int, is_later: np.ndarray, labels: np.ndarray
) -> None:
    """Merge the ``labels`` of matching members in place. A label is a member's index in its tile."""
    probes = (~is_later).nonzero()[0]
    later_members = is_later.nonzero()[0]
    for i, probe in enumerate(probes.tolist()):
        candidates = later_members if len(later_members) else probes[i + 1 :]
        candidates = candidates[labels[candidates] != labels[probe]]
        if len(candidates):
            is_merged = np.zeros(len(labels), bool)
            is_merged[
                labels[find_matches(start + probe, start + candidates) - start]
            ] = True
            labels[is_merged[labels]] = labels[probe]
