"""Mix sources to target weights by allocating a token budget hierarchically.

The hierarchy has one level per attribute, typically domain, language and source. Each node splits
its budget among its children by weight, capped at the capacity of each child's subtree. Excess
budget is redistributed to siblings first, and to other branches only once all siblings are full.

Each leaf is read in epochs, with a different seeded shuffle of its documents per epoch, and
contributes the prefix of that stream that fills its budget. Finding the cutoff needs only ids and
token counts, so texts are never sorted. Only built-in Spark SQL functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankgauge.llm.tables import unique_column_name
from rankgauge.operators.skew import join_materialized
from rankgauge.workspace import materialize, tidy


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a ``label`` per document and the relative weights of siblings.

    A key of ``weights`` is either a label, which applies under every parent, or a tuple of labels
    from the root down, which takes precedence. Other nodes, including null labels, use ``default``.
    """

    label: Column
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        if not self.weights:
            return F.lit(float(self.default))
        weight_map = F.map_from_arrays(
            F.lit(
                [[key] if isinstance(key, str) else list(key) for key in self.weights]
            ),
            F.lit([float(weight) for weight in self.weights.values()]),
        )
        lookups = [
            F.try_element_at(weight_map, key) for key in (path, F.slice(path, -1, 1))
        ]
        return F.coalesce(*lookups, F.lit(float(self.default)))


def count_words(text_col: str = "text") -> Column:
    """Count the whitespace-separated words in a column."""
    return F.regexp_count(text_col, F.lit(r"\S+"))


@tidy
def mix_sources(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample the mixture, returning one row per selected document and zero-based ``epoch``.

    The mixture contains ``total_tokens`` (default: the corpus size), capped at what ``max_epochs``
    passes can supply. ``tokens`` gives each document's length (default: its word count) and is
    returned as ``n_tokens``. ``tokens_used`` is smaller only for the document at a leaf's budget
    cutoff, so that it sums to the budget; that document's text is not truncated.

    Documents without tokens are never selected. A null label is treated as a regular node. Rows
    with the same ``doc_id`` (including null) and text are selected together and split any remaining
    budget, rounded down. Existing columns with the three output names are overwritten. Empty input
    produces empty output.
    """
    token_count = F.greatest(
        (count_words() if tokens is None else tokens).cast("long"), F.lit(0)
    )
    path = F.array(*[level.label.cast("string") for level in levels])
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    token_counts = materialize(
        documents.select(
            path.alias("path"), doc_hash.alias("identity"), token_count.alias("tokens")
        )
    )
    leaves = materialize(plan_budgets(token_counts, levels, total_tokens, max_epochs))

    stats_col, leaf_col, cutoff_col = (
        unique_column_name(documents, prefix) for prefix in ("_row", "_leaf", "_end")
    )
    cutoffs = materialize(
        _find_budget_cutoffs(token_counts, leaves).toDF(leaf_col, cutoff_col)
    )
    doc_stats = F.struct(doc_hash.alias("identity"), token_count.alias("tokens"))
    with_cutoffs = join_materialized(
        documents.withColumns({leaf_col: path, stats_col: doc_stats}),
        cutoffs,
        [leaf_col],
        "inner",
    )
    return _take_prefix(
        with_cutoffs.drop(leaf_col), F.col(stats_col), F.col(cutoff_col)
    ).drop(stats_col, cutoff_col)


def plan_budgets(
    token_counts: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    max_epochs: float,
) -> DataFrame:
    """Return each leaf's ``path``, ``tokens``, ``documents`` and ``budget``.

    The input has a ``path`` and ``tokens`` per document. Leaves with zero capacity or zero weight
    are excluded.
    """
    depths = range(1, len(levels) + 1)
    weights = [
        level.weight_of(F.slice("path", 1, d)) for d, level in zip(depths, levels)
    ]
    leaves = materialize(
        token_counts.groupBy("path")
        .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
        .withColumn("capacity", F.floor(F.col("tokens") * max_epochs))
        .where((F.col("capacity") > 0) & (F.array_min(F.array(*weights)) > 0))
    )
    total_budget = (
        token_counts.agg(F.sum("tokens")).scalar()
        if total_tokens is None
        else F.lit(total_tokens)
    )
    budgets = None
    for depth, weight in zip(depths, weights):
        children = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth - 1), "weight": weight})
        )
        if budgets is None:
            budgets = _allocate_child_budgets(children.withColumn("pot", total_budget))
        else:
            budgets = _allocate_child_budgets(
                children.join(budgets.toDF("parent", "pot"), "parent")
            )
    return leaves.join(budgets, "path").drop("capacity")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Allocate min(capacity, rate * weight) per child, at the rate that exhausts the parent budget.

    This is water-filling: children saturate in order of capacity / weight. Assuming that any prefix
    of them is saturated gives a lower bound on the rate, and the largest bound is the exact rate.
    Shares are rounded to whole tokens by the largest remainder method. Window partitions contain
    one row per sibling, never one per document.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    parent_budget = F.col("pot")
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(capacity / weight, "path")
    preceding_capacity = (
        F.sum(capacity).over(ascending_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    descending_window = sibling_window.orderBy(
        (capacity / weight).desc(), F.desc("path")
    )
    remaining_weight = F.sum(weight).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    whole_tokens = F.floor("share")
    remainder = F.col("share") % 1
    is_rounded_up = (whole_tokens < capacity) & (
        F.row_number().over(sibling_window.orderBy(remainder.desc(), "path"))
        <= parent_budget - F.sum(whole_tokens).over(sibling_window)
    )
    return (
        children.withColumn(
            "rate", (parent_budget - preceding_capacity) / remaining_weight
        )
        .withColumn(
            "share", F.least(capacity, F.max("rate").over(sibling_window) * weight)
        )
        .select("path", (whole_tokens + is_rounded_up.cast("long")).alias("budget"))
    )


def _draw(doc_hash: Column, epoch: Column) -> Column:
    """Return a document's pseudorandom sort key for an epoch, in the range [0, 2 ** 63)."""
    return F.shiftrightunsigned(F.xxhash64(doc_hash, epoch), 1)


def _find_budget_cutoffs(token_counts: DataFrame, leaves: DataFrame) -> DataFrame:
    """Find each leaf's last ``epoch`` and the sort key (``draw``) at which its budget runs out.

    ``rest`` is how many of the ``tokens`` at that key are used. A leaf of n documents is split into
    sqrt(n) key ranges. Their token totals locate the cutoff range, and only that range is sorted.
    """
    leaves = leaves.select(
        "path",
        F.expr("budget div tokens").alias("epoch"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
        (F.sqrt("documents") / 2.0**63).alias("ranges_per_draw"),
    )
    bucketed = (
        join_materialized(
            token_counts, leaves.where(F.col("rest") > 0), ["path"], "inner"
        )
        .withColumn("draw", _draw(F.col("identity"), F.col("epoch")))
        .withColumn("range", F.floor(F.col("draw") * F.col("ranges_per_draw")))
    )
    cutoff_ranges = materialize(_find_cutoff_step(bucketed, "range").drop("tokens"))
    in_cutoff_range = join_materialized(
        bucketed.drop("rest"), cutoff_ranges, ["path", "range"], "inner"
    )
    return (
        leaves.select("path", "epoch")
        .join(_find_cutoff_step(in_cutoff_range, "draw"), "path", "left")
        .select("path", F.struct("epoch", "draw", "rest", "tokens"))
    )


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find the step where each leaf's cumulative tokens reach ``rest``, and that step's budget."""
    cumulative_window = (
        Window.partitionBy("path")
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.groupBy("path", step_col, "rest")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "rest",
            F.col("rest") - F.sum("tokens").over(cumulative_window) + F.col("tokens"),
        )
        .where(F.col("rest").between(1, F.col("tokens")))
    )


def _take_prefix(df: DataFrame, doc_stats: Column, cutoff: Column) -> DataFrame:
    sort_key = _draw(doc_stats["identity"], cutoff["epoch"])
    n_epochs = cutoff["epoch"] + F.when(sort_key <= cutoff["draw"], 1).otherwise(0)
    epochs = F.when(
        (n_epochs > 0) & (doc_stats["tokens"] > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    epoch_col = unique_column_name(df, "_epoch")
    is_at_cutoff = (F.col(epoch_col) == cutoff["epoch"]) & (sort_key == cutoff["draw"])
    partial_tokens = F.floor(cutoff["rest"] / (cutoff["tokens"] / doc_stats["tokens"]))
    output_columns = {
        "epoch": F.col(epoch_col).cast("int"),
        "n_tokens": doc_stats["tokens"],
        "tokens_used": F.when(is_at_cutoff, partial_tokens).otherwise(
            doc_stats["tokens"]
        ),
    }
    return (
        df.withColumn(epoch_col, F.explode(epochs))
        .withColumns(output_columns)
        .drop(epoch_col)
    )
