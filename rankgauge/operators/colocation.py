"""Co-partition full rankings and their judgments by topic with a single shuffle.

Grading joins by document, and ranking then groups by run. Once the judgments are too large to
broadcast, each of those steps shuffles. Both keys include the topic, though, so inputs that are
partitioned by topic need no further shuffle.

Rankings truncated to a depth do not need this module. Spark truncates large rankings before the
shuffle, so they can skip hot key detection and be read only once.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.operators.skew import find_hot_keys, is_hot_key, get_shuffle_partitions
from rankgauge.schema import JUDGMENT_KEY, RANKING_KEY
from rankgauge.tuning import overridden
from rankgauge.workspace import materialize

# Must be "false" for Spark to reuse a partitioning on a subset of the join keys.
REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

_TOPIC_KEY = ["topic_id"]


class HotKeys(NamedTuple):
    """A campaign's hot keys by type. Every hot document or ranking belongs to a hot topic."""

    topics: Sequence[int] = ()
    documents: Sequence[int] = ()
    rankings: Sequence[int] = ()


TopicTransform = Callable[[DataFrame, DataFrame, HotKeys], DataFrame]


def detect_campaign_hot_keys(runs: DataFrame, qrels: DataFrame) -> HotKeys:
    """Detect all types of hot keys in one scan. Judgments count towards topics and documents."""
    judgment_keys = qrels.select(F.col("doc_id").alias("run_id"), *JUDGMENT_KEY)
    all_keys = runs.select("run_id", *JUDGMENT_KEY).union(judgment_keys)
    return HotKeys(*find_hot_keys(all_keys, _TOPIC_KEY, JUDGMENT_KEY, RANKING_KEY))


def apply_by_topic(
    transform: TopicTransform, runs: DataFrame, qrels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Apply ``transform(runs, qrels, hot_keys)``, which must process each topic independently.

    If the session allows it, non-skewed topics are repartitioned once up front. Topics too large
    for one task are passed as is, so the transform can distribute them by its own finer-grained
    keys. The runs are read at most twice.
    """
    can_colocate = (
        runs.sparkSession.conf.get(REQUIRE_ALL_CLUSTER_KEYS_CONF).lower() == "false"
    )
    has_hot_subkeys = bool(hot_keys.documents or hot_keys.rankings)
    if not can_colocate and not has_hot_subkeys:
        return transform(runs, qrels, hot_keys)
    is_hot = is_hot_key(_TOPIC_KEY, hot_keys.topics)
    non_skewed = [df.where(~is_hot) for df in (runs, qrels)]
    if can_colocate:
        non_skewed = [
            df.repartition(get_shuffle_partitions(runs), *_TOPIC_KEY)
            for df in non_skewed
        ]
    result = transform(*non_skewed, HotKeys())
    if not hot_keys.topics:
        return result
    skewed_runs = (
        materialize(runs.where(is_hot)) if has_hot_subkeys else runs.where(is_hot)
    )
    return result.unionByName(transform(skewed_runs, qrels.where(is_hot), hot_keys))


def materialize_by_topic(
    transform: TopicTransform, runs: DataFrame, qrels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Materialize ``apply_by_topic`` with co-partitioning enabled regardless of session config."""
    with overridden(runs.sparkSession, {REQUIRE_ALL_CLUSTER_KEYS_CONF: "false"}):
        return materialize(apply_by_topic(transform, runs, qrels, hot_keys))
