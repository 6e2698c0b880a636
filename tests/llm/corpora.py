"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.operators.skew import MAX_BROADCAST_ROWS_CONF, MIN_HOT_KEY_ROWS_CONF
from rankgauge.workspace import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Disable size-based broadcasts and lower the hot-key threshold.
LARGE_SCALE_CONF = {
    MAX_BROADCAST_ROWS_CONF: "0",
    MIN_HOT_KEY_ROWS_CONF: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = [
    *"_found _unit _row _leaf _end _epoch _lines document item group size count path key".split(),
    *"tokens component lines features vector node payload content number a.b".split(),
    "two words",
]

_SYLLABLES = {
    "en": "th er ing wh ou sh ly ea the and".split(),
    "de": "sch ung keit ü pf tz ei ach der ß".split(),
    "fr": "eau é oi que ç eux elle è les ment".split(),
}


def words(seed: Hashable, count: int, language: str = "en") -> list[str]:
    """Generate synthetic words from a vocabulary large enough that duplicates are rare."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES[language], k=5)) for _ in range(count)]


def generate_text(seed: Hashable, count: int, language: str = "en") -> str:
    return " ".join(words(seed, count, language))


def replace_random_words(text: str, seed: Hashable, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(tokens)), count)
    for pos, word in zip(positions, words(("edit", seed), count), strict=True):
        tokens[pos] = word
    return " ".join(tokens)


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("mine").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns)]
    )


def assert_clashing_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(n_nodes)`` with the smallest node in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels
