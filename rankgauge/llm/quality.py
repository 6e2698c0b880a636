"""Score document quality with a Bradley-Terry model.

A document's *strength* is a weighted sum of its text features. The probability that one document
is preferred to another is the sigmoid of the difference of their strengths, and the weights
minimise the logistic loss over preference pairs. Strengths only rank documents, so the
classification threshold is set at a quantile of the corpus's strengths.
"""

import math
import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.functions.kernels import minimize, sigmoid
from rankgauge.llm.arrays import (
    as_lists,
    distinct_in_spans,
    flatten_lists,
    hash_ngrams,
    sum_spans,
)
from rankgauge.llm.scanning import Texts, scan_texts
from rankgauge.llm.tables import add_shuffled_row_number
from rankgauge.operators.skew import join_materialized
from rankgauge.workspace import materialize, tidy

FEATURES = (
    "length",
    "word_length",
    "line_length",
    "short_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
    "letters",
    "capitals",
    "digits",
    "blanks",
    "stops",
    "symbols",
)

_LETTER, _CAPITAL, _DIGIT, _BLANK, _STOP, _SYMBOL = range(6)
_RIDGE_PENALTY = 1e-3
# Number of equal-width histogram bins used to approximate strength quantiles.
_HISTOGRAM_BINS = 10_000


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace() or character in ".,;:'’\"。，、":
        return _BLANK if character.isspace() else _STOP
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    return _DIGIT if category[0] == "N" else _SYMBOL


# Code points above U+FFFF (mostly emoji) are clipped to the last entry and classified as symbols.
_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(0x10000)], np.uint8
)


@tidy
def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
    max_pairs: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` (0 to 1) and ``kept`` flag.

    ``labels`` maps ``doc_id`` to a ``quality`` of 0 or 1; other values are ignored. The model is
    fitted on a seeded sample of at most ``max_pairs`` pairs. The threshold is the ``drop_share``
    quantile of all strengths, defaulting to the quantile that misclassifies the fewest labels. The
    score is the sigmoid of the strength, shifted so that the threshold maps to ``pass_mark``.

    A text that is null or has no words gets a null strength and a score of 0, and is excluded from
    fitting and thresholding. Identical texts are kept or dropped together. Unless both classes are
    labelled, all strengths are 0 and every text with words is kept. IDs may be null or duplicated,
    and other columns are ignored.
    """
    features_df = materialize(extract_text_features(documents))
    labels_df = labels.select("doc_id", "quality").toDF("doc_id", "quality")
    labels_df = labels_df.where(F.col("quality").isin(0, 1)).distinct()
    train_df = materialize(features_df.where("has_words").join(labels_df, "doc_id"))
    weights = fit_feature_weights(train_df, build_preference_pairs(train_df), max_pairs)
    features = _clip_to_training_range(train_df)
    weighted_sum = sum(
        f * weight for f, weight in zip(features, weights.tolist(), strict=True)
    )
    strength = F.when(F.col("has_words"), weighted_sum).alias("strength")
    scored_df = features_df.select("doc_id", strength)
    cutoff = _find_quantile_threshold(
        scored_df, train_df.select("quality", strength), drop_share
    )
    score = F.coalesce(
        _shifted_logistic(F.col("strength") - cutoff, pass_mark), F.lit(0.0)
    )
    return scored_df.withColumn("score", score).withColumn(
        "kept", F.col("score") >= pass_mark
    )


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``has_words`` flag and full-text ``features`` vector."""
    texts = documents.select("doc_id", "text").toDF("doc_id", "text")
    return scan_texts(
        texts, _compute_features, "has_words boolean, features array<double>"
    )


def build_preference_pairs(
    labels_df: DataFrame, rivals: int = 4, seed: int = 0
) -> DataFrame:
    """Build ``winner`` (quality 1) and ``loser`` (quality 0) pairs from materialized labels.

    Both classes are shuffled, and each majority-class document is paired with ``rivals`` documents
    from the minority class.
    """
    labels_df = labels_df.select("doc_id", "quality")
    class_counts = dict(labels_df.groupBy("quality").count().collect())
    majority, minority = sorted(
        (0, 1), key=lambda quality: -class_counts.get(quality, 0)
    )
    numbered_df = materialize(
        add_shuffled_row_number(labels_df, "quality", ["doc_id"], seed)
    )
    pair_index = F.explode(
        F.sequence(F.col("number"), F.col("number") + rivals - 1)
    ).alias("turn")
    majority_df = (
        numbered_df.where(F.col("quality") == majority)
        .select("doc_id", pair_index)
        .select(
            "doc_id", (F.col("turn") % class_counts.get(minority, 1)).alias("number")
        )
    )
    minority_df = numbered_df.where(F.col("quality") == minority).selectExpr(
        "doc_id AS rival", "number"
    )
    pairs_df = join_materialized(majority_df, minority_df, ["number"], "inner")
    winner_loser_cols = ["doc_id", "rival"] if majority else ["rival", "doc_id"]
    return pairs_df.select(winner_loser_cols).toDF("winner", "loser")


def fit_feature_weights(
    features_df: DataFrame, pairs_df: DataFrame, max_pairs: int = 50_000
) -> np.ndarray:
    """Fit one weight per feature on at most ``max_pairs`` pairs of ``winner`` and ``loser`` IDs."""
    pair_hash = F.xxhash64("winner", "loser")
    downsampled_df = pairs_df.where(
        F.pmod(pair_hash, F.lit(max(pairs_df.count(), 1))) < 2 * max_pairs
    )
    sample_df = downsampled_df.orderBy(pair_hash).limit(max_pairs)
    features_by_id_df = (
        features_df.where("has_words").groupBy("doc_id").agg(F.max("features"))
    )
    differences = (
        sample_df.join(features_by_id_df.toDF("winner", "better"), "winner")
        .join(features_by_id_df.toDF("loser", "worse"), "loser")
        .select(F.zip_with("better", "worse", lambda better, worse: better - worse))
        .toArrow()
    )
    x = flatten_lists(differences.column(0).combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    if not len(x):
        return np.zeros(len(FEATURES))
    x = x[np.lexsort(x.T)]
    scale = np.maximum(np.sqrt(np.mean(x**2, axis=0)), 1e-3)
    x = x / scale

    def compute_derivatives(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        error_prob = sigmoid(-x @ weights)
        gradient = _RIDGE_PENALTY * weights - error_prob @ x / len(x)
        hessian = _RIDGE_PENALTY * np.eye(len(weights)) + (
            x.T * (error_prob * (1 - error_prob))
        ) @ x / len(x)
        return gradient, hessian

    return minimize(compute_derivatives, len(FEATURES)) / scale


def _clip_to_training_range(train_df: DataFrame) -> list[Column]:
    """Return the feature columns, each clipped to its range in the training data.

    Otherwise one outlier, such as the length of a huge text, would dominate all other features.
    """
    features = [F.col("features")[i] for i in range(len(FEATURES))]
    min_max_exprs = (F.array(*map(agg_func, features)) for agg_func in (F.min, F.max))
    ranges = zip(*train_df.agg(*min_max_exprs).first(), strict=True)
    return [
        F.least(F.greatest(feature, F.lit(low)), F.lit(high))
        for feature, (low, high) in zip(features, ranges, strict=True)
    ]


def _find_quantile_threshold(
    scored_df: DataFrame, train_df: DataFrame, drop_share: float | None
) -> float:
    """Return the ``drop_share`` strength quantile, placed midway between the adjacent documents."""
    scored_df = scored_df.dropna(subset=["strength"])
    min_strength, max_strength = scored_df.agg(
        F.min("strength"), F.max("strength")
    ).first()
    if min_strength == max_strength:
        return (min_strength or 0.0) - 1
    bin_width = (max_strength - min_strength) / _HISTOGRAM_BINS
    bin_col = F.floor((F.col("strength") - min_strength) / bin_width)
    bins, counts = np.array(sorted(scored_df.groupBy(bin_col).count().collect())).T
    cdf = np.append(0, counts.cumsum()) / counts.sum()
    if drop_share is None:
        # The gain from dropping a bin is its count of negative labels minus its positive labels.
        gain = F.sum(1 - 2 * F.col("quality"))
        gains = dict(train_df.groupBy(bin_col).agg(gain).collect())
        total_gain = np.append(
            0, np.cumsum([gains.get(bin_id, 0) for bin_id in bins.tolist()])
        )
        best_indices = np.flatnonzero(total_gain == total_gain.max())
        gaps = np.diff(bins, prepend=bins[0], append=bins[-1])
        drop_share = cdf[best_indices[gaps[best_indices].argmax()]]
    edges = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
    )
    return float(min_strength + bin_width * edges[np.abs(cdf - drop_share).argmin()])


def _shifted_logistic(margin: Column, score_at_zero: float) -> Column:
    return 1 / (1 + F.exp(-margin - math.log(score_at_zero / (1 - score_at_zero))))


def _compute_features(texts: Texts) -> tuple:
    words = texts.words()
    line_bounds = texts.line_bounds()
    n_characters = np.diff(texts.bounds)
    n_words = np.maximum(np.diff(words.bounds), 1)
    word_lengths = words.ends - words.starts
    line_word_bounds = np.searchsorted(words.starts, line_bounds)
    lines_with_words = np.flatnonzero(np.diff(line_word_bounds))
    line_hashes = sum_spans(words.hashes, line_word_bounds)[lines_with_words]
    text_line_bounds = np.searchsorted(line_bounds[lines_with_words], texts.bounds)
    char_classes = _CHAR_CLASSES.take(texts.codes, mode="clip")
    class_counts = [
        sum_spans(char_classes == i, texts.bounds, np.int32) for i in range(_SYMBOL + 1)
    ]
    length_features = [
        n_characters,
        sum_spans(word_lengths, words.bounds) / n_words,
        n_words / np.maximum(np.diff(text_line_bounds), 1),
    ]
    ratio_features = [
        sum_spans(word_lengths <= 3, words.bounds, np.int64) / n_words,
        _repetition_ratio(words.hashes, words.bounds),
        _repetition_ratio(*hash_ngrams(words.hashes, words.bounds, 3)),
        _repetition_ratio(line_hashes, text_line_bounds),
        *(counts / n_characters for counts in class_counts),
    ]
    features = np.column_stack([*np.log1p(length_features), *ratio_features])
    row_bounds = np.arange(0, features.size + 1, len(FEATURES))
    return texts.rows, np.diff(words.bounds) > 0, as_lists(features.ravel(), row_bounds)


def _repetition_ratio(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n_distinct = np.diff(distinct_in_spans(values, bounds)[1])
    return (np.diff(bounds) - n_distinct) / np.maximum(np.diff(bounds), 1)
