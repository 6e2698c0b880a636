"""Identify languages by combining text, declared-language and host signals.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text is scored by naive Bayes on character trigrams. An extra class, ``und``, covers texts with
no single known language: either their trigrams are random, or they evenly mix two languages.

The other two factors are estimated from the corpus by aggregating the text-only probabilities
(soft votes). A confusion matrix of declared versus detected languages measures how reliable the
markup is. A host's prior comes from its other texts, with hierarchical smoothing towards the other
hosts in its domain, the other domains under its top-level domain (TLD), and the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankgauge.llm.arrays import (
    as_lists,
    lengths_to_bounds,
    distinct_in_spans,
    sum_spans,
)
from rankgauge.llm.scanning import SPACE, Texts, scan_texts
from rankgauge.llm.tables import join_as_struct, document_key
from rankgauge.operators.skew import (
    broadcast_if_small,
    top_n_per_group,
    join_materialized,
)
from rankgauge.workspace import materialize, tidy

UNDETERMINED = "und"

# Country-code TLDs, grouped by the majority language of their sites.
TLDS_BY_LANGUAGE = {
    "de": ["at", "ch", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}

_TRIGRAM_BITS = 16
_MAX_LANGUAGES = 256
# Fraction of a language's trigrams modelled as uniform noise, such as names and quotations.
_FOREIGN_SHARE = 0.2
# A text is mixed once this fraction of the evidence between its top two languages favours the second.
_MIXED_SHARE = 0.4
# Pseudo-count given to the parent's prior at each level of the host/domain/TLD hierarchy.
_SMOOTHING = 5.0
# Prior for the confusion matrix: pseudo-count of declarations per language, and their accuracy.
_ASSUMED_DECLARATIONS, _ASSUMED_TRUST = 10.0, 0.8

_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/:?#]*)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
)
_TLD_PATTERN = r"\.([a-z][^.]*)$"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of hashed trigrams against a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def extract_document_evidence(
    documents: DataFrame, key: Column | None = None
) -> DataFrame:
    """Build ``identify_languages`` input, with ``lang`` as declared and ``source`` as address."""
    key = document_key() if key is None else key
    evidence = documents.select(key, "text", "lang", "source")
    return evidence.toDF("key", "text", "declared", "address")


def extract_page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Extract evidence from ``url`` and ``html``, stripping scripts, styles, menus and footers."""
    return pages.select(
        key.alias("key"),
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        F.regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        F.col("url").alias("address"),
    )


@tidy
def train_language_model(
    documents: DataFrame, texts_per_language: int = 1000
) -> LanguageModel:
    """Train on a deterministic sample of at most ``texts_per_language`` documents per ``lang``.

    Each trigram is counted once per text, so one long or repetitive text cannot dominate a language.
    Rows without a language or an id are ignored. If no rows remain, the model has no languages.
    """
    language = _extract_primary_subtag(F.col("lang"))
    labelled = documents.where(
        (language != UNDETERMINED) & F.col("doc_id").isNotNull()
    ).select(
        language.alias("language"),
        F.xxhash64("doc_id").alias("draw"),
        F.col("text").alias("text"),
    )
    doc_counts = dict(labelled.groupBy("language").count().take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {_MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("language")) - 1
    )
    n_docs = F.get(
        F.lit([doc_counts[lang] for lang in languages]).cast("array<long>"),
        lang_index.cast("int"),
    )
    # Pre-sample by hash to about twice the sample size, so no task sorts a whole language.
    presampled = labelled.where(F.pmod("draw", n_docs) < 2 * texts_per_language)
    sampled = top_n_per_group(
        presampled, ["language"], [F.col("draw"), F.col("text")], texts_per_language
    )
    training_texts = sampled.select(lang_index.alias("number"), "text")
    doc_freqs = (
        scan_texts(training_texts, _extract_distinct_trigrams, "trigrams array<long>")
        .select("number", F.explode("trigrams").alias("trigram"))
        .groupBy("number", "trigram")
        .count()
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << _TRIGRAM_BITS))
    counts[doc_freqs["number"].to_numpy(), doc_freqs["trigram"].to_numpy()] = doc_freqs[
        "count"
    ].to_numpy()
    ratios = counts * counts.shape[1] / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log((1 - _FOREIGN_SHARE) * ratios + _FOREIGN_SHARE)
    return LanguageModel(tuple(languages), log_ratios.astype(np.float32))


@tidy
def identify_languages(
    evidence: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Predict the language of each row of ``key``, ``text``, ``declared`` and ``address``.

    Returns the ``key``, the most likely ``language``, its posterior as ``confidence``, whether it
    is a known language that meets ``min_confidence`` (``accepted``), and the text-only prediction
    as ``text_language``.

    A text that is null or has no words is ``und`` with confidence 1. Null declarations are ignored,
    and rows without an address share one host. Ties resolve to ``und``, then alphabetically.
    Duplicate rows are each scored and counted. Empty input returns an empty result.
    """
    languages = [UNDETERMINED, *model.languages]
    tag = _extract_primary_subtag(F.col("declared"))
    lang_index = F.greatest(F.array_position(F.lit(languages), tag) - 1, F.lit(0))
    declared = F.when(tag.isNotNull(), lang_index)
    host = F.regexp_extract(F.lower(F.coalesce("address", F.lit(""))), _HOST_PATTERN, 1)
    texts = evidence.select(
        "key", declared.alias("declared"), host.alias("host"), "text"
    )
    scored = materialize(
        scan_texts(
            texts, partial(_compute_likelihoods, model.log_ratios), "vote array<double>"
        )
    )
    corpus_prior, confusion_matrix = _estimate_corpus_distributions(
        scored, len(languages)
    )
    host_priors = materialize(_compute_host_priors(scored, languages, corpus_prior))

    prior = _smooth_votes(F.col("host_votes"), F.col("vote"), F.col("domain_prior"))
    declared_likelihood = F.coalesce(
        F.get(F.lit(confusion_matrix.tolist()), F.col("declared").cast("int")),
        F.lit([1.0] * len(languages)),
    )
    joint = _elementwise_product(
        _elementwise_product(F.col("vote"), declared_likelihood), prior
    )
    return (
        _join_votes(scored, host_priors, "host", len(languages))
        .select("key", "vote", joint.alias("joint"))
        .select(
            "key",
            _most_likely_language(F.col("joint"), languages).alias("language"),
            (F.array_max("joint") / _array_sum(F.col("joint"))).alias("confidence"),
            _most_likely_language(F.col("vote"), languages).alias("text_language"),
        )
        .withColumn(
            "accepted",
            (F.col("language") != UNDETERMINED)
            & (F.col("confidence") >= min_confidence),
        )
    )


@tidy
def keep_identified(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Return the accepted documents with all columns, setting ``lang`` to the predicted language."""
    key = F.struct(
        document_key().alias("document"), F.col("lang").alias("lang"), F.col("source")
    )
    predictions = identify_languages(
        extract_document_evidence(documents, key), model, min_confidence
    )
    changes = materialize(
        predictions.where(
            ~F.col("accepted") | ~F.col("language").eqNullSafe(F.col("key.lang"))
        )
        .select("key", "language", "accepted")
        .distinct()
    )
    joined, change_col = join_as_struct(
        documents, key, broadcast_if_small(changes), "left"
    )
    return (
        joined.where(F.coalesce(F.col(change_col)["accepted"], F.lit(True)))
        .withColumn("lang", F.coalesce(F.col(change_col)["language"], "lang"))
        .drop(change_col)
    )


def _extract_primary_subtag(tag: Column) -> Column:
    """Return the primary subtag (``en`` for ``en-GB``), or null if there is no tag."""
    return F.nullif(F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1), F.lit(""))


def _hash_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each word character, and the per-text bounds."""
    codes = np.pad(np.maximum(texts.plain().codes, SPACE), 1, constant_values=SPACE)
    hashes = (codes[:-2] * np.uint32(0x01000193) + codes[1:-1]) * np.uint32(
        0x01000193
    ) + codes[2:]
    is_word_char = codes[1:-1] > SPACE
    buckets = (
        hashes.compress(is_word_char) * np.uint32(0x9E3779B1) >> 32 - _TRIGRAM_BITS
    )
    return buckets.astype(np.int64), lengths_to_bounds(
        sum_spans(is_word_char, texts.bounds, np.int64)
    )


def _extract_distinct_trigrams(texts: Texts) -> tuple:
    return texts.rows, as_lists(*distinct_in_spans(*_hash_trigrams(texts)))


def _compute_likelihoods(log_ratios: np.ndarray, texts: Texts) -> tuple:
    """Compute each text's likelihoods under ``und`` and every language, normalised to sum to 1."""
    trigrams, bounds = _hash_trigrams(texts)
    lang_scores = [
        sum_spans(lang_ratios.take(trigrams), bounds) for lang_ratios in log_ratios
    ]
    log_scores = np.column_stack([np.zeros(len(texts.rows)), *lang_scores])
    if len(log_ratios) > 1:
        log_scores[:, 0] = np.maximum(
            _score_mixed_language(log_ratios, trigrams, bounds, log_scores[:, 1:]), 0
        )
    # Each character appears in three trigrams, so correct for triple counting.
    log_scores /= 3
    log_scores[np.diff(bounds) == 0, 1:] = -np.inf
    votes = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    votes /= votes.sum(axis=1, keepdims=True)
    return texts.rows, as_lists(
        votes.ravel(), np.arange(0, votes.size + 1, votes.shape[1])
    )


def _score_mixed_language(
    log_ratios: np.ndarray,
    trigrams: np.ndarray,
    bounds: np.ndarray,
    log_scores: np.ndarray,
) -> np.ndarray:
    """Score each text as a mix of its top two languages, choosing per trigram with a penalty."""
    top_two_offsets = np.argsort(log_scores)[:, -2:].T << _TRIGRAM_BITS
    second, best = (
        log_ratios.take(trigrams + offsets.repeat(np.diff(bounds)))
        for offsets in top_two_offsets
    )
    return sum_spans(
        np.maximum(best, second) - _MIXED_SHARE * np.abs(best - second), bounds
    )


def _estimate_corpus_distributions(
    scored: DataFrame, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the prior over n languages, and P(declared | language) with a row per declaration."""
    votes = np.zeros((n + 1, n))
    for row in (
        scored.groupBy("declared")
        .agg(_elementwise_sum(F.col("vote"), n).alias("votes"))
        .collect()
    ):
        votes[n if row.declared is None else row.declared] = row.votes
    confusion_prior = _ASSUMED_TRUST * np.eye(n) + (1 - _ASSUMED_TRUST) / n
    confusion_counts = votes[:n] + _ASSUMED_DECLARATIONS * confusion_prior
    lang_counts = votes.sum(axis=0) + _SMOOTHING / n
    return lang_counts / lang_counts.sum(), confusion_counts / confusion_counts.sum(
        axis=0
    )


def _compute_host_priors(
    scored: DataFrame, languages: Sequence[str], corpus_prior: np.ndarray
) -> DataFrame:
    """Return each ``host`` with the summed votes of its texts and its domain-level prior.

    Hosts are weighted equally within a domain, and domains within a TLD, regardless of text count.
    """
    n = len(languages)
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    hosts = materialize(
        scored.groupBy("host")
        .agg(
            _elementwise_sum(F.col("vote"), n).alias("host_votes"),
            _elementwise_mean("vote", n).alias("host_vote"),
        )
        .withColumn("domain", domain)
    )
    domains = materialize(
        hosts.groupBy("domain")
        .agg(
            _elementwise_sum(F.col("host_vote"), n).alias("domain_votes"),
            _elementwise_mean("host_vote", n).alias("domain_vote"),
        )
        .withColumn("suffix", F.regexp_extract("domain", _TLD_PATTERN, 1))
    )
    tld_matches = [
        F.col("suffix").isin(TLDS_BY_LANGUAGE.get(lang, [])) for lang in languages
    ]
    boosts = [is_match.cast("double") for is_match in tld_matches]
    base_prior = [
        (boost + prob) / (1 + sum(boosts))
        for boost, prob in zip(boosts, corpus_prior.tolist())
    ]
    tlds = materialize(
        domains.groupBy("suffix")
        .agg(_elementwise_sum(F.col("domain_vote"), n).alias("suffix_votes"))
        .withColumn("expected", F.array(*base_prior))
    )
    tld_prior = _smooth_votes(
        F.col("suffix_votes"), F.col("domain_vote"), F.col("expected")
    )
    domain_prior = _smooth_votes(F.col("domain_votes"), F.col("host_vote"), tld_prior)
    hosts_with_domains = _join_votes(hosts, domains, "domain", n)
    return _join_votes(hosts_with_domains, tlds, "suffix", n).select(
        "host", "host_votes", domain_prior.alias("domain_prior")
    )


def _join_votes(
    df: DataFrame, votes: DataFrame, join_key: str, n_languages: int
) -> DataFrame:
    """Inner-join ``votes``, lowering the broadcast row limit as the number of languages grows."""
    return join_materialized(df, votes, [join_key], "inner", width=1 + n_languages / 8)


def _smooth_votes(group_votes: Column, member_vote: Column, prior: Column) -> Column:
    """Return a group's leave-one-out language distribution, smoothed towards ``prior``."""
    other_votes = F.zip_with(
        group_votes,
        member_vote,
        lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
    )
    total_weight = _array_sum(group_votes) - 1 + _SMOOTHING
    return F.zip_with(
        other_votes,
        prior,
        lambda total, prob: (total + _SMOOTHING * prob) / total_weight,
    )


def _elementwise_sum(vector: Column, n: int) -> Column:
    return F.array(*[F.sum(vector[i]) for i in range(n)])


def _elementwise_mean(vector_col: str, n: int) -> Column:
    return F.array(*[F.avg(F.col(vector_col)[i]) for i in range(n)])


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, value: total + value)


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _most_likely_language(scores: Column, languages: list[str]) -> Column:
    return F.element_at(
        F.lit(languages), F.array_position(scores, F.array_max(scores)).cast("int")
    )
