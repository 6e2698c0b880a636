"""Tests for vectorized text and array operations, checked against pure Python. All texts are synthetic."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rankgauge.llm.arrays import (
    lengths_to_bounds,
    distinct_in_spans,
    union_labels,
    mix64,
    hash_ngrams,
)
from rankgauge.llm.scanning import Texts, iter_text_chunks
from tests.llm.corpora import reference_connected_components

no_deadline = settings(deadline=None)
spans = st.lists(st.lists(st.integers(1, 3), max_size=7), min_size=1, max_size=6)


def _flatten(sequences):
    values = mix64(np.array([value for span in sequences for value in span], np.uint64))
    return values, lengths_to_bounds([len(span) for span in sequences])


def _assert_one_to_one(values, hashes):
    assert (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@no_deadline
@given(st.lists(st.text("aAbé1 .\n\t漢😀", max_size=12), min_size=1, max_size=5))
def test_tokenization_ignores_case_and_punctuation_and_preserves_offsets(strings):
    tokens = Texts.of(strings).words()
    expected = [re.findall("[abé1]+|漢", string.lower()) for string in strings]
    joined = "\n".join(strings).lower()
    actual_words = [
        joined[start:end] for start, end in zip(tokens.starts, tokens.ends, strict=True)
    ]
    assert actual_words == [word for words in expected for word in words]
    assert np.diff(tokens.bounds).tolist() == list(map(len, expected))
    _assert_one_to_one(actual_words, tokens.hashes.tolist())


@no_deadline
@given(spans, st.integers(1, 5))
def test_ngrams_do_not_cross_span_boundaries(sequences, n):
    hashes, bounds = hash_ngrams(*_flatten(sequences), n)
    ngrams = [
        [tuple(s[i : i + n]) for i in range(max(len(s) - n + 1, bool(s)))]
        for s in sequences
    ]
    assert np.diff(bounds).tolist() == list(map(len, ngrams))
    _assert_one_to_one([ngram for span in ngrams for ngram in span], hashes.tolist())


@no_deadline
@given(spans)
def test_values_are_deduplicated_per_span(sequences):
    values, bounds = _flatten(sequences)
    distinct, new_bounds = distinct_in_spans(values, bounds)
    expected = [sorted(set(span.tolist())) for span in np.split(values, bounds[1:-1])]
    assert [span.tolist() for span in np.split(distinct, new_bounds[1:-1])] == expected


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1))
def test_union_labels_assigns_minimum_label_per_connected_component(edges):
    labels = union_labels(np.arange(12), *np.array(edges).T)
    assert labels.tolist() == reference_connected_components(12, edges)


def test_chunks_cover_batch_without_splitting_texts():
    strings = [None, "", "x" * 500_000, *["short text"] * 50_000, "é" * 300_000]
    chunks = list(iter_text_chunks(pa.record_batch({"text": strings})))
    lengths = [n - 1 for _, texts in chunks for n in np.diff(texts.bounds)]
    assert len(chunks) > 3
    assert lengths == [len(string or "") for string in strings]


def test_invalid_utf8_bytes_are_replaced():
    invalid_utf8 = pa.array([b"a\xffb", None]).view(pa.string())
    ((_, texts),) = iter_text_chunks(pa.record_batch({"text": invalid_utf8}))
    assert texts.codes.tolist() == list(map(ord, "a\ufffdb\n\n"))
