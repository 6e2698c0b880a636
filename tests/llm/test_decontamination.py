"""Test leak detection against brute-force alignment. Items and documents are synthetic."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rankgauge.llm import queries
from rankgauge.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_documents,
    smith_waterman,
)
from rankgauge.workspace import create_dataframe
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    replace_random_words,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def _reference_best_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for pos, passage_word in enumerate(passage):
            diagonal_score = prev_row[pos] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[pos + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def _tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), min_size=1)
)
def test_vectorized_smith_waterman_matches_reference(item, passage):
    score, last_pos = smith_waterman(item, np.array(passage))
    assert (
        score
        == _reference_best_score(item, passage)
        == _reference_best_score(item, passage[: last_pos + 1])
    )


def test_edited_copy_scores_match_full_alignment(spark, as_if_huge):
    prefix = "which of the following"
    items = [
        (n, f"{prefix} {generate_text(('item', n), 12 + 2 * n)}") for n in range(24)
    ]
    tokens = items[20][1].split()
    copies = [
        items[0][1].upper().replace(" ", ",\n"),
        replace_random_words(items[10][1], 1, 8),
        " ".join(word for pos, word in enumerate(tokens) if pos % 6),
        " ".join(
            word if pos % 5 else f"{word} indeed" for pos, word in enumerate(tokens)
        ),
        " ".join(tokens[28:] + tokens[:28]),
        " ".join(tokens[10:24]),
        f"{items[1][1]} {generate_text('gap', 200)} {replace_random_words(items[2][1], 2, 3)}",
        *[items[3][1]] * 30,
    ]
    clean_passages = [prefix, " ".join(tokens[10:17]), " ".join(reversed(tokens))]
    rows = [
        (n, f"{generate_text(n, n * 3)} {passage} {generate_text(-n, 20)}")
        for n, passage in enumerate(copies + clean_passages)
    ]
    leaks = find_leaks(
        make_texts_df(spark, rows), create_dataframe(spark, items, BENCHMARK_SCHEMA)
    ).collect()

    alignments = [
        (
            doc_id,
            item_id,
            _reference_best_score(item.split(), _tokenize(text)),
            len(item.split()),
        )
        for doc_id, text in rows
        for item_id, item in items
    ]
    expected = [
        alignment[:3]
        for alignment in alignments
        if alignment[2] >= min(alignment[3], 26)
    ]
    assert_same_rows(
        [(row.document.doc_id, row.item_id, row.score) for row in leaks], expected
    )
    assert {row.document.doc_id for row in leaks} == set(range(len(copies)))
    (uppercase_leak,) = [row for row in leaks if row.document.doc_id == 0]
    assert (
        rows[0][1][uppercase_leak.start : uppercase_leak.end],
        uppercase_leak.similarity,
    ) == (copies[0], 1.0)


def test_shared_text_is_reported_for_every_matching_item(spark):
    repeated = generate_text("repeated", 30)
    passage = generate_text("passage", 40)
    items = [(n, repeated + "?" * (n % 2)) for n in range(25)]
    items += [
        (n, f"{passage} {generate_text(('question', n), 10)}") for n in range(25, 50)
    ]
    copies = [
        *[replace_random_words(repeated, n, 6) for n in range(20)],
        passage,
        items[30][1],
    ]
    rows = [(n, f"{generate_text(n, 5)} {copy}") for n, copy in enumerate(copies)]
    leaks = find_leaks(
        make_texts_df(spark, rows), create_dataframe(spark, items, BENCHMARK_SCHEMA)
    )

    expected = [
        (doc_id, item_id, score)
        for doc_id, text in rows
        for item_id, item in items
        if (score := _reference_best_score(_tokenize(item), _tokenize(text))) >= 26
    ]
    assert len(expected) == 25 * len(copies)
    assert_same_rows(leaks.select("document.doc_id", "item_id", "score"), expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text("item", 20)
    cjk_item = "这是一道完全虚构的测试题目"
    items = [
        (None, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "two words"),
        (5, cjk_item),
    ]
    benchmark = with_clashing_columns(create_dataframe(spark, items, BENCHMARK_SCHEMA))
    clean = [(1, None), (2, ""), (3, "two words"), (4, generate_text(4, 30))]
    contaminated = [
        (4, item),
        (None, item),
        (5, item),
        (5, item),
        (7, f"前言{cjk_item}后记"),
    ]
    contaminated.append((6, f"😀 {generate_text(6, 150_000)} {item}"))
    documents = with_clashing_columns(
        make_texts_df(spark, clean + contaminated), "items", "score"
    )

    flags = flag_documents(documents, find_leaks(documents, benchmark))
    expected = [(n, False, 0, None) for n, _ in clean]
    expected += [
        (n, True, 1, len(text.removesuffix("后记"))) for n, text in contaminated
    ]
    assert_same_rows(flags.select("doc_id", "contaminated", "n_items", "end"), expected)
    decontaminated = drop_contaminated(documents, benchmark).collect()
    assert_same_rows([row[:2] for row in decontaminated], clean)
    assert_clashing_columns_preserved(decontaminated)


def test_empty_benchmark_yields_no_leaks(spark):
    documents = make_texts_df(spark, [(1, generate_text(1, 30))])
    assert (
        find_leaks(documents, create_dataframe(spark, [], BENCHMARK_SCHEMA)).collect()
        == []
    )


def test_flags_contaminated_sample_documents(spark, sample, on_sample):
    def extract_fivegrams(text):
        words = _tokenize(text)
        return set(zip(*(words[start:] for start in range(5))))

    items = [
        row.text for row in queries.read_table(spark, sample, "benchmark").collect()
    ]
    item_fivegrams = set().union(*map(extract_fivegrams, items))
    texts = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    flags = dict(
        on_sample["benchmark_leaks"].select("doc_id", "contaminated").collect()
    )
    verbatim_ids = {n for n, text in texts if any(item in text for item in items)}
    overlapping_ids = {
        n for n, text in texts if extract_fivegrams(text) & item_fivegrams
    }
    assert len(flags) == len(texts)
    assert set() < verbatim_ids <= {n for n in flags if flags[n]} <= overlapping_ids
