"""Tests for language identification: held-out accuracy and each type of evidence in isolation.

The texts, pages and URLs are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from rankgauge.llm import language, queries
from rankgauge.workspace import create_dataframe
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)

EVIDENCE_SCHEMA = "key string, text string, declared string, address string"
# Every training text ends in this word, so it is equally likely in every language.
NEUTRAL_WORD = "kiwi"


@pytest.fixture(scope="module")
def model(spark):
    tags = ["en", "de-AT", "FR"] * 20
    rows = [
        (n, f"{generate_text(n, 40, tag[:2].lower())} {NEUTRAL_WORD}", tag, "a")
        for n, tag in enumerate(tags)
    ]
    rows += [
        (90, None, "en", "a"),
        (91, "unlabelled", None, "a"),
        (None, "no id", "xx", "a"),
    ]
    documents = with_clashing_columns(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA), "language", "draw"
    )
    return language.train_language_model(documents, texts_per_language=15)


def test_metadata_determines_language_only_for_ambiguous_text(spark, model, as_if_huge):
    labeled_urls = [("https://de.big.example.com/x", "de")] * 40
    labeled_urls += [("http://a.shop.example.net", "fr")] * 3
    labeled_urls += [(f"https://site{n}.example.net:80/", "fr") for n in range(20)]
    labeled_urls += [(f"https://www.firm{n}.example/", "en") for n in range(30)]
    labeled_urls += [(f"https://user@en{n}.example.com/", "en") for n in range(10)]
    rows = [
        ("known", generate_text(n, 30, tag), tag, url)
        for n, (url, tag) in enumerate(labeled_urls)
    ]
    expected = {
        ("host", NEUTRAL_WORD, None, "HTTPS://DE.big.example.com/new"): "de",
        ("domain", NEUTRAL_WORD, None, "https://new.example.net/"): "fr",
        ("learned suffix", NEUTRAL_WORD, None, "https://new.example/"): "en",
        ("country suffix", NEUTRAL_WORD, None, "https://example.fr/"): "fr",
        ("markup", NEUTRAL_WORD, "fr-CA", None): "fr",
        (
            "text",
            generate_text("x", 30, "fr"),
            "de",
            "https://de.big.example.com/y",
        ): "fr",
        (
            "unknown script",
            "совершенно выдуманный текст на другом языке " * 5,
            "en",
            None,
        ): "und",
        (
            "quotation",
            f"{generate_text(1, 80)} {generate_text(2, 20, 'de')}",
            None,
            None,
        ): "en",
        (
            "half and half",
            f"{generate_text(1, 80)} {generate_text(2, 80, 'de')}",
            "en",
            None,
        ): "und",
        ("no words", "?!", "en", None): "und",
        (None, None, None, None): "und",
    }
    evidence = create_dataframe(spark, [*rows, *expected], EVIDENCE_SCHEMA)
    predictions = {
        row.key: row for row in language.identify_languages(evidence, model).collect()
    }
    assert model.languages == ("de", "en", "fr")
    assert {row: predictions[row[0]].language for row in expected} == expected
    assert all(row.accepted == (row.language != "und") for row in predictions.values())


def test_extracts_page_text_and_declared_language(spark):
    html = "<HTML xml:lang='de-CH'><script>x='</p>'</script><nav>menu</nav><p>a&amp;b<!-- c"
    schema = "n long, url string, html string"
    pages = create_dataframe(spark, [(1, "u", html), (2, None, None)], schema)
    first, second = language.extract_page_evidence(pages, F.col("n")).collect()
    assert (first.text.split(), first.declared) == (["a", "b"], "de-CH")
    assert tuple(second) == (2, None, None, None)


def test_language_filter_handles_edge_case_rows(spark, model):
    rows = [
        (1, None, "en", "a"),
        (2, "", None, None),
        (3, generate_text(3, 30, "de"), "en", "a"),
        (3, generate_text(3, 30, "de"), "en", "a"),
        (3, "", "en", "a"),
        (None, generate_text(4, 30, "fr"), None, None),
        (5, generate_text(5, 100_000), "en", "a"),
    ]
    documents = with_clashing_columns(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA), "language", "accepted"
    )
    identified = language.keep_identified(documents, model)
    assert identified.columns == documents.columns
    actual = identified.orderBy("doc_id").collect()
    expected = [(None, "fr"), (3, "de"), (3, "de"), (5, "en")]
    assert [(row.doc_id, row.lang) for row in actual] == expected
    assert_clashing_columns_preserved(actual)


def test_model_trained_without_labels_rejects_all_documents(spark):
    documents = create_dataframe(
        spark, [(1, generate_text(1, 9), None, "a")], DOCUMENTS_SCHEMA
    )
    model = language.train_language_model(documents)
    assert model.languages == ()
    assert language.keep_identified(documents, model).collect() == []


def test_held_out_accuracy_without_declared_language(spark, sample):
    documents = queries.read_table(spark, sample, "documents")
    model = language.train_language_model(documents.where("doc_id % 2 = 0"))
    evidence = language.extract_document_evidence(
        documents.where("doc_id % 2 = 1"), F.col("lang")
    )
    predictions = language.identify_languages(
        evidence.withColumn("declared", F.lit("")), model
    )
    assert (
        predictions.agg(F.expr("avg(int(key = language AND accepted))")).first()[0]
        > 0.97
    )


def test_query_classifies_every_document_and_page(spark, sample, on_sample):
    predictions = on_sample["identified_languages"]
    stats = predictions.selectExpr(
        "count(doc_id)", "count(page_id)", "avg(int(accepted))"
    ).first()
    expected_counts = [
        queries.read_table(spark, sample, name).count()
        for name in ("documents", "pages")
    ]
    assert list(stats[:2]) == expected_counts
    assert stats[2] > 0.99
