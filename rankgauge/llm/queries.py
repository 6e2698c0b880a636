"""Predefined queries that run each operator on corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.llm import decontamination, language, mixing, sharding, warc
from rankgauge.llm.line_duplicates import drop_repeated_lines
from rankgauge.llm.near_duplicates import group_near_duplicates
from rankgauge.llm.neighbour_graph import build_graph
from rankgauge.llm.personal_data import find_personal_data
from rankgauge.llm.quality import classify_quality
from rankgauge.llm.recall import search_to_recall
from rankgauge.workspace import materialize, new_scratch_path, tidy

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
N_SHARDS = 8

SOURCES_BY_DOMAIN = {
    "books": ["src12", "src13", "src14"],
    "news": ["src15", "src16", "src17"],
    "encyclopedia": ["src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "news": 0.15, "encyclopedia": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02

_COUNTED_PII_KINDS = ["email", "ip", "card", "phone"]


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def build_mixture_levels() -> list[mixing.MixtureLevel]:
    """Build the domain, language and equally weighted source levels. The default domain is web."""
    domain_cases = [
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    ]
    return [
        mixing.MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        mixing.MixtureLevel(F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        mixing.MixtureLevel(F.col("source")),
    ]


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the documents and epochs for a mixture the same size as the corpus."""
    mixture_df = mixing.mix_sources(
        read_table(spark, sf_dir, "documents"), build_mixture_levels()
    )
    domain = build_mixture_levels()[0].label.alias("domain")
    return mixture_df.select(
        "doc_id", domain, "lang", "source", "epoch", "n_tokens", "tokens_used"
    )


@tidy
def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards of near-equal byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    text_stats_df = materialize(
        read_table(spark, sf_dir, "documents").select(
            "doc_id",
            sharding.text_size().alias("size"),
            F.crc32(text).alias("text_crc32"),
            sharding.text_digest().alias("digest"),
        )
    )
    return sharding.assign_shards(
        text_stats_df, N_SHARDS, F.col("digest"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document (by ``doc_id``) and web page (by ``page_id``)."""
    documents, pages = (
        read_table(spark, sf_dir, name) for name in ("documents", "pages")
    )
    null_id = F.lit(None).cast("long")
    evidence_df = language.extract_document_evidence(
        documents, F.struct("doc_id", null_id.alias("page_id"))
    ).union(
        language.extract_page_evidence(
            pages, F.struct(null_id.alias("doc_id"), "page_id")
        )
    )
    predictions_df = language.identify_languages(
        evidence_df, language.train_language_model(documents)
    )
    return predictions_df.select(
        "key.*", "language", "confidence", "accepted", "text_language"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and locate the closest match."""
    documents = read_table(spark, sf_dir, "documents")
    leaks_df = decontamination.find_leaks(
        documents, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.flag_documents(documents, leaks_df)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a checksum for the four main kinds."""

    def filter_spans(kinds: list[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans([kind])).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_PII_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(_COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    deduped_df = drop_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of three-word shingles."""
    documents = read_table(spark, sf_dir, "documents")
    return group_near_duplicates(documents, shingle_words=3, threshold=0.85).drop(
        "document"
    )


@tidy
def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    sample_df = embeddings.where(F.col("vec_id") % 20 == 0)
    queries = sample_df.select(F.col("vec_id").alias("query_id"), "embedding")
    return search_to_recall(build_graph(embeddings), queries, k=20).answers


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch space, then index the pages read back."""
    folder = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), f"{folder}/records")
    return warc.index_pages(spark, f"{folder}/records", f"{folder}/quarantine")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out)
    scored_df = classify_quality(
        read_table(spark, sf_dir, "documents"), labels, pass_mark=0.3
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


ALL_QUERIES = (
    archived_pages,
    identified_languages,
    quality_scores,
    personal_data_spans,
    deduplicated_lines,
    near_duplicate_groups,
    benchmark_leaks,
    nearest_neighbours,
    source_mixture,
    balanced_shards,
)
