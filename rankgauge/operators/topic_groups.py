"""Group topics into connected components based on shared relevant documents.

A document shared by n topics produces n - 1 edges rather than one per pair. Joins are skew-aware,
so neither a document relevant to most topics nor a very large component is joined in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankgauge.operators.components import connected_components
from rankgauge.operators.judgments import get_document_grades, is_relevant
from rankgauge.operators.skew import join_materialized
from rankgauge.workspace import materialize, tidy


@tidy
def group_related_topics(qrels: DataFrame) -> DataFrame:
    """Return each judged topic with ``group_id`` (its group's minimum topic id) and ``group_size``."""
    relevant_docs = materialize(
        get_document_grades(qrels).where(is_relevant()).select("topic_id", "doc_id")
    )
    components = connected_components(_build_topic_edges(relevant_docs)).toDF(
        "topic_id", "group_id"
    )
    topic_groups = materialize(
        qrels.dropna(subset=["topic_id", "doc_id"])
        .select("topic_id")
        .distinct()
        .join(components, "topic_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "topic_id"))
    )
    group_sizes = materialize(
        components.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    )
    return join_materialized(topic_groups, group_sizes, ["group_id"], "left").select(
        "topic_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def _build_topic_edges(relevant_docs: DataFrame) -> DataFrame:
    """Build an edge from each topic of a shared document to that document's minimum topic id."""
    shared_docs = materialize(
        relevant_docs.groupBy("doc_id")
        .agg(F.min("topic_id").alias("anchor"), F.count("*").alias("n_topics"))
        .where(F.col("n_topics") > 1)
    )
    edges = join_materialized(relevant_docs, shared_docs, ["doc_id"], "inner")
    return edges.select("topic_id", "anchor").distinct()
