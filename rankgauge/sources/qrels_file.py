"""Read qrels files, which have one judgment per line as ``topic iteration document grade``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.errors import ValidationError
from rankgauge.functions.text import split_fields, to_grade
from rankgauge.sources.text_files import read_lines

QREL_FIELD_COUNT = 4


def parse_qrels(lines: DataFrame) -> DataFrame:
    """Parse each line with one to four fields as a judgment. Unparseable grades default to 0."""
    return (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .where(F.size("fields").between(1, QREL_FIELD_COUNT))
        .select(
            "line_no",
            F.get("fields", 0).alias("topic_id"),
            F.get("fields", 2).alias("doc_id"),
            to_grade(F.get("fields", 3)).alias("relevance"),
        )
    )


def require_topics(qrels: DataFrame) -> DataFrame:
    """Return the judgments, or raise ``ValidationError`` if they contain no topics."""
    if qrels.where(F.isnotnull("topic_id")).isEmpty():
        raise ValidationError("no_topics", "The judgments hold no topic")
    return qrels


def read_qrels(spark: SparkSession, path: str, *, numbered: bool = False) -> DataFrame:
    """Read judgments from a text file, which must contain at least one topic."""
    return require_topics(parse_qrels(read_lines(spark, path, numbered=numbered)))
