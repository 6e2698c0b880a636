"""Export a campaign's runs and qrels as TREC-format text files for other evaluation tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankgauge.operators.rankings import is_missing, rank_by_score
from rankgauge.operators.skew import find_hot_keys
from rankgauge.schema import (
    JUDGMENT_KEY,
    RANKING_KEY,
    RESULT_COLUMNS,
    RESULT_NUMERIC_COLUMNS,
)
from rankgauge.sources.filesystem import SharedPath
from rankgauge.sources.qrels_file import parse_qrels
from rankgauge.sources.reports import Published, publish
from rankgauge.sources.run_files import RunFolder
from rankgauge.sources.text_files import read_lines
from rankgauge.tuning import in_small_tasks
from rankgauge.workspace import materialize, tidy

_EXPORT_COLUMNS = ["kind", "run_id", "topic_id", "doc_id", "pos", "score", "relevance"]


@tidy
@in_small_tasks
def export_campaign(runs: DataFrame, qrels: DataFrame, output: str) -> Published:
    """Write ``runs/input.*``, the judgments in ``qrels/`` and the rest in ``quarantine.parquet``.

    A row is set aside if an id is missing, empty or holds white space, or a number is missing. Any
    other row becomes a line, and the returned table has those lines as they are read back.
    """
    spark = runs.sparkSession
    runs = runs.select(
        *RESULT_COLUMNS,
        _rejection_reason(["run_id", *JUDGMENT_KEY], RESULT_NUMERIC_COLUMNS),
    )
    qrels = qrels.select(
        *JUDGMENT_KEY, "relevance", _rejection_reason(JUDGMENT_KEY, [])
    )
    is_valid = F.isnull("reason")
    rejected = [
        df.where(~is_valid).select(F.lit(name).alias("table"), "*")
        for name, df in (("runs", runs), ("qrels", qrels))
    ]
    grade = F.coalesce("relevance", F.lit(0))
    line = F.concat_ws(" ", "topic_id", F.lit("0"), "doc_id", grade)
    judgments = qrels.where(is_valid).select(line)
    with publish(spark, output) as report:
        run_path = report.add("runs", lambda path: _write_runs(runs, is_valid, path))
        qrels_path = report.add("qrels", judgments.write.text)
        report.parquet(
            "quarantine", rejected[0].unionByName(rejected[1], allowMissingColumns=True)
        )
    return Published(report.folder, _read_exported_files(spark, run_path, qrels_path))


def _rejection_reason(id_cols: list[str], numeric_cols: list[str]) -> Column:
    """Return a ``reason`` column with the row's first failed check, or null if the row is valid."""
    checks = [
        F.when(is_missing(name), f"missing_{name}")
        for name in (*id_cols, *numeric_cols)
    ]
    checks += [F.when(F.col(name) == "", f"empty_{name}") for name in id_cols]
    checks += [F.when(F.col(name).rlike(r"\s"), f"space_in_{name}") for name in id_cols]
    return F.coalesce(*checks).alias("reason")


def _write_runs(runs: DataFrame, is_valid: Column, folder: str) -> None:
    """Write each run to its own files. Large runs span multiple files, ordered by file name.

    File names contain the sanitized run ID and a hash to avoid collisions between similar IDs.
    """
    spark = runs.sparkSession
    staging_dir = f"{folder}-parts"
    safe_id = F.substring(F.regexp_replace("run_id", "[^A-Za-z0-9_-]", "_"), 1, 60)
    stem = F.concat_ws(
        ".", F.lit("input"), safe_id, F.substring(F.md5("run_id"), 1, 16)
    ).alias("stem")
    line = F.concat_ws(" ", "topic_id", F.lit("Q0"), "doc_id", "pos", "score", "run_id")
    stems = materialize(runs.select("run_id").distinct().select("run_id", stem))
    (hot_keys,) = find_hot_keys(runs, RANKING_KEY)
    ranked = rank_by_score(runs.where(is_valid), hot=hot_keys, in_order=True)
    ranked_with_stems = ranked.join(F.broadcast(stems), "run_id")
    ordered = ranked_with_stems.sortWithinPartitions("stem", "topic_id", "pos")
    ordered.select("stem", line).write.partitionBy("stem").text(staging_dir)

    # Spark generates its own part file names, so rename the files after writing.
    SharedPath(spark, folder).make_folder()
    for partition in SharedPath(spark, staging_dir).names():
        if partition.startswith("stem="):
            for index, name in enumerate(
                SharedPath(spark, f"{staging_dir}/{partition}").names()
            ):
                target = f"{folder}/{partition.removeprefix('stem=')}.{index:06d}"
                SharedPath(spark, f"{staging_dir}/{partition}/{name}").rename(target)
    SharedPath(spark, staging_dir).remove()


def _read_exported_files(
    spark: SparkSession, run_path: str, qrels_path: str
) -> DataFrame:
    results = RunFolder.open(spark, run_path).matching().results()
    judgments = parse_qrels(read_lines(spark, qrels_path)).withColumn(
        "kind", F.lit("qrel")
    )
    return (
        results.withColumns(
            {"kind": F.lit("run"), "pos": F.col("submitted_rank").cast("long")}
        )
        .unionByName(judgments, allowMissingColumns=True)
        .select(_EXPORT_COLUMNS)
    )
