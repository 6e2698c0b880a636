"""DuckDB reference SQL for the queries that profile the runs and the judgments."""

from rankgauge.queries.inputs_sql import WITH_SCORED_TABLES

DATASET_SUMMARY = f"""{WITH_SCORED_TABLES}
SELECT count(*) AS run_rows, (SELECT count(*) FROM valid) AS valid_run_rows,
    count(DISTINCT run_id) AS n_runs, count(DISTINCT topic_id) AS run_topics,
    (SELECT count(*) FROM qrels) AS qrels_rows,
    (SELECT count(DISTINCT topic_id) FROM qrels) AS qrels_topics
FROM runs"""

NULL_PROFILE = """WITH counts AS (
    SELECT count(*) FILTER (topic_id IS NULL) AS topic_id,
        count(*) FILTER (doc_id IS NULL) AS doc_id,
        count(*) FILTER (submitted_rank IS NULL OR isnan(submitted_rank)) AS submitted_rank,
        count(*) FILTER (score IS NULL OR isnan(score)) AS score,
        count(*) FILTER (run_id IS NULL) AS run_id
    FROM runs)
UNPIVOT (SELECT *, topic_id + doc_id + submitted_rank + score + run_id AS total FROM counts)
ON COLUMNS(*) INTO NAME column_name VALUE n_missing"""

UNKNOWN_TOPICS = """
SELECT topic_id, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs
FROM runs ANTI JOIN qrels USING (topic_id) WHERE topic_id IS NOT NULL GROUP BY ALL"""

DOC_COUNTS = """
SELECT run_id, topic_id, count(*) AS doc_count, count(*) FILTER (is_valid) AS n_valid,
    count(doc_id) - count(DISTINCT doc_id) AS n_repeats,
    min(submitted_rank) FILTER (is_valid) AS first_rank
FROM (
    SELECT *, doc_id IS NOT NULL AND NOT isnan(submitted_rank) AND NOT isnan(score) AS is_valid
    FROM runs WHERE run_id IS NOT NULL AND topic_id IS NOT NULL)
GROUP BY ALL"""

DUPLICATE_DOCS = """WITH listed AS (
    SELECT run_id, topic_id, doc_id, if(isnan(score), NULL, score) AS score,
        if(isnan(submitted_rank), NULL, submitted_rank) AS submitted_rank
    FROM runs WHERE run_id IS NOT NULL AND topic_id IS NOT NULL AND doc_id IS NOT NULL)
SELECT run_id, topic_id, doc_id,
    row_number() OVER (PARTITION BY run_id, topic_id, doc_id
        ORDER BY score DESC NULLS LAST, submitted_rank NULLS LAST) AS occurrence,
    score, submitted_rank
FROM listed QUALIFY occurrence > 1"""

RANK_START_HISTOGRAM = f"""{WITH_SCORED_TABLES}
SELECT first_rank, count(*) AS n_rankings
FROM (SELECT min(submitted_rank) AS first_rank FROM valid GROUP BY run_id, topic_id) GROUP BY ALL"""

RERANK_BY_RANK = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id,
    row_number() OVER (PARTITION BY run_id, topic_id
        ORDER BY submitted_rank, doc_id, score DESC) AS pos,
    doc_id, submitted_rank, score
FROM valid"""

TOP_K_RESULTS = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id, pos, doc_id, score FROM ranked WHERE pos <= 10"""

BINARIZE_QRELS = """
SELECT topic_id, doc_id, max(coalesce(relevance, 0)) AS grade, least(grade, 1) AS binary_grade,
    count(*) AS n_judgments, count(DISTINCT coalesce(relevance, 0)) > 1 AS conflicting
FROM qrels WHERE topic_id IS NOT NULL AND doc_id IS NOT NULL GROUP BY topic_id, doc_id"""

RELEVANT_TOTALS = """
SELECT topic_id, count(DISTINCT doc_id) AS n_judged,
    count(DISTINCT doc_id) FILTER (relevance > 0) AS n_relevant
FROM qrels WHERE topic_id IS NOT NULL GROUP BY ALL"""

JUDGE_RUNS = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id, pos, doc_id, score, least(grade, 1) AS relevance, judged FROM ranked"""

RELEVANCE_DISTRIBUTION = f"""{WITH_SCORED_TABLES}
SELECT grade AS relevance, count(*) AS n_rows, count(*) FILTER (NOT judged) AS n_unjudged
FROM ranked GROUP BY ALL"""

RELEVANT_RETRIEVED = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id, count(*) AS n_retrieved, count(*) FILTER (grade > 0) AS n_hits,
    sum(least(grade, 1))::BIGINT AS grade_sum, r AS n_relevant
FROM ranked GROUP BY ALL"""

TOPIC_SLICE = f"""{WITH_SCORED_TABLES}
SELECT run_id, pos, doc_id, score, least(grade, 1) AS relevance
FROM ranked WHERE topic_id = '401' ORDER BY run_id, pos LIMIT 10"""
