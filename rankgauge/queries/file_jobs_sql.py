"""DuckDB reference SQL for the jobs that process run files."""

from rankgauge.queries.inputs_sql import (
    CORRELATION_CTES,
    FILE_SOURCE_CTES,
    MEANS_BY_DEPTH_SELECT,
    PARSED_FILES_CTES,
    REPAIR_CTES,
    SCORING_CTES,
    round_two_decimals_sql,
)

# Defines the ``repaired`` CTE, which is empty if any validation check fails.
REPAIRED_FILES_CTES = f"""{PARSED_FILES_CTES}, {REPAIR_CTES},
repaired AS (
    FROM (
        SELECT *, false AS from_backup FROM submitted ANTI JOIN noisy USING (run_id)
        UNION ALL
        SELECT *, true FROM all_rows
        WHERE file_name IN (SELECT backup_file FROM plan WHERE outcome = 'added'))
    WHERE NOT EXISTS (FROM submitted ANTI JOIN expected USING (topic_id))
        AND NOT EXISTS (FROM plan WHERE outcome NOT IN ('added', 'already_present')))"""

CLEAN_AND_EXPORT_RUNS = f"""WITH {REPAIRED_FILES_CTES}
SELECT topic_id, doc_id, submitted_rank, score, run_id FROM repaired"""

INSPECT_RUN_FILES = f"""WITH {PARSED_FILES_CTES},
sizes AS (SELECT file_name, topic_id, count(*) AS n FROM all_rows GROUP BY ALL)
SELECT file_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(topic_id) AS n_topics,
    count(*) FILTER (n < 950) AS short_topics,
    coalesce(sum(n) FILTER (NOT regexp_full_match(topic_id, '[1-9][0-9]*')
        OR try_cast(topic_id AS DOUBLE) < 401), 0)::BIGINT AS malformed_rows,
    CASE WHEN n_rows = 0 THEN 'unreadable'
        WHEN short_topics > 0 OR malformed_rows > 0 THEN 'faulty' ELSE 'ok' END AS verdict
FROM run_files FULL JOIN sizes USING (file_name) GROUP BY file_name"""

EXPORT_RERANKED_RUNS = f"""WITH {FILE_SOURCE_CTES}, {SCORING_CTES}
SELECT run_id, topic_id, pos, doc_id, score FROM ranked"""

EVALUATE_RUN_FILES = f"WITH {FILE_SOURCE_CTES}, {SCORING_CTES} {MEANS_BY_DEPTH_SELECT}"

PRECISION_MAP_REPORT = f"""WITH {PARSED_FILES_CTES}, results AS (FROM all_rows), {SCORING_CTES},
retrieved AS (
    SELECT run_id, topic_id, coalesce(avg(hits / pos) FILTER (grade > 0), 0) AS ap_of_hits
    FROM ranked GROUP BY ALL),
board AS (
    SELECT run_id,
        avg(graded_precision) FILTER (k = 1) AS p_at_1,
        avg(graded_precision) FILTER (k = 10) AS p_at_10,
        avg(graded_precision) FILTER (k = 50) AS p_at_50,
        avg(graded_precision) FILTER (k = 500) AS p_at_500,
        avg(graded_precision) FILTER (k = 1000) AS p_at_1000,
        avg(ap_of_hits) AS mean_ap
    FROM measures JOIN retrieved USING (run_id, topic_id) GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY round(mean_ap, 12) DESC, run_id) AS place FROM board"""

METRIC_CORRELATION_REPORT = f"""WITH {FILE_SOURCE_CTES}, {SCORING_CTES}, {CORRELATION_CTES}
SELECT metric_a, metric_b, spearman, kendall_tau, {round_two_decimals_sql("spearman - kendall_tau")} AS delta
FROM correlations"""

_VALID_ID_PATTERN = r"'[^ \t\n\v\f\r]+'"

EXPORT_CAMPAIGN_FILES = f"""
SELECT 'run' AS kind, run_id, topic_id, doc_id,
    row_number() OVER (PARTITION BY run_id, topic_id ORDER BY score DESC, doc_id) AS pos,
    score, NULL::INTEGER AS relevance
FROM runs
WHERE regexp_full_match(run_id, {_VALID_ID_PATTERN}) AND regexp_full_match(topic_id, {_VALID_ID_PATTERN})
    AND regexp_full_match(doc_id, {_VALID_ID_PATTERN}) AND NOT isnan(submitted_rank) AND NOT isnan(score)
UNION ALL
SELECT 'qrel', NULL, topic_id, doc_id, NULL, NULL, coalesce(relevance, 0)
FROM qrels WHERE regexp_full_match(topic_id, {_VALID_ID_PATTERN}) AND regexp_full_match(doc_id, {_VALID_ID_PATTERN})"""
