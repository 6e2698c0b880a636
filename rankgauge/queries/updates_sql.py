"""DuckDB reference SQL that computes the final state of the stored tables in a single batch."""

from rankgauge.queries.inputs_sql import (
    PARSED_FILES_CTES,
    REPAIR_CTES,
    WITH_SCORED_TABLES,
    SCORING_CTES,
)

MERGE_RESUBMITTED_RANKINGS = """WITH newest AS (
    FROM run_resubmissions WHERE run_id IS NOT NULL AND topic_id IS NOT NULL
    QUALIFY submission_id = max(submission_id) OVER (PARTITION BY run_id, topic_id))
SELECT topic_id, doc_id, if(isnan(submitted_rank), NULL, submitted_rank) AS submitted_rank,
    if(isnan(score), NULL, score) AS score, run_id, submission_id
FROM (FROM runs ANTI JOIN newest USING (run_id, topic_id) UNION ALL BY NAME FROM newest)"""

APPLY_QREL_REVISIONS = """WITH deciding AS (
    FROM qrel_revisions QUALIFY row_number() OVER (
        PARTITION BY topic_id, doc_id ORDER BY revised_at DESC, revision_id DESC) = 1)
FROM (
    SELECT topic_id, doc_id, coalesce(relevance, 0) AS relevance, revision_id
    FROM deciding WHERE NOT withdrawn
    UNION ALL
    SELECT topic_id, doc_id, max(coalesce(relevance, 0)), NULL
    FROM qrels ANTI JOIN deciding USING (topic_id, doc_id) GROUP BY topic_id, doc_id)
WHERE topic_id IS NOT NULL AND doc_id IS NOT NULL"""

INCREMENTAL_RESCORE = f"""WITH
earlier AS ({WITH_SCORED_TABLES} SELECT run_id, topic_id, ap AS ap_before FROM aps),
later AS (
    WITH results AS ({MERGE_RESUBMITTED_RANKINGS}), judgments AS ({APPLY_QREL_REVISIONS}), {SCORING_CTES}
    SELECT run_id, topic_id, ap AS ap_after FROM aps),
compared AS (FROM earlier FULL JOIN later USING (run_id, topic_id))
SELECT *,
    EXISTS (FROM run_resubmissions s WHERE s.run_id = c.run_id AND s.topic_id = c.topic_id)
    OR EXISTS (FROM qrel_revisions v WHERE v.topic_id = c.topic_id AND v.doc_id IS NOT NULL)
        AS touched
FROM compared c"""

STREAM_INGEST_RUN_LINES = f"""WITH {PARSED_FILES_CTES}
SELECT file_name,
    CASE WHEN n_fields > 6 THEN 'too_many_fields' WHEN n_fields < 6 THEN 'too_few_fields'
        WHEN submitted_rank IS NULL OR score IS NULL THEN 'bad_number' ELSE 'accepted'
    END AS outcome,
    count(*) AS n_lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM split_lines WHERE n_fields > 0 AND starts_with(file_name, 'input.') GROUP BY ALL"""

STREAM_RUN_COMPLETENESS = f"""WITH {PARSED_FILES_CTES}, {REPAIR_CTES}
SELECT run_id, n_rows, count(*) FILTER (doc_count >= 950) AS complete_topics,
    count(*) FILTER (doc_count BETWEEN 1 AND 949) AS short_topics,
    count(*) FILTER (doc_count = 0) AS absent_topics,
    n_rows - coalesce(sum(doc_count), 0)::BIGINT AS unknown_rows,
    short_topics = 0 AND absent_topics = 0 AND unknown_rows = 0 AS ready
FROM (SELECT run_id, count(*) AS n_rows FROM submitted WHERE run_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN grid USING (run_id)
GROUP BY run_id, n_rows"""

STREAM_TOPIC_SCORES = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id, n_rows, binary_precision AS p_at_10, ap AS ap_at_10, ndcg AS ndcg_at_10
FROM measures NATURAL JOIN (SELECT run_id, topic_id, count(*) AS n_rows FROM valid GROUP BY ALL)
WHERE k = 10"""

STREAM_JUDGMENT_LEADERBOARD = f"""{WITH_SCORED_TABLES}
SELECT run_id, avg(ap) AS mean_ap,
    row_number() OVER (ORDER BY round(avg(ap), 12) DESC, run_id) AS place
FROM aps GROUP BY run_id"""

STREAM_HOURLY_RUN_HEALTH = """
SELECT run_id, logged_at::DATE AS log_date, hour(logged_at)::INTEGER AS log_hour,
    count(*) AS n_rows,
    count(*) FILTER (topic_id IS NULL OR doc_id IS NULL OR submitted_rank IS NULL OR score IS NULL
        OR isnan(submitted_rank) OR isnan(score)) AS invalid_rows,
    count(DISTINCT topic_id) AS n_topics
FROM runs WHERE run_id IS NOT NULL AND logged_at IS NOT NULL GROUP BY ALL"""
