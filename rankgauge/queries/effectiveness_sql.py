"""DuckDB reference SQL for the queries that score rankings and aggregate the scores."""

from rankgauge.queries.inputs_sql import (
    CORRELATION_CTES,
    MEANS_BY_DEPTH_SELECT,
    WITH_SCORED_TABLES,
)

RUNNING_PRECISION = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id, pos, doc_id, hits AS hits_so_far, hits / pos AS precision_at_pos
FROM ranked WHERE grade > 0"""

PRECISION_AT_K = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id, k, binary_precision, graded_precision FROM measures"""

AVERAGE_PRECISION_AT_K = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id, k, r AS n_relevant, ap FROM measures"""

AVERAGE_PRECISION_RETRIEVED = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id, max(hits) AS n_hits, coalesce(avg(hits / pos) FILTER (grade > 0), 0) AS ap
FROM ranked GROUP BY ALL"""

DEPTH_FREE_METRICS = f"""{WITH_SCORED_TABLES},
rejected AS (SELECT topic_id, count(*) AS n FROM grades WHERE grade = 0 GROUP BY ALL),
once AS (FROM ranked QUALIFY pos = min(pos) OVER (PARTITION BY run_id, topic_id, doc_id)),
passed AS (
    SELECT *, count(*) FILTER (judged AND grade = 0)
        OVER (PARTITION BY run_id, topic_id ORDER BY pos) AS misses
    FROM once LEFT JOIN rejected USING (topic_id))
SELECT run_id, topic_id, max(if(grade > 0, 1 / pos, 0)) AS reciprocal_rank,
    sum(if(grade > 0 AND pos <= r, 1 / r, 0)) AS r_precision,
    sum(if(grade > 0, if(misses = 0, 1, 1 - least(misses, n, r) / least(n, r)) / r, 0)) AS bpref
FROM passed GROUP BY ALL"""

NDCG_AT_K = f"""{WITH_SCORED_TABLES}
SELECT run_id, topic_id, k, graded_dcg, dcg, ideal_dcg, ndcg FROM measures"""

TOPIC_SCORES = (
    f"{WITH_SCORED_TABLES} SELECT run_id, topic_id, metric, value FROM scores"
)

LEADERBOARD = f"""{WITH_SCORED_TABLES}
SELECT run_id, count(*) AS n_topics, avg(ap) AS mean_ap,
    row_number() OVER (ORDER BY round(avg(ap), 12) DESC, run_id) AS place
FROM aps GROUP BY run_id"""

SYSTEM_MEANS_AND_MIDRANKS = f"""{WITH_SCORED_TABLES}, {CORRELATION_CTES}
SELECT metric, run_id, n_topics, mean_value, midrank FROM midranks"""

TOPIC_MEANS = f"""{WITH_SCORED_TABLES}
SELECT metric, topic_id, count(*) AS n_runs, avg(value) AS mean_value FROM scores GROUP BY ALL"""

WRITE_SCORE_MATRICES = f"""{WITH_SCORED_TABLES},
by_topic AS (SELECT metric, topic_id, avg(value) AS value FROM scores GROUP BY ALL)
SELECT metric, 'score' AS kind, topic_id, run_id, value FROM scores
UNION ALL SELECT metric, 'topic_mean', topic_id, 'Overall', value FROM by_topic
UNION ALL SELECT metric, 'run_mean', 'Overall', run_id, mean_value FROM means
UNION ALL SELECT metric, 'corner', 'Overall', 'Overall', avg(value) FROM by_topic GROUP BY metric"""

MATRIX_TOPIC_SCORES = TOPIC_SCORES

DEPTH_SUMMARY = f"{WITH_SCORED_TABLES} {MEANS_BY_DEPTH_SELECT}"

METRIC_COMPARISON = f"""{WITH_SCORED_TABLES}
SELECT run_id, avg(binary_precision) FILTER (k = 10) AS p_at_10,
    avg(ap) FILTER (k = 10) AS map_at_10, avg(ap) FILTER (k = 1000) AS map_at_1000,
    avg(ndcg) FILTER (k = 10) AS ndcg_at_10
FROM measures GROUP BY ALL"""

METRIC_COMPARISON_BY_DEPTH = f"""{WITH_SCORED_TABLES},
by_run AS (
    SELECT k, false AS is_overall, run_id,
        avg(binary_precision) AS mean_p, avg(ap) AS mean_ap, avg(ndcg) AS mean_ndcg
    FROM measures GROUP BY k, run_id)
FROM by_run
UNION ALL
SELECT k, true, 'Overall', avg(mean_p), avg(mean_ap), avg(mean_ndcg) FROM by_run GROUP BY k"""
