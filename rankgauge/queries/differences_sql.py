"""DuckDB reference SQL for the system comparison queries that do not compute p-values."""

from rankgauge.queries.inputs_sql import WITH_SCORED_TABLES

COMMON_TOPICS = f"""{WITH_SCORED_TABLES},
answered AS (SELECT run_id, list(DISTINCT topic_id) AS topics FROM valid GROUP BY ALL)
SELECT a.run_id AS run_a, b.run_id AS run_b, len(list_intersect(a.topics, b.topics)) AS n_common,
    len(a.topics) - n_common AS only_a, len(b.topics) - n_common AS only_b
FROM answered a JOIN answered b ON a.run_id < b.run_id"""

SYSTEM_PAIR_DIFFERENCES = f"""{WITH_SCORED_TABLES}
SELECT a.run_id AS run_a, b.run_id AS run_b, topic_id, a.ap AS ap_a, b.ap AS ap_b,
    round(a.ap - b.ap, 12) AS difference
FROM aps a JOIN aps b USING (topic_id) WHERE a.run_id < b.run_id"""

BASELINE_WINS_AND_LOSSES = f"""{WITH_SCORED_TABLES},
differences AS (
    SELECT a.run_id, topic_id, round(a.ap - b.ap, 12) AS d
    FROM aps a JOIN aps b USING (topic_id) WHERE a.run_id <> b.run_id AND b.run_id = 'baseline')
SELECT run_id, count(*) FILTER (d > 0) AS wins, count(*) FILTER (d = 0) AS ties,
    count(*) FILTER (d < 0) AS losses, avg(d) AS mean_difference,
    first(topic_id ORDER BY d, topic_id) AS worst_topic, min(d) AS worst_difference
FROM differences GROUP BY ALL"""
