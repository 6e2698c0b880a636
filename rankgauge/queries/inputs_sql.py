"""Common table expressions shared by the DuckDB reference queries.

They implement the definitions directly and are not optimized for scale, so that they provide an
independent check on the Spark plans.
"""

_NUMBER_PATTERN = (
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
)
_SPLIT_FIELDS_SQL = r"regexp_extract_all(line_text, '[^ \t\n\v\f\r]+')"

# Defines ``results`` and ``judgments`` from the typed tables.
TABLE_SOURCE_CTES = "results AS (FROM runs), judgments AS (FROM qrels)"

# ``assessed`` casts the assessments to the standard types; ``votes`` keeps each assessor's latest
# grade per topic and document.
ASSESSMENT_CTES = f"""
assessed AS (
    SELECT assessment_id, assessor_id, topic_id::VARCHAR AS topic_id, doc_id,
        coalesce(if(regexp_full_match(text, '{_NUMBER_PATTERN}'),
            try_cast(trunc(try_cast(text AS DOUBLE)) AS INTEGER), NULL), 0) AS relevance
    FROM (SELECT *, trim(relevance::VARCHAR, ' \t\n\v\f\r') AS text FROM assessments)),
votes AS (
    SELECT assessor_id, topic_id, doc_id, arg_max(relevance, assessment_id) AS vote
    FROM assessed WHERE assessor_id IS NOT NULL AND topic_id IS NOT NULL AND doc_id IS NOT NULL
    GROUP BY ALL)"""

PARSED_FILES_CTES = f"""
split_lines AS (
    SELECT file_name, line_no, len(f) AS n_fields, f[1] AS topic_id, f[3] AS doc_id,
        if(regexp_full_match(f[4], '{_NUMBER_PATTERN}'), try_cast(f[4] AS DOUBLE), NULL) AS submitted_rank,
        if(regexp_full_match(f[5], '{_NUMBER_PATTERN}'), try_cast(f[5] AS DOUBLE), NULL) AS score,
        f[6] AS run_id
    FROM (SELECT *, {_SPLIT_FIELDS_SQL} AS f FROM run_lines)),
all_rows AS (SELECT * EXCLUDE (n_fields) FROM split_lines WHERE n_fields BETWEEN 1 AND 6),
submitted AS (FROM all_rows WHERE starts_with(file_name, 'input.')),
judgments AS (
    SELECT line_no, f[1] AS topic_id, f[3] AS doc_id,
        coalesce(if(regexp_full_match(f[4], '{_NUMBER_PATTERN}'),
            try_cast(trunc(try_cast(f[4] AS DOUBLE)) AS INTEGER), NULL), 0) AS relevance
    FROM (SELECT *, {_SPLIT_FIELDS_SQL} AS f FROM qrel_lines) WHERE len(f) BETWEEN 1 AND 4),
expected AS (SELECT DISTINCT topic_id FROM judgments)"""

# Defines ``results`` and ``judgments`` from the submitted run files and the qrels file.
FILE_SOURCE_CTES = f"{PARSED_FILES_CTES}, results AS (FROM submitted)"

# Computes the per-topic ``scores`` and their ``means`` from ``results`` and ``judgments``.
SCORING_CTES = """
valid AS (
    FROM results
    WHERE topic_id IS NOT NULL AND doc_id IS NOT NULL AND run_id IS NOT NULL
        AND NOT isnan(submitted_rank) AND NOT isnan(score)),
grades AS (
    SELECT topic_id, doc_id, max(coalesce(relevance, 0)) AS grade
    FROM judgments WHERE topic_id IS NOT NULL AND doc_id IS NOT NULL GROUP BY ALL),
totals AS (SELECT topic_id, count(*) AS r FROM grades WHERE grade > 0 GROUP BY ALL),
numbered AS (
    SELECT run_id, topic_id, doc_id, score, coalesce(r, 0) AS r,
        grade IS NOT NULL AS judged, coalesce(grade, 0) AS grade,
        row_number() OVER (PARTITION BY run_id, topic_id ORDER BY score DESC, doc_id) AS pos
    FROM valid LEFT JOIN grades USING (topic_id, doc_id) LEFT JOIN totals USING (topic_id)),
ranked AS (
    SELECT *, count(*) FILTER (grade > 0) OVER (PARTITION BY run_id, topic_id ORDER BY pos) AS hits
    FROM numbered),
depths AS (SELECT unnest([1, 10, 50, 500, 1000]) AS k),
measures AS (
    SELECT *,
        coalesce(list_sum([1 / log2(i + 2) FOR i IN range(least(r, k))]), 0) AS ideal_dcg,
        if(r = 0, 0, dcg / ideal_dcg) AS ndcg
    FROM (
        SELECT run_id, topic_id, k, r,
            count(*) FILTER (grade > 0) / k AS binary_precision,
            sum(grade) / k AS graded_precision,
            coalesce(sum(hits / pos) FILTER (grade > 0) / r, 0) AS ap,
            sum(grade / log2(pos + 1)) AS graded_dcg,
            sum(least(grade, 1) / log2(pos + 1)) AS dcg
        FROM ranked JOIN depths ON pos <= k GROUP BY run_id, topic_id, k, r)),
aps AS (SELECT run_id, topic_id, r, ap FROM measures WHERE k = 1000),
scores AS (
    SELECT run_id, topic_id, family, k, family || '@' || k AS metric, value
    FROM (
        SELECT *, unnest(['P', 'MAP', 'nDCG']) AS family,
            unnest([binary_precision, ap, ndcg]) AS value
        FROM measures)),
means AS (
    SELECT metric, family, k, run_id, count(*) AS n_topics, avg(value) AS mean_value
    FROM scores GROUP BY ALL)"""

# Computes Spearman and Kendall rank ``correlations`` for every pair of metrics from ``means``.
CORRELATION_CTES = """
metrics AS (
    SELECT family, k, family || '@' || k AS metric
    FROM depths, (SELECT unnest(['P', 'MAP', 'nDCG']) AS family)),
levels AS (SELECT *, round(mean_value, 12) AS level FROM means),
midranks AS (
    SELECT *, rank() OVER (PARTITION BY metric ORDER BY level)
        + (count(*) OVER (PARTITION BY metric, level) - 1) / 2 AS midrank
    FROM levels),
observed AS (
    SELECT run_id, a.metric AS metric_a, b.metric AS metric_b, a.midrank AS x, b.midrank AS y
    FROM midranks a JOIN midranks b USING (run_id)),
rhos AS (
    SELECT metric_a, metric_b, corr(x, y) AS rho FROM observed
    GROUP BY ALL HAVING min(x) < max(x) AND min(y) < max(y)),
taus AS (
    SELECT metric_a, metric_b, sum(sign(p.x - q.x) * sign(p.y - q.y))
        / nullif(sqrt(count(*) FILTER (p.x <> q.x) * count(*) FILTER (p.y <> q.y)), 0) AS tau
    FROM observed p JOIN observed q USING (metric_a, metric_b)
    WHERE p.run_id < q.run_id GROUP BY ALL),
correlations AS (
    SELECT * EXCLUDE (rho, tau), round(rho, 12) AS spearman, round(tau, 12) AS kendall_tau
    FROM (FROM metrics a(family_a, k_a, metric_a), metrics b(family_b, k_b, metric_b))
        LEFT JOIN rhos USING (metric_a, metric_b) LEFT JOIN taus USING (metric_a, metric_b))"""

# Defines the run-by-topic coverage ``grid``, the incomplete (``noisy``) runs and the repair ``plan``.
REPAIR_CTES = """
grid AS (
    SELECT run_id, topic_id, count(line_no) AS doc_count
    FROM (FROM (SELECT DISTINCT run_id FROM submitted WHERE run_id IS NOT NULL), expected)
        LEFT JOIN submitted USING (run_id, topic_id)
    GROUP BY ALL),
noisy AS (
    SELECT run_id, avg(doc_count) AS avg_docs, min(doc_count) AS min_docs,
        count(*) FILTER (doc_count < 950) AS topics_missing_docs
    FROM grid GROUP BY ALL HAVING topics_missing_docs > 0),
backups AS (
    SELECT backup_file, count(line_no) AS n_rows, count(DISTINCT run_id) AS n_runs,
        count(DISTINCT topic_id) FILTER (topic_id NOT IN (FROM expected)) AS unknown_topics,
        (SELECT count(*) FROM expected e WHERE 950 > (
            SELECT count(*) FROM all_rows r WHERE r.file_name = backup_file
                AND r.topic_id = e.topic_id)) AS short_topics,
        count(run_id) AS n_named, max(run_id) AS own_run_id
    FROM (SELECT DISTINCT backup_file FROM run_replacements)
        LEFT JOIN all_rows ON file_name = backup_file
    GROUP BY backup_file),
verdicts AS (
    SELECT *, CASE
        WHEN backup_file NOT IN (SELECT file_name FROM run_files) THEN 'missing'
        WHEN n_rows = 0 THEN 'empty'
        WHEN n_runs > 1 OR n_named < n_rows THEN 'not_one_run'
        WHEN unknown_topics > 0 THEN 'unknown_topics'
        WHEN short_topics > 0 THEN 'incomplete'
        ELSE 'ok' END AS verdict
    FROM backups),
mapped AS (
    SELECT run_id, backup_file, verdict,
        if(verdict IN ('ok', 'incomplete', 'unknown_topics'), own_run_id, NULL) AS backup_run_id
    FROM noisy LEFT JOIN run_replacements USING (run_id) LEFT JOIN verdicts USING (backup_file)),
plan AS (
    SELECT run_id, backup_file, backup_run_id, CASE
        WHEN backup_file IS NULL THEN 'unmapped'
        WHEN verdict NOT IN ('ok', 'incomplete') THEN verdict
        WHEN backup_run_id IN (SELECT run_id FROM grid EXCEPT SELECT run_id FROM noisy)
            OR EXISTS (
                FROM mapped e WHERE e.run_id < m.run_id AND e.verdict = 'ok'
                    AND e.backup_run_id = m.backup_run_id) THEN 'already_present'
        WHEN verdict = 'incomplete' THEN verdict
        ELSE 'added' END AS outcome
    FROM mapped m)"""

MEANS_BY_DEPTH_SELECT = """
SELECT run_id, family, count(DISTINCT topic_id) AS n_topics,
    avg(value) FILTER (k = 1) AS at_1, avg(value) FILTER (k = 10) AS at_10,
    avg(value) FILTER (k = 50) AS at_50, avg(value) FILTER (k = 500) AS at_500,
    avg(value) FILTER (k = 1000) AS at_1000
FROM scores GROUP BY ALL"""

WITH_SCORED_TABLES = f"WITH {TABLE_SOURCE_CTES}, {SCORING_CTES}"


def round_two_decimals_sql(expr: str) -> str:
    """Return SQL that rounds ``expr`` to 9 decimals, then to 2 using half-even rounding."""
    return f"round_even(round(({expr}) * 1e9) / 1e7, 0) / 100"
