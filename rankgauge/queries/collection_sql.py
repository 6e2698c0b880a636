"""DuckDB reference SQL for the topic and judgment quality queries."""

from rankgauge.queries.inputs_sql import (
    ASSESSMENT_CTES,
    WITH_SCORED_TABLES,
    SCORING_CTES,
)

JUDGED_COVERAGE_AND_RECALL = f"""{WITH_SCORED_TABLES},
per_ranking AS (
    SELECT run_id, k, count(*) AS n, count(*) FILTER (judged) AS n_judged,
        if(r = 0, 0, count(DISTINCT doc_id) FILTER (grade > 0) / r) AS recall
    FROM ranked JOIN depths ON pos <= k GROUP BY run_id, topic_id, k, r)
SELECT run_id, k, sum(n)::BIGINT AS n_rows, sum(n_judged) / sum(n) AS judged_share,
    avg(recall) AS mean_recall
FROM per_ranking GROUP BY ALL"""

UNJUDGED_POOL = f"""{WITH_SCORED_TABLES}
SELECT topic_id, doc_id, count(DISTINCT run_id) AS n_runs, min(pos) AS best_pos,
    row_number() OVER (PARTITION BY topic_id ORDER BY n_runs DESC, best_pos, doc_id)
        AS judging_order
FROM ranked WHERE pos <= 100 AND NOT judged GROUP BY topic_id, doc_id"""

LEAVE_ONE_RUN_OUT_BIAS = f"""{WITH_SCORED_TABLES},
own_finds AS (
    SELECT min(run_id) AS run_id, topic_id, doc_id FROM ranked WHERE pos <= 100 AND grade > 0
    GROUP BY topic_id, doc_id HAVING count(DISTINCT ranked.run_id) = 1),
other_hits AS (
    SELECT run_id, topic_id,
        row_number() OVER (PARTITION BY run_id, topic_id ORDER BY pos) / pos AS p
    FROM ranked ANTI JOIN own_finds USING (run_id, topic_id, doc_id)
    WHERE pos <= 1000 AND grade > 0)
SELECT run_id, coalesce(sum(n), 0)::BIGINT AS unique_hits, avg(ap) AS mean_ap,
    avg(coalesce(p / (r - coalesce(n, 0)), 0)) AS mean_ap_without
FROM aps
    NATURAL LEFT JOIN (SELECT run_id, topic_id, count(*) AS n FROM own_finds GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT run_id, topic_id, sum(p) AS p FROM other_hits GROUP BY ALL)
GROUP BY ALL"""

POOL_DEPTH_STABILITY = f"""{WITH_SCORED_TABLES},
pools AS (SELECT unnest([1, 10, 50, 100]) AS pool_depth),
pooled AS (
    SELECT pool_depth, topic_id, doc_id, count(*) OVER (PARTITION BY pool_depth, topic_id) AS n
    FROM ranked JOIN pools ON pos <= pool_depth WHERE grade > 0
    GROUP BY pool_depth, topic_id, doc_id),
gains AS (
    SELECT pool_depth, run_id,
        row_number() OVER (PARTITION BY pool_depth, run_id, topic_id ORDER BY pos) / pos / n AS gain
    FROM ranked JOIN pooled USING (topic_id, doc_id) WHERE pos <= 1000),
board AS (
    SELECT pool_depth, run_id, coalesce(sum(gain), 0) / n_topics AS mean_ap
    FROM (FROM pools, (SELECT run_id, count(*) AS n_topics FROM aps GROUP BY ALL))
        LEFT JOIN gains USING (pool_depth, run_id)
    GROUP BY pool_depth, run_id, n_topics)
SELECT *,
    row_number() OVER (PARTITION BY pool_depth ORDER BY round(mean_ap, 12) DESC, run_id) AS place
FROM board"""

DISPUTED_JUDGMENT_SENSITIVITY = f"""WITH
usual AS ({WITH_SCORED_TABLES} SELECT run_id, avg(ap) AS mean_ap FROM aps GROUP BY ALL),
unanimous AS (
    WITH results AS (FROM runs),
    judgments AS (
        SELECT topic_id, doc_id, min(coalesce(relevance, 0)) AS relevance FROM qrels GROUP BY ALL),
    {SCORING_CTES}
    SELECT run_id, avg(ap) AS strict_mean_ap FROM aps GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY round(mean_ap, 12) DESC, run_id) AS place,
    row_number() OVER (ORDER BY round(strict_mean_ap, 12) DESC, run_id) AS strict_place
FROM usual JOIN unanimous USING (run_id)"""

TIE_BREAK_SENSITIVITY = f"""{WITH_SCORED_TABLES},
reordered AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, topic_id, score) > 1 AS is_tied,
        row_number() OVER (ranking ORDER BY score DESC, grade > 0 DESC, pos) AS best_pos,
        row_number() OVER (ranking ORDER BY score DESC, grade > 0, pos) AS worst_pos
    FROM ranked WINDOW ranking AS (PARTITION BY run_id, topic_id))
SELECT run_id, count(*) FILTER (is_tied) AS tied_rows,
    sum(if(grade > 0 AND pos <= 1000, hits / pos / r, 0)) / count(DISTINCT topic_id) AS mean_ap,
    sum(if(grade > 0 AND best_pos <= 1000, hits / best_pos / r, 0)) / count(DISTINCT topic_id)
        AS mean_ap_best,
    sum(if(grade > 0 AND worst_pos <= 1000, hits / worst_pos / r, 0)) / count(DISTINCT topic_id)
        AS mean_ap_worst
FROM reordered GROUP BY ALL"""

PRECISION_RECALL_CURVE = f"""{WITH_SCORED_TABLES},
curves AS (
    SELECT run_id, topic_id, recall_pct::INTEGER AS recall_pct,
        max(if(grade > 0 AND 100 * hits >= recall_pct * r, hits / pos, 0)) AS best
    FROM ranked, range(0, 101, 10) levels(recall_pct) WHERE pos <= 1000 GROUP BY ALL)
SELECT run_id, recall_pct, avg(best) AS mean_precision FROM curves GROUP BY ALL"""

FUSE_AND_SCORE_RUNS = f"""{WITH_SCORED_TABLES},
weights AS (
    SELECT topic_id, doc_id, grade, r, 1 / (60 + min(pos)) AS weight
    FROM ranked WHERE pos <= 1000 GROUP BY run_id, topic_id, doc_id, grade, r),
fused AS (
    SELECT topic_id, grade, r, row_number() OVER so_far AS pos,
        count(*) FILTER (grade > 0) OVER so_far AS hits
    FROM weights GROUP BY topic_id, doc_id, grade, r
    WINDOW so_far AS (PARTITION BY topic_id ORDER BY round(sum(weight), 12) DESC, doc_id))
SELECT topic_id, count(*) AS n_documents,
    sum(if(grade > 0 AND pos <= 1000, hits / pos / r, 0)) AS fused_ap,
    (SELECT max(ap) FROM aps WHERE aps.topic_id = fused.topic_id) AS best_run_ap
FROM fused GROUP BY topic_id"""

RELATED_TOPIC_GROUPS = """WITH RECURSIVE
judged AS (FROM qrels WHERE topic_id IS NOT NULL AND doc_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.topic_id AS here, b.topic_id AS there
    FROM judged a JOIN judged b USING (doc_id) WHERE a.relevance > 0 AND b.relevance > 0),
reached AS (
    SELECT topic_id, topic_id AS here FROM judged
    UNION
    SELECT topic_id, there FROM reached JOIN links USING (here))
SELECT topic_id, min(here) AS group_id, count(*) OVER (PARTITION BY min(here)) AS group_size
FROM reached GROUP BY topic_id"""

NORMALIZE_KEYS = f"""WITH {ASSESSMENT_CTES}
SELECT *, EXISTS (FROM runs r WHERE r.topic_id = a.topic_id AND r.doc_id = a.doc_id) AS retrieved
FROM assessed a"""

ASSESSOR_AGREEMENT = f"""{WITH_SCORED_TABLES}, {ASSESSMENT_CTES},
shared AS (
    SELECT a.assessor_id AS assessor_a, b.assessor_id AS assessor_b, topic_id, doc_id,
        a.vote = b.vote AS same, (a.vote > 0)::INTEGER AS x, (b.vote > 0)::INTEGER AS y
    FROM votes a JOIN votes b USING (topic_id, doc_id) WHERE a.assessor_id < b.assessor_id),
topics AS (
    SELECT assessor_a, assessor_b, topic_id, sum(x) AS rx, sum(y) AS ry FROM shared GROUP BY ALL),
precisions AS (
    SELECT assessor_a, assessor_b, run_id, topic_id,
        if(x = 1, sum(x) OVER so_far / pos / rx, 0) AS px,
        if(y = 1, sum(y) OVER so_far / pos / ry, 0) AS py
    FROM topics JOIN ranked USING (topic_id)
        LEFT JOIN shared USING (assessor_a, assessor_b, topic_id, doc_id)
    WHERE pos <= 1000
    WINDOW so_far AS (PARTITION BY assessor_a, assessor_b, run_id, topic_id ORDER BY pos)),
boards AS (
    SELECT assessor_a, assessor_b, run_id, round(sum(px) / count(DISTINCT topic_id), 12) AS x,
        round(sum(py) / count(DISTINCT topic_id), 12) AS y
    FROM precisions GROUP BY ALL),
compared AS (
    SELECT assessor_a, assessor_b, count(DISTINCT a.run_id) AS n_runs,
        max(abs(a.x - a.y)) AS max_map_shift,
        sum(sign(a.x - b.x) * sign(a.y - b.y))
            / nullif(sqrt(count(*) FILTER (a.x <> b.x) * count(*) FILTER (a.y <> b.y)), 0) AS tau
    FROM boards a JOIN boards b USING (assessor_a, assessor_b) GROUP BY ALL),
agreement AS (
    SELECT assessor_a, assessor_b, count(*) AS n_shared, avg(same::INTEGER) AS same_grade,
        avg((x = y)::INTEGER) AS same_relevance,
        avg(x) * avg(y) + (1 - avg(x)) * (1 - avg(y)) AS chance
    FROM shared GROUP BY ALL)
SELECT assessor_a, assessor_b, n_shared, same_grade, same_relevance,
    round((same_relevance - chance) / nullif(1 - chance, 0), 12) AS kappa,
    coalesce(n_runs, 0) AS n_runs, max_map_shift, tau AS kendall_tau
FROM agreement LEFT JOIN compared USING (assessor_a, assessor_b)"""

LEADERBOARD_HISTORY = f"""{WITH_SCORED_TABLES},
events AS (
    FROM (
        SELECT topic_id, doc_id, judged_at AS made, NULL AS revision_id, relevance > 0 AS says_yes
        FROM qrels
        UNION ALL
        SELECT topic_id, doc_id, revised_at, revision_id, relevance > 0 AND NOT withdrawn
        FROM qrel_revisions)
    WHERE topic_id IS NOT NULL AND doc_id IS NOT NULL),
days AS (SELECT DISTINCT made::DATE AS as_of_date FROM events WHERE made IS NOT NULL),
deciding AS (
    FROM days JOIN events ON made IS NULL OR made::DATE <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, topic_id, doc_id
        ORDER BY if(revision_id IS NULL, NULL, made) DESC, revision_id DESC, says_yes DESC) = 1),
relevant AS (
    SELECT as_of_date, topic_id, doc_id, count(*) OVER (PARTITION BY as_of_date, topic_id) AS n
    FROM deciding WHERE says_yes),
precisions AS (
    SELECT as_of_date, run_id,
        row_number() OVER (PARTITION BY as_of_date, run_id, topic_id ORDER BY pos) / pos / n AS part
    FROM relevant JOIN ranked USING (topic_id, doc_id) WHERE pos <= 1000),
scored AS (
    SELECT as_of_date, run_id, count(*) AS n_topics, count(n) AS scored_topics
    FROM (FROM days, aps) LEFT JOIN (SELECT DISTINCT as_of_date, topic_id, n FROM relevant)
        USING (as_of_date, topic_id)
    GROUP BY ALL),
boards AS (
    SELECT as_of_date, run_id, scored_topics, coalesce(total, 0) / n_topics AS mean_ap
    FROM scored
    LEFT JOIN (SELECT as_of_date, run_id, sum(part) AS total FROM precisions GROUP BY ALL)
        USING (as_of_date, run_id))
SELECT *,
    row_number() OVER (PARTITION BY as_of_date ORDER BY round(mean_ap, 12) DESC, run_id) AS place
FROM boards"""
