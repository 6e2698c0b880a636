"""DuckDB reference SQL for the metric correlation queries that do not compute p-values."""

from rankgauge.queries.inputs_sql import (
    CORRELATION_CTES,
    WITH_SCORED_TABLES,
    round_two_decimals_sql,
)

DEPTH_CORRELATION = f"""{WITH_SCORED_TABLES}, {CORRELATION_CTES}
SELECT family_a AS family, k_a, k_b, spearman, kendall_tau
FROM correlations WHERE family_a = family_b"""

ALL_METRIC_CORRELATION = f"""{WITH_SCORED_TABLES}, {CORRELATION_CTES}
SELECT metric_a, metric_b, spearman, kendall_tau, {round_two_decimals_sql("spearman - kendall_tau")} AS delta
FROM correlations"""

CROSS_METRIC_MATRIX = f"""{WITH_SCORED_TABLES}, {CORRELATION_CTES},
cells AS (
    SELECT unnest(['spearman', 'kendall']) AS method, metric_a AS row_metric, k_b,
        unnest([{round_two_decimals_sql("spearman")}, {round_two_decimals_sql("kendall_tau")}]) AS value
    FROM correlations WHERE family_a <> 'MAP' AND family_b = 'MAP')
SELECT method, row_metric,
    max(value) FILTER (k_b = 1) AS map_at_1, max(value) FILTER (k_b = 10) AS map_at_10,
    max(value) FILTER (k_b = 50) AS map_at_50, max(value) FILTER (k_b = 500) AS map_at_500,
    max(value) FILTER (k_b = 1000) AS map_at_1000
FROM cells GROUP BY ALL"""
