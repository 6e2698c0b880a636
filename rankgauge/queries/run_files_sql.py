"""DuckDB reference SQL for the queries that load and validate the run and qrels files."""

from rankgauge.queries.inputs_sql import PARSED_FILES_CTES, REPAIR_CTES

READ_RUN_FILES = f"WITH {PARSED_FILES_CTES} FROM submitted"

READ_QRELS_FILE = f"WITH {PARSED_FILES_CTES} FROM judgments"

RUN_FILE_LOAD_REPORT = f"""WITH {PARSED_FILES_CTES}
SELECT file_name, count(line_no) AS n_lines,
    count(*) FILTER (n_fields = 0) AS blank_lines,
    count(*) FILTER (n_fields > 6) AS overlong_lines,
    count(*) FILTER (n_fields BETWEEN 1 AND 6) AS rows_loaded,
    count(*) FILTER (n_fields BETWEEN 1 AND 5) AS short_lines,
    count(*) FILTER (n_fields BETWEEN 1 AND 6 AND (submitted_rank IS NULL OR score IS NULL))
        AS invalid_numbers,
    count(*) FILTER (n_fields = 6 AND submitted_rank IS NOT NULL AND score IS NOT NULL)
        AS valid_rows,
    rows_loaded = 0 AS skipped
FROM run_files FULL JOIN split_lines USING (file_name)
WHERE starts_with(file_name, 'input.') GROUP BY file_name"""

MALFORMED_TOPICS = f"""WITH {PARSED_FILES_CTES}
SELECT file_name, line_no, topic_id, run_id FROM all_rows
WHERE NOT regexp_full_match(topic_id, '[1-9][0-9]*') OR try_cast(topic_id AS DOUBLE) < 401"""

SHORT_RANKINGS = f"""WITH {PARSED_FILES_CTES}
SELECT run_id, topic_id, count(*) AS doc_count FROM submitted
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING doc_count < 1000"""

COVERAGE_GRID = f"WITH {PARSED_FILES_CTES}, {REPAIR_CTES} SELECT *, doc_count < 950 AS is_short FROM grid"

INCOMPLETE_RUNS = f"WITH {PARSED_FILES_CTES}, {REPAIR_CTES} FROM noisy"

VALIDATE_BACKUPS = f"""WITH {PARSED_FILES_CTES}, {REPAIR_CTES}
SELECT * EXCLUDE (n_named, own_run_id) FROM verdicts"""

NOISY_RUN_REPLACEMENTS = f"WITH {PARSED_FILES_CTES}, {REPAIR_CTES} FROM plan"

VALIDATE_FINAL_RUNS = f"""WITH {PARSED_FILES_CTES},
grid AS (
    SELECT run_id, topic_id, count(line_no) AS doc_count
    FROM (FROM (SELECT DISTINCT run_id FROM all_rows WHERE run_id IS NOT NULL), expected)
        LEFT JOIN all_rows USING (run_id, topic_id)
    GROUP BY ALL)
SELECT 'unknown_topic' AS check_name, topic_id AS subject, count(*) AS found
FROM all_rows ANTI JOIN expected USING (topic_id) GROUP BY topic_id
UNION ALL
SELECT 'incomplete_run', run_id, count(*) FROM grid WHERE doc_count < 950 GROUP BY run_id
UNION ALL
SELECT 'system_count', 'all', count(DISTINCT run_id) AS n FROM all_rows HAVING n <> 15"""
