"""Schemas and key columns of a campaign's tables.

Identifiers are strings that compare verbatim and sort by code point: ``0402`` is not ``402``.
"""

RANKING_KEY = ["run_id", "topic_id"]
JUDGMENT_KEY = ["topic_id", "doc_id"]

RESULT_COLUMNS = ["topic_id", "doc_id", "submitted_rank", "score", "run_id"]
RESULT_NUMERIC_COLUMNS = ["submitted_rank", "score"]

RESULTS_SCHEMA = (
    "topic_id string, doc_id string, submitted_rank double, score double, run_id string"
)
RUNS_SCHEMA = f"{RESULTS_SCHEMA}, logged_at timestamp_ntz"
RESUBMISSIONS_SCHEMA = (
    f"{RESULTS_SCHEMA}, submission_id bigint, logged_at timestamp_ntz"
)

QRELS_SCHEMA = "topic_id string, doc_id string, relevance int"
TIMESTAMPED_QRELS_SCHEMA = f"{QRELS_SCHEMA}, judged_at timestamp_ntz"
ASSESSMENTS_SCHEMA = f"assessment_id bigint, assessor_id string, {QRELS_SCHEMA}"
REVISIONS_SCHEMA = (
    f"{QRELS_SCHEMA}, withdrawn boolean, revised_at timestamp_ntz, revision_id bigint"
)

RUN_FILES_SCHEMA = "file_name string, modified_at timestamp_ntz"
RUN_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
QREL_LINES_SCHEMA = "line_no bigint, line_text string"
REPLACEMENTS_SCHEMA = "run_id string, backup_file string"

TOPIC_SCORES_SCHEMA = "run_id string, topic_id string, metric string, value double"
