"""Campaign datasets for query tests. All data in this module is synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from functools import cached_property
from importlib import import_module
from importlib.util import find_spec
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rankgauge.queries.catalog import all_queries
from rankgauge.queries.inputs_sql import TABLE_SOURCE_CTES, SCORING_CTES
from rankgauge.sources.tables import TABLE_SCHEMAS

INF, NAN = float("inf"), float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Store assessments as a judging tool might, with integer topic IDs and string grades.
_SCHEMAS = TABLE_SCHEMAS | {
    "assessments": "assessment_id bigint, assessor_id string, topic_id bigint, doc_id string, "
    "relevance string"
}

# Daylight saving time starts on this night in much of North America (02:00 jumps to 03:00).
_START_TIME = datetime(2024, 3, 9, 23, 30)

Scores = dict[str, dict[str, float]]


def _discover_sql_statements() -> Iterator[tuple[str, str]]:
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and hasattr(import_module(sql_module), name.upper()):
            yield name, getattr(import_module(sql_module), name.upper())


# DuckDB SQL by query name, for the queries that define it.
SQL_STATEMENTS = dict(_discover_sql_statements())


class Campaign:
    """A directory of Parquet tables, each registered as a DuckDB view."""

    def __init__(self, directory: Path):
        self.folder = str(directory)
        self._database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._database.read_parquet(f"{directory}/{name}.parquet").create_view(name)

    def sql(self, statement: str) -> duckdb.DuckDBPyRelation:
        return self._database.sql(statement)

    def scores_from(self, source_ctes: str) -> dict[str, Scores]:
        """Compute scores by metric, run and topic from CTEs that define results and judgments."""
        statement = f"WITH {source_ctes}, {SCORING_CTES} SELECT metric, run_id, topic_id, value FROM scores"
        scores = defaultdict(lambda: defaultdict(dict))
        for metric, run, topic, value in self.sql(statement).fetchall():
            scores[metric][run][topic] = value
        return scores

    @cached_property
    def scores(self) -> dict[str, Scores]:
        return self.scores_from(TABLE_SOURCE_CTES)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the campaign table ``table_name``."""
    columns = (column.split() for column in _SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_campaign(directory: Path, tables: Mapping[str, list[tuple]]) -> Campaign:
    """Write all campaign tables, leaving any not in ``tables`` empty."""
    for name in TABLE_SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return Campaign(directory)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a small campaign covering the edge cases that the schemas allow."""
    rng = random.Random(seed)
    return {
        **_generate_edge_case_typed_tables(rng),
        **_generate_edge_case_file_tables(rng),
    }


_RUN_IDS = [
    "baseline",
    "a",
    "A",
    "Overall",
    "topic_id",
    "",
    'x.`y`, "z"',
    "\uffee",
    "\U0001f50d",
]
_TOPIC_IDS = [
    *map(str, range(401, 413)),
    *[
        "0402",
        " 402",
        "402 ",
        "1000",
        "Overall",
        "",
        "#4",
        'a,"b"',
        "two\nlines",
        "c\r\nd",
        "NA",
    ],
]
_DOC_IDS = [
    *(f"d{n}" for n in range(24)),
    "D1",
    "d1 ",
    "",
    "NA",
    "\u00e9",
    "\uffee",
    "\U0001f50d",
]
_SCORES = [
    -INF,
    -1e308,
    -2.5,
    -0.0,
    0.0,
    5e-324,
    1.0,
    1.0,
    1.0,
    2.0,
    3.5,
    7.25,
    1e308,
    INF,
]


def _generate_edge_case_typed_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_timestamp() -> datetime:
        return _START_TIME + timedelta(minutes=30 * rng.randrange(10))

    def inject_missing(row: tuple) -> tuple:
        def pick_missing_value(value: object) -> object:
            return choice([None, NAN]) if isinstance(value, float) else None

        return tuple(
            pick_missing_value(value) if rng.random() < 0.02 else value for value in row
        )

    def make_ranking(run: str, topic: str) -> list[tuple]:
        return [
            inject_missing(
                (
                    topic,
                    choice(_DOC_IDS),
                    choice([0.0, 1.0, 2.0, INF]),
                    choice(_SCORES),
                    run,
                )
            )
            for _ in range(choice([1, 3, 12, 60]))
        ]

    run_topic_pairs = [
        pair for pair in product(_RUN_IDS, _TOPIC_IDS) if rng.random() < 0.75
    ]
    results = [row for pair in run_topic_pairs for row in make_ranking(*pair)]
    results += [(*row[:4], "copy") for row in results if row[4] == "a"]
    results += [
        ("lonely", "d1", 1.0, 1.0, "hermit"),
        ("401", "d1", NAN, 1.0, "only-invalid"),
    ]
    # Add deep rankings with ties that span the rank cutoffs, and one heavily duplicated result.
    results += [
        ("401", f"deep{n}", 1.0, float(rng.randrange(7)), run)
        for run, n in product(["baseline", "A"], range(1300))
    ]
    results += [("403", "d2", 1.0, 1.0, "baseline")] * 1200
    rng.shuffle(results)

    judged_pairs = [
        pair for pair in product(_TOPIC_IDS[:-1], _DOC_IDS) if rng.random() < 0.6
    ]
    judged_pairs += [("401", f"deep{n}") for n in range(2400)] + rng.sample(
        judged_pairs, 60
    )
    qrels = [
        inject_missing((*pair, choice([-1, 0, 0, 1, 2, 3])))
        for pair in judged_pairs
        if pair[0] != "405"
    ]
    qrels += [
        ("405", "d1", -1),
        ("405", None, 3),
        ("no-documents", None, 1),
        ("unasked", "u", 1),
    ]

    resubmitted_pairs = [*rng.sample(run_topic_pairs, 6), ("newcomer", "401")]
    resubmissions = [
        (*row, seq_no)
        for seq_no in rng.sample(range(20), 14)
        for row in make_ranking(*choice(resubmitted_pairs))
    ]
    resubmissions += [("lonely", None, 1.0, 1.0, "hermit", 30)]
    revisions = [
        (
            *inject_missing(
                (
                    choice(_TOPIC_IDS[3:7]),
                    choice(_DOC_IDS[:8]),
                    choice([-1, 0, 1, 2, None]),
                )
            ),
        )
        + (rng.random() < 0.3, random_timestamp(), seq_no)
        for seq_no in range(90)
    ]
    revisions += [("410", None, 1, False, _START_TIME, 100), *revisions[:10]]
    grades = [
        "2",
        "2.0",
        " 1.5\t",
        "1e0",
        "0.00",
        "-1.7",
        "x",
        "",
        "1d",
        "3000000000",
        None,
    ]
    assessors = ["ann", "Ann", "b c", "\u00e9", None]
    topics = [401, 402, 403, 999, None]

    def add_timestamps(rows: list[tuple]) -> list[tuple]:
        return [(*row, *inject_missing((random_timestamp(),))) for row in rows]

    return {
        "runs": add_timestamps(results),
        "qrels": add_timestamps(qrels),
        "run_resubmissions": add_timestamps(resubmissions),
        "assessments": [
            *(
                (n, *map(choice, (assessors, topics, _DOC_IDS, grades)))
                for n in range(600)
            ),
            *(
                (600 + n, assessor, 998, "d1", "0")
                for n, assessor in enumerate(["idle", "ann"])
            ),
        ],
        "qrel_revisions": revisions,
    }


# Synthetic input lines, deliberately malformed for the tests.
_INVALID_NUMBERS = ["nan", "1d", "1,5", "0x1F", ".", "1e", "\uff15", "1\x85"]
_EDGE_CASE_RUN_LINES = [
    "",
    " \t\r",
    "401",
    "401 Q0 short 1 2.5",
    "401 Q0 long 1 2.5 RUN extra",
    "\t401\x0bQ0\x0cspaced   1 .5 RUN\r",
    '401 Q0 "quoted,doc" 7. 1E1 RUN',
    '401 Q0 back\\slash\\" +1 -Infinity RUN',
    "401 Q0 NA INF 1e999 RUN",
    "401 Q0 null 1 -0 RUN",
    "402 Q0 no\u00a0break\u2028 1 5 RUN",
    "402 Q0 \x01control\x1f 1 5 RUN",
    *(f"402 Q0 bad 1 {text} RUN" for text in _INVALID_NUMBERS),
    "402 Q0 bad abc 3 RUN",
]
_EDGE_CASE_QREL_LINES = [
    "",
    "401",
    "401 0 p1",
    "999 0 p1 1 extra",
    *(
        f"402\t0 p{n} {text}\r"
        for n, text in enumerate(["x", "1.5", "-1.7", "nan", "inf", "1e1"])
    ),
    *(f"402 0 big{n} {n}" for n in [2**31 - 1, 2**31, -(2**31), -(2**31) - 1]),
    "401 0 NA 2",
    "401 0 NA 0",
]
_EDGE_CASE_TOPICS = [
    "0402",
    "402x",
    "402.0",
    "40",
    "400",
    "+402",
    "40\uff12",
    "9" * 40,
    "topic",
    "451",
]


def _generate_edge_case_file_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_run_lines(run_id: str, count_401: int, count_402: int) -> list[str]:
        return [
            f"{topic} Q0 p{rng.randrange(1500)} {rank} {rng.randrange(300) / 10} {run_id}"
            for topic, count in [(401, count_401), (402, count_402)]
            for rank in range(count)
        ]

    malformed_lines = [line.replace("RUN", "full") for line in _EDGE_CASE_RUN_LINES]
    files = {
        "input.full": make_run_lines("full", 1000, 1001) + malformed_lines,
        "input.Full": make_run_lines("Full", 950, 950),
        "input.half1": make_run_lines("Overall", 950, 0),
        "input.half2": make_run_lines("Overall", 0, 990),
        "input.short": make_run_lines("short", 949, 950),
        "input.two": make_run_lines("gappy", 950, 0) + make_run_lines('q"x', 3, 3),
        "input.empty": [],
        "input.unlisted": ["401 Q0 p1 1 1 wide extra"],
        "input_lookalike": make_run_lines("lookalike", 2, 2),
        "INPUT.old": [f"{topic} Q0 p1 1 1 old" for topic in _EDGE_CASE_TOPICS],
        "backup.good": make_run_lines("spare", 950, 960),
        "backup.short": make_run_lines("thin", 950, 5),
        "backup.mixed": make_run_lines("one", 2, 2) + make_run_lines("two", 2, 2),
        "backup.unnamed": make_run_lines("three", 2, 2) + ["401 Q0 p1 1 1"],
        "backup.stray": make_run_lines("stray", 2, 2) + ["999 Q0 p1 1 1 stray"],
        "backup.unlisted": make_run_lines("hidden", 2, 2),
        "backup.blank": [" "],
    }
    replacements = {"short": "backup.good", "gappy": "input.Full", 'q"x': "backup.good"}
    replacements |= {
        f"for-{name}": name for name in [*files, "backup.lost"] if "backup" in name
    }
    judgments = [
        f"{topic} 0 p{rng.randrange(1500)} {rng.choice([-1, 0, 0, 1, 2])}"
        for topic, _ in product([401, 402], range(900))
    ]
    return {
        "run_files": [(name, _START_TIME) for name in files if "unlisted" not in name],
        "run_lines": [
            (name, 3 * line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        "qrel_lines": list(enumerate(judgments + _EDGE_CASE_QREL_LINES, start=1)),
        "run_replacements": list(replacements.items()),
    }
