"""Command-line interface: ``python -m rankgauge COMMAND ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rankgauge.commands import ALL_COMMANDS, LEARNERS, STREAMS
from rankgauge.errors import ValidationError
from rankgauge.functions.text import FIRST_TOPIC
from rankgauge.metric import DEPTHS, MAIN_METRIC, Metric
from rankgauge.operators.completeness import MIN_DOCS
from rankgauge.operators.significance import ALPHA
from rankgauge.operators.validation import sort_violations
from rankgauge.queries.catalog import all_queries
from rankgauge.session import build_session
from rankgauge.sources.reports import Published
from rankgauge.sources.run_files import SUBMITTED_RUN_PATTERN
from rankgauge.workspace import scratch_scope

logger = logging.getLogger(__name__)


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(
            f"expected a name, '=' and a value, not {text!r}"
        )
    return name, value


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number from 1 up, not {text!r}"
        )
    return int(text)


def _probability(text: str) -> float:
    if not 0 < float(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a number between 0 and 1, not {text!r}"
        )
    return float(text)


# Each command accepts the arguments that match its function's parameter names.
_ARGUMENTS = {
    "runs": {"help": "folder of run files"},
    "qrels": {"help": "judgment file"},
    "output": {"help": "folder to publish to"},
    "matrices": {"help": "folder of saved score matrices"},
    "tables": {"help": "folder of the campaign's Parquet tables"},
    "store": {"help": "folder of the stored tables and of the job's progress"},
    "model": {"help": "output folder of 'learn'"},
    "runs_table": {"help": "Parquet table of results"},
    "qrels_table": {"help": "Parquet table of judgments"},
    "job": {"choices": STREAMS},
    "what": {"choices": LEARNERS},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--pattern": {
        "default": SUBMITTED_RUN_PATTERN,
        "help": "names of the run files (default: %(default)s)",
    },
    "--min-docs": {
        "type": _positive,
        "default": MIN_DOCS,
        "help": "results that a run needs on every topic (default: %(default)s)",
    },
    "--expected-systems": {
        "type": _positive,
        "help": "number of systems that there must be",
    },
    "--backup": {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "RUN=FILE",
        "help": "file in the run folder that stands in for a noisy run; may be repeated",
    },
    "--strict": {"action": "store_true", "help": "fail on the first violated check"},
    "--file": {
        "action": "append",
        "default": [],
        "help": "only this file; may be repeated",
    },
    "--first-topic": {
        "type": int,
        "default": FIRST_TOPIC,
        "help": "default: %(default)s",
    },
    "--last-topic": {"type": int, "help": "default: no upper end"},
    "--depths": {
        "type": _positive,
        "nargs": "+",
        "default": DEPTHS,
        "help": "depths to measure at (default: %(default)s)",
    },
    "--alpha": {"type": _probability, "default": ALPHA, "help": "default: %(default)s"},
    "--focus": {
        "type": Metric.parse,
        "default": MAIN_METRIC.label,
        "help": "metric to report pair by pair (default: %(default)s)",
    },
    "--every": {"help": "keep running, with a batch at an interval such as '1 minute'"},
    "--batch-bytes": {"type": _positive, "help": "most input to take in one batch"},
    "--save": {"metavar": "FOLDER", "help": "publish the result there as Parquet"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rankgauge", description="Evaluate search systems on Spark."
    )
    parser.add_argument(
        "--local", type=_positive, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Spark setting that overrides the library's own; may be repeated",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in ALL_COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters
        for parameter in parameters:
            arg_name = (
                parameter
                if parameter in _ARGUMENTS
                else "--" + parameter.replace("_", "-")
            )
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if the input is missing or invalid, else 0."""
    options = vars(build_parser().parse_args(argv))
    command, cores, spark_conf, max_rows = map(
        options.pop, ("command", "local", "conf", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rankgauge").setLevel(logging.INFO)
    spark = spark or build_session(cores, dict(spark_conf))
    with scratch_scope():
        try:
            result = command(spark, **options)
        except (ValidationError, FileNotFoundError) as error:
            logger.error("%s", error)
            if isinstance(error, ValidationError) and error.total > len(
                error.offenders
            ):
                # A local session's shared directory is deleted on exit, so log all violations now.
                for violation in sort_violations(
                    spark.read.parquet(error.listing)
                ).toLocalIterator():
                    logger.error("%s: %s", violation.check_name, violation.subject)
            return 1
        if isinstance(result, Published):
            print(f"Published {result.folder}")
            result = result.table
        result.show(max_rows, truncate=60)
    return 0
