"""Run a corpus job on a directory of Parquet tables and publish its result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rankgauge.session import build_session
from rankgauge.sources.reports import publish_table
from rankgauge.workspace import scratch_scope

Job = Callable[[SparkSession, str], DataFrame]


def main(
    jobs: Sequence[Job],
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Expose each job as a subcommand. Rerunning a job atomically replaces its output."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("tables", help="folder of the corpus's Parquet tables")
        subparser.add_argument("output", help="folder to publish the result in")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    with scratch_scope():
        result = options.job(spark or build_session(options.local), options.tables)
        print(f"Published {publish_table(result, options.output, 'result').folder}")
