"""Run a built-in corpus query and publish its result: ``python -m rankgauge.llm --help``."""

from rankgauge.llm import queries
from rankgauge.llm.command_line import main

if __name__ == "__main__":
    main(queries.ALL_QUERIES)
