"""CLI entry point for ``python -m rankgauge`` and ``spark-submit``."""

import sys

from rankgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
