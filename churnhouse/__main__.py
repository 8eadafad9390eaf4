"""CLI entry point for ``python -m churnhouse`` and ``spark-submit``."""

import sys

from churnhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
