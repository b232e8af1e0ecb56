"""CLI entry point for ``python -m feedwell`` and ``spark-submit``."""

import sys

from feedwell.cli import main

if __name__ == "__main__":
    sys.exit(main())
