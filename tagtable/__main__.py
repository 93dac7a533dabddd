"""CLI entry point for ``python -m tagtable`` or for running as a script with ``spark-submit``."""

import sys

from tagtable.cli import main

if __name__ == "__main__":
    sys.exit(main())
