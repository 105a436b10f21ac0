"""CLI entry point for ``python -m cutover`` and ``spark-submit``."""

import sys

from cutover.cli import main

if __name__ == "__main__":
    sys.exit(main())
