"""CLI entry point for both ``python -m reelrank`` and ``spark-submit``."""

import sys

from reelrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
