"""CLI entry point for ``python -m mapseam`` and ``spark-submit``."""

import sys

from mapseam.cli import main

if __name__ == "__main__":
    sys.exit(main())
