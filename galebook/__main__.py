"""CLI entry point for ``python -m galebook`` and ``spark-submit``."""

import sys

from galebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
