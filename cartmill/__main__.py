"""Entry point for `python -m cartmill` and for spark-submit."""

import sys

from cartmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
