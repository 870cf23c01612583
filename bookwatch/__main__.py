"""CLI entry point for `python -m bookwatch` and `spark-submit`."""

import sys

from bookwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
