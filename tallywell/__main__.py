"""CLI entry point for `python -m tallywell` and `spark-submit`."""

import sys

from tallywell.cli import main

if __name__ == "__main__":
    sys.exit(main())
