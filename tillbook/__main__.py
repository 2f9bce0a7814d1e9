"""Run with `python -m tillbook`, or pass this file to `spark-submit`."""

import sys

from tillbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
