"""Entry point for `python -m barlytics` and `spark-submit`."""

import sys

from barlytics.cli import main

if __name__ == "__main__":
    sys.exit(main())
