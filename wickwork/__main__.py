"""Entry point for `python -m wickwork` and `spark-submit`."""

import sys

from wickwork.cli import main

if __name__ == "__main__":
    sys.exit(main())
