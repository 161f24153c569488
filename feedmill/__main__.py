"""CLI entry point for `python -m feedmill` and `spark-submit`."""

import sys

from feedmill.cli import main

sys.exit(main())
