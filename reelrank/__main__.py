"""CLI entry point for ``python -m reelrank`` and ``spark-submit``."""

import sys

from reelrank.cli import main

sys.exit(main())
