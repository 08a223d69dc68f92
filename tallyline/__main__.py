"""CLI entry point. Run with ``python -m tallyline``, or pass this file to ``spark-submit``."""

import sys

from tallyline.cli import main

sys.exit(main())
