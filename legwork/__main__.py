"""CLI entry point for ``python -m legwork`` and ``spark-submit``."""

import sys

from legwork.cli import main

sys.exit(main())
