"""CLI entry point for ``python -m candlemill`` and ``spark-submit``."""

import sys

from candlemill.cli import main

sys.exit(main())
