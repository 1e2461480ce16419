"""CLI entry point for ``python -m calltally`` and ``spark-submit``."""

import sys

from calltally.cli import main

sys.exit(main())
