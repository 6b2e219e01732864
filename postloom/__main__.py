"""Entry point for ``python -m postloom`` and ``spark-submit``."""

import sys

from postloom.cli import main

sys.exit(main())
