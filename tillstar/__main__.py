"""The entry point for ``python -m tillstar`` and for ``spark-submit``."""

import sys

from tillstar.cli import main

sys.exit(main())
