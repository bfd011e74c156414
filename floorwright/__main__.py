"""Entry point for ``python -m floorwright`` and ``spark-submit``."""

import sys

from floorwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
