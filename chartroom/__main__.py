"""Entry point for ``python -m chartroom`` and ``spark-submit``."""

import sys

from chartroom.cli import main

if __name__ == "__main__":
    sys.exit(main())
