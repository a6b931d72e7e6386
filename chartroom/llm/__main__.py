"""Entry point for ``python -m chartroom.llm`` and ``spark-submit``."""

import sys

from chartroom.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
