"""Entry point for ``python -m deckwash`` and ``spark-submit``."""

import sys

from deckwash.cli import main

if __name__ == "__main__":
    sys.exit(main())
