"""Entry point for ``python -m roadgauge`` and for ``spark-submit``."""

import sys

from roadgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
