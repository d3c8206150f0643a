"""CLI entry point for ``python -m slotgrid`` and ``spark-submit slotgrid/__main__.py``."""

import sys

from slotgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
