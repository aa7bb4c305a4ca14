"""CLI entry point for ``python -m paystrata`` and ``spark-submit paystrata/__main__.py``."""

import sys

from paystrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
