"""Entry point for ``python -m flagfall`` and ``spark-submit flagfall/__main__.py``."""

import sys

from flagfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
