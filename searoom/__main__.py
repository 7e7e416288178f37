"""Entry point for ``python -m searoom`` and for ``spark-submit``."""

import sys

from searoom.cli import main

if __name__ == "__main__":
    sys.exit(main())
