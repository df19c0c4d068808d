"""Entry point for ``python -m boxsift`` and ``spark-submit``."""

import sys

from boxsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
