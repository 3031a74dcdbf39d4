"""Entry point for ``python -m stayline`` and ``spark-submit``."""

import sys

from stayline.cli import main

if __name__ == "__main__":
    sys.exit(main())
