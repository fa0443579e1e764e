"""Entry point for ``python -m eventlake`` and for ``spark-submit``."""

import sys

from eventlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
