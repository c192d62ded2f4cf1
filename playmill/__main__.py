"""Entry point for ``python -m playmill``."""

import sys

from playmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
