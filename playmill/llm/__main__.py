"""Entry point for ``python -m playmill.llm``."""

import sys

from playmill.cli import main
from playmill.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
