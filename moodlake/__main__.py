"""Entry point for `python -m moodlake` and for spark-submit."""

import sys

from moodlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
