"""Entry point for ``python -m highground``."""

import sys

from highground.cli import main

if __name__ == "__main__":
    sys.exit(main())
