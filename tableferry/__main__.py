"""Entry point for ``python -m tableferry``."""

import sys

from tableferry.cli import main

if __name__ == "__main__":
    sys.exit(main())
