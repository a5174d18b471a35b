"""Entry point for `python -m wordcast` and `spark-submit`."""

import sys

from wordcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
