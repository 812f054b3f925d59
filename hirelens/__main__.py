"""Entry point for `python -m hirelens` and for spark-submit."""

import sys

from hirelens.cli import main

sys.exit(main())
