"""CLI entry point. Run with `python -m carelake`, or pass this file to spark-submit."""

import sys

from carelake.cli import main

sys.exit(main())
