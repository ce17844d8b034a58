"""CLI entry point for `python -m kerbstone`."""

import sys

from kerbstone.cli import main

sys.exit(main())
