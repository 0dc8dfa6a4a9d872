"""``python -m adega``: see ``adega.cli``."""

import sys

from adega.cli import main

sys.exit(main())
