"""``python -m batchlens``: see :mod:`batchlens.cli`."""

import sys

from batchlens.cli import main

sys.exit(main())
