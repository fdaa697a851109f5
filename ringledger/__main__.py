"""Entry point for ``python -m ringledger`` and for ``spark-submit``."""

import sys

from ringledger.cli import main

sys.exit(main())
