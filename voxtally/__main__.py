"""Entry point for ``python -m voxtally`` and ``spark-submit``."""

import sys

from voxtally.cli import main

sys.exit(main())
