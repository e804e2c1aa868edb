"""Entry point for ``python -m ferryline`` and ``spark-submit``."""

import sys

from ferryline.cli.main import main

sys.exit(main())
