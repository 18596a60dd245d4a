"""CLI entry point for ``python -m seriesmill`` and ``spark-submit``."""

from seriesmill.cli import main

main()
