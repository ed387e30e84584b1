"""CLI entry point for ``python -m rigwatch`` and ``spark-submit``."""

from rigwatch.cli import main

main()
