"""CLI entry point for ``python -m visitcast`` and ``spark-submit``."""

from visitcast.cli import main

main()
