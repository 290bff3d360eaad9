"""CLI entry point for ``python -m edgewise`` and ``spark-submit``."""

from edgewise.cli import main

main()
