"""CLI entry point for ``python -m tieout`` and ``spark-submit``."""

from tieout.cli import main

main()
