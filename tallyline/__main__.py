"""CLI entry point for `python -m tallyline` and spark-submit."""

from tallyline.cli import main

main()
