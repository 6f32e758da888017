"""CLI entry point for ``python -m tillvoice`` and spark-submit."""

from tillvoice.cli import main

main()
