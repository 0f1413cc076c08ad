"""CLI entry point for ``python -m ordermill``."""

from ordermill.cli import main

main()
