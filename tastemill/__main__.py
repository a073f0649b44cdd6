"""CLI entry point for ``python -m tastemill``."""

from tastemill.cli import main

main()
