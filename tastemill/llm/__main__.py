"""Entry point for ``python -m tastemill.llm`` and ``spark-submit``."""

from tastemill.llm.cli import main

main()
