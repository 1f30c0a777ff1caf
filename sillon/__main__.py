"""Entry point for ``python -m sillon`` and for ``spark-submit``."""

from sillon.cli import main

main()
