"""Entry point for ``python -m laytime`` and ``spark-submit``."""

from laytime.cli import main

main()
