"""CLI entry point for ``python -m marketsift`` and ``spark-submit``."""

from marketsift.cli import main

if __name__ == "__main__":
    main()
