"""CLI entry point for ``python -m careloom`` and ``spark-submit``."""

from careloom.cli import main

if __name__ == "__main__":
    main()
