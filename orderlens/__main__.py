"""CLI entry point for ``python -m orderlens`` and ``spark-submit``."""

from orderlens.cli import main

if __name__ == "__main__":
    main()
