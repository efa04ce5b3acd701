"""CLI entry point for ``python -m bindery`` and ``spark-submit``."""

from bindery.cli import main

if __name__ == "__main__":
    main()
