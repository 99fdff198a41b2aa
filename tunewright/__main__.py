"""CLI entry point for ``python -m tunewright`` and ``spark-submit``."""

from tunewright.cli import main

if __name__ == "__main__":
    main()
