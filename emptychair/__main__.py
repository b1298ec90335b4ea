"""CLI entry point for ``python -m emptychair`` and ``spark-submit``."""

from emptychair.cli import main

if __name__ == "__main__":
    main()
