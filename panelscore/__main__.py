"""CLI entry point for ``python -m panelscore`` and ``spark-submit``."""

from panelscore.cli import main

if __name__ == "__main__":
    main()
