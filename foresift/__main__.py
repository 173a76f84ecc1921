"""CLI entry point for ``python -m foresift`` and ``spark-submit``."""

from foresift.cli import main

if __name__ == "__main__":
    main()
