"""CLI entry point for ``python -m pixloom`` and ``spark-submit``."""

from pixloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
