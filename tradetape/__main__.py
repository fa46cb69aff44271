"""CLI entry point for ``python -m tradetape`` and ``spark-submit``."""

from tradetape.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
