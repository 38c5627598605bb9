"""CLI entry point for ``python -m partpulse`` and spark-submit."""

from partpulse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
