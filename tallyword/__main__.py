"""CLI entry point for `python -m tallyword` and `spark-submit`."""

from tallyword.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
