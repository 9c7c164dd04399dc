"""CLI entry point for `python -m coachlake` and `spark-submit`."""

from coachlake.cli import main

if __name__ == "__main__":
    main()
