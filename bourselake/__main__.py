"""CLI entry point for `python -m bourselake` and `spark-submit`."""

from bourselake.cli.arguments import main

if __name__ == "__main__":
    main()
