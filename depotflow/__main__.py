"""CLI entry point for `python -m depotflow`."""

from depotflow.cli import main

if __name__ == "__main__":
    main()
