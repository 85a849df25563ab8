"""CLI entry point: ``python -m airlattice --help``."""

from airlattice.cli import main

if __name__ == "__main__":
    main()
