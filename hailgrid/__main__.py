"""CLI entry point. Run `python -m hailgrid`, or pass this file to spark-submit."""

from hailgrid.cli import main

if __name__ == "__main__":
    main()
