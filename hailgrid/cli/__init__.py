"""Aggregate ride-hailing demand and supply by map cell, time bucket and vehicle model."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from hailgrid.cli.arguments import summary
from hailgrid.cli.commands import COMMANDS


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hailgrid").setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.command(args)
    except ValueError as error:
        parser.exit(2, f"hailgrid: {error}\n")
    if result is not None and args.show:
        result.show(args.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hailgrid", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print, or 0"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_groups in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=summary(command),
            description=inspect.getdoc(command),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser
