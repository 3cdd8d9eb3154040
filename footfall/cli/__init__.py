"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from footfall.cli import archives, comments, feeds, snapshots, weblog
from footfall.cli.commands import Command
from footfall.session import get_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="footfall", description="Jobs for comments, web logs and feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (archives, comments, weblog, feeds, snapshots):
        for member in vars(module).values():
            if isinstance(member, Command):
                member.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    job = options.pop("job")
    job(get_session(), **options)
