"""Helpers for defining CLI subcommands and printing their results."""

from argparse import RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.session import cached

PREVIEW_ROWS = 200


class Argument:
    """An argument specification for `ArgumentParser.add_argument`."""

    def __init__(self, name: str, description: str, **options):
        self.name = name
        self.options = {"help": description, **options}


@dataclass(frozen=True)
class Command:
    """A job called with the session and keyword arguments. Its docstring is the help text."""

    job: Callable[..., None]
    arguments: Sequence[Argument]
    one_of: Sequence[Argument] = ()
    epilog: str | None = None

    def add_to(self, subparsers) -> None:
        parser = subparsers.add_parser(
            self.job.__name__.replace("_", "-"),
            help=self.job.__doc__,
            description=self.job.__doc__,
            epilog=self.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        parser.set_defaults(job=self.job)
        for argument in self.arguments:
            parser.add_argument(argument.name, **argument.options)
        if self.one_of:
            exclusive_group = parser.add_mutually_exclusive_group(required=True)
            for argument in self.one_of:
                exclusive_group.add_argument(argument.name, **argument.options)


def command(
    *arguments: Argument, **options
) -> Callable[[Callable[..., None]], Command]:
    """Return a decorator that wraps a job function in a `Command`."""
    return lambda job: Command(job, arguments, **options)


def show(reports: Mapping[str, DataFrame]) -> None:
    """Print all rows of each report without truncation."""
    for name, df in reports.items():
        with cached(df):
            print(name)
            df.show(df.count(), truncate=False)


def print_preview(name: str, df: DataFrame) -> None:
    """Print the first `PREVIEW_ROWS` rows of a potentially large result."""
    print(name)
    df.show(PREVIEW_ROWS, truncate=False)


ALL_FIELDS_OPTION = Argument(
    "--all-fields", "keep all fields and infer the schema", action="store_true"
)
WAREHOUSE_ARGUMENTS = (
    Argument("warehouse", "folder for the named tables"),
    Argument("--database", "catalog database for these tables"),
)
STREAMING_OPTIONS = (
    Argument(
        "--every",
        "keep running at an interval such as '1 minute'; default: catch up once",
    ),
    Argument("--restarts", "how often to resume after a failure", type=int, default=0),
)
