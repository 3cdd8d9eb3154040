"""Commands that populate and query a snapshot directory."""

import inspect

from pyspark.sql import SparkSession

from footfall.catalog import discover_snapshot_queries
from footfall.cli.commands import Argument, command, print_preview
from footfall.sources.lines import read_numbered_lines

QUERIES = discover_snapshot_queries()
SNAPSHOT = Argument("snapshot", "folder of Parquet tables")

# Source file column for each table of raw lines.
FILE_COLUMNS = {"access_lines": "log_file", "comment_lines": "src_file"}


@command(
    Argument("files", "folder of text files"),
    SNAPSHOT,
    Argument("table", "the table to create", choices=FILE_COLUMNS),
)
def pack(spark: SparkSession, files: str, snapshot: str, table: str) -> None:
    """Load a directory of log or JSON Lines files into a snapshot as a table of numbered lines."""
    lines = read_numbered_lines(spark, files, FILE_COLUMNS[table])
    lines.write.parquet(f"{snapshot}/{table}.parquet")


@command(
    SNAPSHOT,
    Argument("name", "one of the queries below", choices=QUERIES, metavar="name"),
    Argument("--output", "a new folder for the result, as Parquet"),
    epilog="\n".join(
        f"{name}\n    {inspect.getdoc(func)}" for name, func in QUERIES.items()
    ),
)
def query(spark: SparkSession, snapshot: str, name: str, output: str | None) -> None:
    """Run a named query against a snapshot, and print a preview or write the full result."""
    result_df = QUERIES[name](spark, snapshot)
    if output:
        result_df.write.parquet(output)
    else:
        print_preview(name, result_df)
