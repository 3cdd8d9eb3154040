"""Parse web server access logs into typed columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.evaluation import evaluate_once
from footfall.sources.lines import read_lines


@dataclass(frozen=True)
class LineFormat:
    """A regex that matches a whole line, with the column name and type of each capture group.

    `shortcut` is an optional fast-path regex that is tried first. It must match only lines
    that `pattern` matches, and capture the same groups.
    """

    pattern: str
    columns: Mapping[str, str]
    shortcut: str | None = None


# Common Log Format, which ends after the response size.
SHORT_FORMAT = LineFormat(
    pattern=r'(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)',
    columns={
        "ip_address": "string",
        "client_identd": "string",
        "user_id": "string",
        "datetime": "string",
        "method": "string",
        "endpoint": "string",
        "protocol": "string",
        "response_code": "int",
        "content_size": "bigint",
    },
)

# The format logged by servers behind the proxies. It has two spaces after the timestamp and ends
# with the chain of forwarded IPs, starting with the client IP.
FULL_PATTERN = (
    r'(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\]  "(\S+) (\S+) (\S+)" (\d{3}) (\d+) '
    r'"(.*)" "(.*)" (\S+) "(\S+), (\S+), (\S+), (\S+)"'
)
FULL_FORMAT = LineFormat(
    pattern=FULL_PATTERN,
    columns={
        **SHORT_FORMAT.columns,
        "referrer": "string",
        "agent": "string",
        "duration": "string",
        "ip1": "string",
        "ip2": "string",
        "ip3": "string",
        "ip4": "string",
    },
    # Referrers and user agents rarely contain quotes. Excluding quotes avoids regex backtracking,
    # which halves the parse time per line.
    shortcut=FULL_PATTERN.replace("(.*)", '([^"]*)'),
)


def parse_lines(
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    line_format: LineFormat = FULL_FORMAT,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Parse each fully matching `line`, adding the format's columns or only those in `columns`.

    Unmatched lines are dropped, or kept with nulls if `keep_unmatched` is set. Numbers that
    overflow their type become null. To extract all capture groups in a single match, each line is
    rewritten as its newline-prefixed groups, which is safe because a line cannot contain a newline.
    """
    column_names = list(columns or line_format.columns)
    group_indexes = {name: index for index, name in enumerate(line_format.columns, 1)}
    replacement = "".join(f"\n${group_indexes[name]}" for name in column_names)
    text = F.col("line")
    for pattern in filter(None, (line_format.shortcut, line_format.pattern)):
        text = F.regexp_replace(text, rf"\A(?!\n)(?s:{pattern})\z", replacement)
    parsed = lines.withColumn("_groups", evaluate_once(F.split(text, "\n")))
    if not keep_unmatched:
        parsed = parsed.where(F.size("_groups") > 1)
    column_exprs = [
        f"try_cast(get(_groups, {index}) AS {line_format.columns[name]}) AS `{name}`"
        for index, name in enumerate(column_names, 1)
    ]
    return parsed.selectExpr("*", *column_exprs).drop("_groups")


def register_access_log(
    spark: SparkSession,
    folder: str,
    view_name: str = "access_log",
    line_format: LineFormat = FULL_FORMAT,
) -> DataFrame:
    """Register a folder of log files as a temp view. Unmatched lines become all-null rows.

    No data is materialized: the view parses the files on every read.
    """
    log = parse_lines(
        read_lines(spark, folder), line_format=line_format, keep_unmatched=True
    )
    log.drop("line").createOrReplaceTempView(view_name)
    return spark.table(view_name)
