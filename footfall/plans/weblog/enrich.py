"""Enrich parsed log lines with visitor id, country, timestamp, browser and operating system."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import parse_log_time
from footfall.functions.web import VISITOR_KEY_FUNCTIONS
from footfall.operators.joins import lookup_join
from footfall.plans.weblog.dimensions import Dimensions, prepare_dimensions
from footfall.plans.weblog.lookups import Lookups
from footfall.session import cached_on_disk
from footfall.sources.access_log import parse_lines
from footfall.sources.scratch import Scratch
from footfall.sources.warehouse import Warehouse

REQUESTS_TABLE = "requests"

# A visitor is a distinct pair of client IP and user agent.
VISITOR_COLUMNS = ("ip1", "agent")

LOGGED_COLUMNS = ("endpoint", "referrer", "method", "response_code", "content_size")
PARSED_COLUMNS = (*VISITOR_COLUMNS, "datetime", *LOGGED_COLUMNS)
REQUEST_COLUMNS = (
    "user_id",
    "cca3",
    "datetime",
    "browser_family",
    "os_family",
    *LOGGED_COLUMNS,
)


def with_time(log: DataFrame) -> DataFrame:
    """Parse `datetime` to a timestamp, or null if it is invalid."""
    return log.withColumn("datetime", parse_log_time("datetime"))


def _user_id(visitor_key: str) -> Column:
    return VISITOR_KEY_FUNCTIONS[visitor_key](*map(F.col, VISITOR_COLUMNS))


def _with_visitor_and_time(log: DataFrame, visitor_key: str = "digest") -> DataFrame:
    return with_time(log).withColumn("user_id", _user_id(visitor_key))


def enrich_lines(
    lines: DataFrame, lookups: Lookups, keep_unknown: bool = False
) -> DataFrame:
    """Add the request columns to parseable log lines, in a single pass without a shuffle.

    Lines with an unknown country are dropped unless `keep_unknown`. Supports streaming input.
    """
    geolocated = lookups.located(parse_lines(lines, PARSED_COLUMNS), keep_unknown)
    return _with_visitor_and_time(lookups.with_families(geolocated))


def join_dimensions(
    log: DataFrame, visitor_counts: DataFrame, dimensions: Dimensions, lookups: Lookups
) -> DataFrame:
    """Add country, browser and OS to parsed lines, dropping those with an unknown country.

    `visitor_counts` holds each visitor's line `count`, used to find hot keys without another scan.
    User agents are always joined, so the rules run once per distinct agent. The range index does
    not grow with the log, so IPs only need a join when a geolocation service resolved them.
    """

    def join_dimension(df: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
        return lookup_join(
            df,
            dimension,
            join_key,
            counted_in=visitor_counts.groupBy(join_key).sum("count"),
        )

    if lookups.service:
        geolocated = join_dimension(
            log, dimensions.addresses.selectExpr("ip AS ip1", "cca3"), "ip1"
        )
    else:
        geolocated = lookups.located(log)
    return join_dimension(geolocated, dimensions.agents, "agent")


def count_clients(lines: DataFrame) -> DataFrame:
    """Count raw or parsed lines per visitor. Unmatched lines are grouped under null keys."""
    log = (
        parse_lines(lines, VISITOR_COLUMNS, keep_unmatched=True)
        if "line" in lines.columns
        else lines
    )
    return log.groupBy(*VISITOR_COLUMNS).count()


def build_requests(
    lines: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    visitor_key: str = "digest",
) -> DataFrame:
    """Overwrite the dimension tables and the `requests` table, and return the latter.

    Lines are read and parsed once, then cached compressed on executor disks while the dimension
    tables are built. `visitor_key` must be a key of `VISITOR_KEY_FUNCTIONS`.
    """
    parsed = parse_lines(lines, PARSED_COLUMNS, keep_unmatched=True).select(
        *PARSED_COLUMNS
    )
    with cached_on_disk(parsed) as log, Scratch(
        lines.sparkSession, "clients"
    ) as scratch:
        visitor_counts = scratch.table(count_clients(log))
        dimensions = prepare_dimensions(visitor_counts, lookups, warehouse)
        matched = log.where(F.col("ip1").isNotNull())
        enriched = join_dimensions(matched, visitor_counts, dimensions, lookups)
        requests = _with_visitor_and_time(enriched, visitor_key).select(
            *REQUEST_COLUMNS
        )
        return warehouse.replace(REQUESTS_TABLE, requests)


def key_collisions(
    visitors: DataFrame, requests: DataFrame, visitor_key: str
) -> DataFrame:
    """Add each visitor's `user_id` and the number of visitors and stored requests that share it.

    Each window partition has one row per colliding visitor, regardless of request volume.
    """
    keyed = visitors.withColumn("user_id", _user_id(visitor_key))
    collision_counts = keyed.withColumn(
        "key_visitors", F.count("*").over(Window.partitionBy("user_id"))
    )
    request_counts = requests.groupBy("user_id").agg(F.count("*").alias("key_requests"))
    return collision_counts.join(request_counts, "user_id")
