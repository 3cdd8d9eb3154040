"""Exact visitor and traffic reports.

Each visitor has one country, browser and operating system, so the visitor reports start from a
table with one row per visitor and their `events` count. Row counts over that table are exact
distinct counts. Building it avoids skew: partial aggregation reduces a crawler to one row per task.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import HOUR_SECONDS, utc_hour
from footfall.functions.web import parse_duration_seconds, extract_host, extract_path
from footfall.operators.ranking import top_n_rows
from footfall.plans.weblog.enrich import REQUESTS_TABLE, VISITOR_COLUMNS, build_requests
from footfall.plans.weblog.lookups import Lookups
from footfall.session import cached, side_by_side
from footfall.sources.warehouse import Warehouse

# Top-N limits for the reports and the export, and the export's table name and schema.
TOP_FAMILIES = 10
EXPORTED_FAMILIES = 100
EXPORT_TABLE = "os_usage_export"
EXPORT_SCHEMA = "os_family string, users int"

# Z-score threshold for an hourly error spike, measured against the trailing week.
SPIKE_Z = 3.5
BASELINE_HOURS = 7 * 24


def count_users_and_events(visitors: DataFrame, *group_columns: str) -> DataFrame:
    """Count users and sum events for each group of visitors."""
    return visitors.groupBy(*group_columns).agg(
        F.count("*").alias("users"), F.sum("events").alias("events")
    )


def top_families(
    visitors: DataFrame, family_column: str, count: int = TOP_FAMILIES
) -> DataFrame:
    """Return the top browser or OS families by user count, breaking ties by ascending name."""
    return top_n_rows(
        count_users_and_events(visitors, family_column),
        [F.desc("users"), family_column],
        count,
    )


def users_per_country(visitors: DataFrame) -> DataFrame:
    return count_users_and_events(visitors, "cca3").select("cca3", "users")


def export_os_usage(
    visitors: DataFrame, warehouse: Warehouse, count: int = EXPORTED_FAMILIES
) -> DataFrame:
    """Overwrite the CSV table of top operating systems by user count and return it."""
    usage = top_families(visitors, "os_family", count).select("os_family", "users")
    return warehouse.export_csv(EXPORT_TABLE, usage, EXPORT_SCHEMA)


def audience_cube(visitors: DataFrame) -> DataFrame:
    """Count users and events by country, browser and OS, with all subtotals.

    `rolled_up` is the grouping ID, a bitmask of the aggregated dimensions: 4 for country, 2 for
    browser and 1 for OS. User counts are additive across the finest-grained groups, so the cube's
    eightfold expansion applies to pre-aggregated rows rather than to individual visitors.
    """
    dimensions = ("cca3", "browser_family", "os_family")
    return (
        count_users_and_events(visitors, *dimensions)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("users").alias("users"),
            F.sum("events").alias("events"),
        )
        .select("rolled_up", *dimensions, "users", "events")
    )


def events_per_hour(requests: DataFrame) -> DataFrame:
    """Count requests per UTC hour of day, sorted by ascending hour with nulls first."""
    hour = utc_hour(F.unix_seconds("datetime")).alias("hour")
    return requests.groupBy(hour).agg(F.count("*").alias("events")).orderBy("hour")


def referrer_hosts(log: DataFrame, lookups: Lookups) -> DataFrame:
    """Count requests and distinct visitors per referrer host; null means no referring site."""
    per_visitor = log.groupBy(
        extract_host(F.col("referrer")).alias("host"), *VISITOR_COLUMNS
    )
    visits = lookups.located(per_visitor.agg(F.count("*").alias("events")))
    return count_users_and_events(visits, "host").select(
        "host", F.col("events").alias("requests"), "users"
    )


def _is_server_error() -> Column:
    return F.col("response_code").between(500, 599)


def endpoint_traffic(log: DataFrame) -> DataFrame:
    """Aggregate requests, errors, bytes and mean response time per path and method."""
    with_duration = log.withColumn("seconds", parse_duration_seconds(F.col("duration")))
    return with_duration.groupBy(
        extract_path(F.col("endpoint")).alias("path"), "method"
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("response_code").between(400, 499)).alias("client_errors"),
        F.count_if(_is_server_error()).alias("server_errors"),
        F.try_sum("content_size").alias("bytes"),
        F.avg("seconds").alias("avg_seconds"),
    )


def error_spikes(
    log: DataFrame, min_z_score: float = SPIKE_Z, baseline_hours: int = BASELINE_HOURS
) -> DataFrame:
    """Return the hourly windows whose server error rate spikes above the trailing baseline.

    `z_score` is the excess over the expected error count, in binomial standard deviations. The
    baseline rate covers the preceding `baseline_hours` and uses Laplace smoothing (one extra error
    and one extra success), so it stays nonzero after an error-free week.
    """
    hourly = (
        log.groupBy(F.floor(F.unix_seconds("datetime") / HOUR_SECONDS).alias("hour"))
        .agg(
            F.count("*").alias("served"), F.count_if(_is_server_error()).alias("failed")
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(baseline_hours))))
    )
    return (
        hourly.groupBy(
            F.expr(f"timestamp_seconds((hour + age) * {HOUR_SECONDS}) AS window_start")
        )
        .agg(
            F.expr("sum(served) FILTER (WHERE age = 0) AS requests"),
            F.expr("sum(failed) FILTER (WHERE age = 0) AS server_errors"),
            F.expr("sum(failed) FILTER (WHERE age > 0) + 1 AS earlier_errors"),
            F.expr("sum(served) FILTER (WHERE age > 0) + 2 AS earlier_requests"),
        )
        .selectExpr(
            "window_start",
            "requests",
            "server_errors",
            "requests * earlier_errors / earlier_requests AS expected",
            "(server_errors - expected) / sqrt(expected * (1 - expected / requests)) AS z_score",
        )
        .where(F.isnotnull("window_start") & (F.col("z_score") >= min_z_score))
    )


def run_reports(
    lines: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    visitor_key: str = "digest",
) -> dict[str, DataFrame]:
    """Run the full pipeline: rebuild the tables, export the CSV and return four reports by name.

    Each report is written to the table `<name>_report` while the requests are still cached.
    """
    build_requests(lines, lookups, warehouse, visitor_key)
    with warehouse.cached(REQUESTS_TABLE) as requests:
        per_visitor = requests.groupBy("user_id", "cca3", "browser_family", "os_family")
        with cached(per_visitor.agg(F.count("*").alias("events"))) as visitors:
            # Run the export first to materialize both caches. Concurrent jobs on a cold cache
            # would each try to populate it, on whichever executors are free.
            export_os_usage(visitors, warehouse)
            reports = {
                "browser": top_families(visitors, "browser_family"),
                "hour": events_per_hour(requests),
                "os": top_families(visitors, "os_family").drop("events"),
                "country": users_per_country(visitors),
            }
            report_tables = side_by_side(
                warehouse.spark,
                *(
                    partial(warehouse.replace, f"{name}_report", reports[name])
                    for name in reports
                ),
            )
    return dict(zip(reports, report_tables))
