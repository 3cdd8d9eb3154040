"""Web log jobs and reports. Each one runs against a snapshot folder."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.weblog import (
    dimensions,
    enrich,
    estimates,
    journeys,
    quality,
    reports,
)
from footfall.plans.weblog.crawlers import predict_crawler_probabilities
from footfall.plans.weblog.enrich import VISITOR_COLUMNS
from footfall.plans.weblog.lookups import Lookups
from footfall.plans.weblog.sql_functions import register_log_functions
from footfall.session import cached
from footfall.sources.access_log import SHORT_FORMAT, parse_lines, register_access_log
from footfall.sources.countries import register_countries
from footfall.sources.lines import read_lines
from footfall.sources.scratch import Scratch
from footfall.sources.snapshot import Snapshot


class _WeblogTables:
    """A snapshot's log lines and lookups, plus the base DataFrames shared across queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.snapshot = Snapshot(spark, folder)
        self.lines = self.snapshot.lines("access_lines")
        self.lookups = Lookups.of(self.snapshot)

    @contextmanager
    def as_files(self) -> Iterator[tuple[DataFrame, Lookups]]:
        """Yield the lines and lookups, reading the log and country codes from text files."""
        spark = self.snapshot.spark
        unpack = self.snapshot.unpack_lines
        with Scratch(spark, "site") as scratch:
            countries = register_countries(spark, unpack("country_lines"))
            lines = read_lines(spark, unpack("access_lines", scratch))
            yield lines, replace(self.lookups, country_codes=countries)

    def located(self, *columns: str) -> DataFrame:
        return self.lookups.located(parse_lines(self.lines, columns))

    def views(self) -> DataFrame:
        return self.lookups.located(journeys.parse_page_views(self.lines))

    def visitors(self) -> DataFrame:
        """Return one row per geolocated visitor, aggregating first so each is looked up once."""
        per_visitor = parse_lines(self.lines, VISITOR_COLUMNS).groupBy(*VISITOR_COLUMNS)
        return self.lookups.located(per_visitor.agg(F.count("*").alias("events")))

    def classified_visitors(self) -> DataFrame:
        return self.lookups.with_families(self.visitors())

    def address_codes(self) -> DataFrame:
        addresses = dimensions.distinct_addresses(parse_lines(self.lines, ["ip1"]))
        return self.lookups.address_codes(addresses)

    def agents(self) -> DataFrame:
        return dimensions.distinct_agents(
            parse_lines(self.lines, ["agent"], keep_unmatched=True)
        )


def _load_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).lines("access_lines")


def _union_by_name(tables: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def access_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the log files into a typed 16-column table with one row per line."""
    return register_access_log(
        spark, Snapshot(spark, folder).unpack_lines("access_lines")
    )


def access_log_short_format(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the lines that are in Common Log Format."""
    log = parse_lines(_load_access_lines(spark, folder), line_format=SHORT_FORMAT)
    return enrich.with_time(log).select("line_id", *SHORT_FORMAT.columns)


def access_log_preview(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Parse only the first `count` lines, in arrival order."""
    columns = [
        "ip_address",
        "datetime",
        "method",
        "endpoint",
        "protocol",
        "response_code",
        "agent",
    ]
    first_lines = (
        Snapshot(spark, folder).table("access_lines").orderBy("line_id").limit(count)
    )
    return parse_lines(first_lines, columns, keep_unmatched=True).select(
        "line_id", *columns
    )


def access_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that fail validation, each with its quarantine reason."""
    snapshot = Snapshot(spark, folder)
    _, quarantined = quality.validate_and_quarantine(
        snapshot.lines("access_lines"), snapshot.work_path("screened")
    )
    return quarantined


def country_code_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the country file as a table of names and codes."""
    return register_countries(
        spark, Snapshot(spark, folder).unpack_lines("country_lines")
    )


def distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct client IPs."""
    return dimensions.distinct_addresses(
        parse_lines(_load_access_lines(spark, folder), ["ip1"])
    )


def distinct_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct user agents, including a null if any line fails to parse."""
    return _WeblogTables(spark, folder).agents()


def ip_country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client IP with its two-letter country code, or null if unknown."""
    return _WeblogTables(spark, folder).address_codes()


def ip_country_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the client IPs that match a country, with the country's codes and name."""
    weblog = _WeblogTables(spark, folder)
    return dimensions.address_countries(weblog.address_codes(), weblog.lookups)


def agent_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user agent with its browser and OS family."""
    weblog = _WeblogTables(spark, folder)
    return weblog.lookups.with_families(weblog.agents())


def agents_per_browser(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct user agents per browser family."""
    return dimensions.agents_per_browser(agent_dimension(spark, folder))


def weblog_prepare_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the IP and user agent dimension tables from text files and return their union."""
    weblog = _WeblogTables(spark, folder)
    with weblog.as_files() as (lines, lookups):
        log = parse_lines(lines, VISITOR_COLUMNS, keep_unmatched=True)
        with cached(log.select(*VISITOR_COLUMNS).distinct()) as clients:
            dim_tables = dimensions.prepare_dimensions(
                clients, lookups, weblog.snapshot.warehouse
            )
    return _union_by_name(
        [
            table.select(F.lit(key).alias("dimension"), "*").withColumnRenamed(
                key, "member"
            )
            for key, table in (
                ("ip", dim_tables.addresses),
                ("agent", dim_tables.agents),
            )
        ]
    )


def weblog_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched requests table from text files and return it."""
    weblog = _WeblogTables(spark, folder)
    with weblog.as_files() as (lines, lookups):
        return enrich.build_requests(lines, lookups, weblog.snapshot.warehouse)


def visitor_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's 32-bit hash key in the requests table, with collision counts."""
    weblog = _WeblogTables(spark, folder)
    requests = enrich.build_requests(
        weblog.lines, weblog.lookups, weblog.snapshot.warehouse, "hash"
    )
    return enrich.key_collisions(weblog.visitors(), requests, "hash").selectExpr(
        *VISITOR_COLUMNS,
        "user_id",
        "events AS requests",
        "key_visitors",
        "key_requests"
    )


def weblog_enrich_keep_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich all parsed lines, including those with an unknown country."""
    weblog = _WeblogTables(spark, folder)
    requests = enrich.enrich_lines(weblog.lines, weblog.lookups, keep_unknown=True)
    detail_columns = ["datetime", "browser_family", "os_family", *enrich.LOGGED_COLUMNS]
    return requests.select("line_id", "user_id", "cca2", "cca3", "cn", *detail_columns)


def weblog_enrich_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines dropped at each enrichment stage, per log file."""
    weblog = _WeblogTables(spark, folder)
    return quality.enrichment_coverage(weblog.lines, weblog.lookups)


def weblog_sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each line's country code, browser and OS families, and timestamp with SQL UDFs."""
    weblog = _WeblogTables(spark, folder)
    register_log_functions(weblog.lookups)
    return spark.sql(
        """
        SELECT line_id, ip_country(ip1) AS cca2, browser_family(agent) AS browser_family,
               os_family(agent) AS os_family, log_time(datetime) AS datetime
        FROM {log}
        """,
        log=parse_lines(
            weblog.lines, [*VISITOR_COLUMNS, "datetime"], keep_unmatched=True
        ),
    )


def browser_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 browsers by visitor count."""
    return reports.top_families(
        _WeblogTables(spark, folder).classified_visitors(), "browser_family"
    )


def os_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 operating systems by visitor count."""
    return reports.top_families(
        _WeblogTables(spark, folder).classified_visitors(), "os_family"
    )


def os_usage_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the top 100 operating systems by visitor count to a CSV table and read it back."""
    weblog = _WeblogTables(spark, folder)
    return reports.export_os_usage(
        weblog.classified_visitors(), weblog.snapshot.warehouse
    )


def users_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact visitor count per country."""
    return reports.users_per_country(_WeblogTables(spark, folder).visitors())


def audience_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count visitors and requests by country, browser and OS, with all subtotals."""
    return reports.audience_cube(_WeblogTables(spark, folder).classified_visitors())


def events_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per hour of day."""
    log = _WeblogTables(spark, folder).located("ip1", "datetime")
    return reports.events_per_hour(enrich.with_time(log))


def referrer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests and visitors per referrer host."""
    weblog = _WeblogTables(spark, folder)
    return reports.referrer_hosts(
        parse_lines(weblog.lines, [*VISITOR_COLUMNS, "referrer"]), weblog.lookups
    )


def endpoint_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return traffic, error and latency metrics per endpoint."""
    columns = ["endpoint", "method", "response_code", "content_size", "duration"]
    return reports.endpoint_traffic(
        parse_lines(_load_access_lines(spark, folder), columns)
    )


def error_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours with an anomalously high server error count."""
    log = parse_lines(_load_access_lines(spark, folder), ["datetime", "response_code"])
    return reports.error_spikes(enrich.with_time(log))


def weblog_visitor_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four reports from text files and union them as (report, label, users, events)."""
    weblog = _WeblogTables(spark, folder)
    with weblog.as_files() as (lines, lookups):
        results = reports.run_reports(lines, lookups, weblog.snapshot.warehouse)
    labelled_reports = [
        df.withColumns({"report": F.lit(name), "label": df[0].cast("string")})
        for name, df in results.items()
    ]
    return _union_by_name(labelled_reports).select("report", "label", "users", "events")


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions of visitors with a known country."""
    weblog = _WeblogTables(spark, folder)
    sessions = journeys.describe_sessions(journeys.parse_page_views(weblog.lines))
    return weblog.lookups.located(sessions).select(*sessions.columns, "cca3")


def session_quality_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compute session length and bounce rate per country and browser."""
    weblog = _WeblogTables(spark, folder)
    sessions = journeys.count_sessions(journeys.parse_page_views(weblog.lines))
    return journeys.session_quality(sessions, weblog.lookups)


def landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute session count, bounce rate and average requests per landing page."""
    return journeys.landing_pages(visitor_sessions(spark, folder))


def crawler_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Flag likely crawlers by request rate or active hours, adding the reported browser and OS."""
    weblog = _WeblogTables(spark, folder)
    return weblog.lookups.with_families(
        journeys.flag_suspected_crawlers(journeys.parse_page_views(weblog.lines))
    )


def crawler_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Predict crawler probability for visitors in either log, using staff reviews as labels."""
    snapshot = Snapshot(spark, folder)
    lines = snapshot.lines("access_lines").union(snapshot.lines("portal_lines"))
    return predict_crawler_probabilities(
        journeys.parse_page_views(lines), snapshot.table("visitor_reviews")
    )


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return journeys.page_transitions(_WeblogTables(spark, folder).views())


def visitor_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count visitors at each step of the conversion funnel: blog, product, signup."""
    return journeys.funnel(journeys.parse_page_views(_load_access_lines(spark, folder)))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each weekly cohort of new visitors."""
    weblog = _WeblogTables(spark, folder)
    active_weeks = journeys.active_weeks(journeys.parse_page_views(weblog.lines))
    return journeys.weekly_retention(weblog.lookups.located(active_weeks))


def users_per_country_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate visitor count per country."""
    return estimates.users_per_country(
        _WeblogTables(spark, folder).located(*VISITOR_COLUMNS)
    )


def visitor_rollup_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and rolling seven-day visitor counts from stored daily summaries."""
    weblog = _WeblogTables(spark, folder)
    summaries = estimates.daily_summaries(weblog.views())
    return estimates.rolling_users(
        weblog.snapshot.warehouse.replace("daily_visitors", summaries)
    )


def heavy_addresses_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy-hitter IPs, each accounting for at least 0.1% of all requests."""
    return estimates.heavy_hitter_addresses(
        parse_lines(_load_access_lines(spark, folder), ["ip1"])
    )
