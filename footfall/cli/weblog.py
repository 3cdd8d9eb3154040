"""Commands for web-server logs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from footfall.cli.commands import (
    STREAMING_OPTIONS,
    WAREHOUSE_ARGUMENTS,
    Argument,
    command,
    show,
)
from footfall.functions.web import VISITOR_KEY_FUNCTIONS
from footfall.plans.weblog import quality, reports
from footfall.plans.weblog.crawlers import predict_crawler_probabilities
from footfall.plans.weblog.journeys import parse_page_views
from footfall.plans.weblog.lookups import Lookups
from footfall.plans.weblog.service import LocationService, CachedGeolocationService
from footfall.sources.countries import register_countries
from footfall.sources.lines import read_lines
from footfall.sources.listing import relative_path
from footfall.sources.storage import overwrite_parquet
from footfall.sources.warehouse import Warehouse
from footfall.streaming.jobs import Jobs, run_with_restarts
from footfall.streaming.weblog import (
    CountryTraffic,
    DailyRequests,
    AddressDimension,
    LiveSessions,
    GeolocatedAddresses,
)

LOGS = Argument("logs", "folder of log files")
COUNTRIES = Argument("--countries", "CSV of name, cca2 and cca3", required=True)
RULES = Argument(
    "--rules", "Parquet of rule_id, kind, regex and family_name; default: built in"
)
RANGES_HELP = "Parquet of ip_start, ip_end and cca2"
SERVICE_HELP = "URL of a location service, with {ip} in place of the address"


def _load_lookups(
    spark: SparkSession,
    ranges: str | None,
    countries: str,
    rules: str | None,
    service: CachedGeolocationService | None = None,
) -> Lookups:
    return Lookups(
        spark.read.parquet(ranges) if ranges else None,
        register_countries(spark, countries),
        spark.read.parquet(rules) if rules else None,
        service,
    )


def _open_location_cache(
    spark: SparkSession, root: str, url: str
) -> CachedGeolocationService:
    return CachedGeolocationService(spark, root, LocationService.at(url))


@command(LOGS, Argument("output", "folder for the accepted and the quarantined lines"))
def screen_log(spark: SparkSession, logs: str, output: str) -> None:
    """Parse valid log lines into a table, and quarantine invalid lines with a rejection reason."""
    lines = read_lines(spark, logs).withColumn("log_file", relative_path(spark, logs))
    _, quarantined_df = quality.validate_and_quarantine(lines, output)
    show({"quarantined": quarantined_df.groupBy("reason").count()})


@command(
    LOGS,
    *WAREHOUSE_ARGUMENTS,
    COUNTRIES,
    RULES,
    Argument(
        "--visitor-key",
        "of 128 bits, or of 32",
        choices=VISITOR_KEY_FUNCTIONS,
        default="digest",
    ),
    one_of=[Argument("--ranges", RANGES_HELP), Argument("--service", SERVICE_HELP)],
)
def log_reports(
    spark: SparkSession,
    logs: str,
    warehouse: str,
    database: str | None,
    service: str | None,
    visitor_key: str,
    **sources: str | None,
) -> None:
    """Rebuild the request and lookup tables, export the CSV and print the visitor reports."""
    tables = Warehouse(spark, warehouse, database)
    geo_cache = (
        _open_location_cache(spark, tables.path("service_answers"), service)
        if service
        else None
    )
    lookups = _load_lookups(spark, service=geo_cache, **sources)
    show(reports.run_reports(read_lines(spark, logs), lookups, tables, visitor_key))


@command(
    LOGS,
    Argument("reviews", "Parquet of review_id, ip1, agent and judged_as"),
    Argument("output", "folder for a row per visitor"),
)
def find_crawlers(spark: SparkSession, logs: str, reviews: str, output: str) -> None:
    """Train a classifier on reviewed visitors and predict each visitor's crawler probability."""
    predictions = predict_crawler_probabilities(
        parse_page_views(read_lines(spark, logs)), spark.read.parquet(reviews)
    )
    holdout_df = overwrite_parquet(predictions, output).where(
        "held_out AND verdict IS NOT NULL"
    )
    predicted_label = F.expr("IF(probability >= 0.5, 'crawler', 'person') AS predicted")
    show({"held-out visitors": holdout_df.groupBy("verdict", predicted_label).count()})


@command(
    LOGS, Argument("service", SERVICE_HELP), Argument("output", "folder for the tables")
)
def locate_log(spark: SparkSession, logs: str, service: str, output: str) -> None:
    """Load new log files and query a geolocation service for IPs with no cached response."""
    geo_cache = _open_location_cache(spark, f"{output}/service_answers", service)
    addresses = GeolocatedAddresses(f"{output}/sightings", geo_cache)
    addresses.load(logs)
    show({"addresses": addresses.read().groupBy("status").count()})


@command(
    LOGS,
    Argument("output", "folder for the tables"),
    Argument("--ranges", RANGES_HELP, required=True),
    COUNTRIES,
    RULES,
    *STREAMING_OPTIONS,
)
def follow_log(
    spark: SparkSession,
    logs: str,
    output: str,
    every: str | None,
    restarts: int,
    **sources,
) -> None:
    """Update the requests, addresses, traffic and sessions tables as logs arrive."""
    lookups = _load_lookups(spark, **sources)

    def start_queries() -> Jobs:
        return [
            DailyRequests(spark, f"{output}/requests").start(logs, lookups, every),
            AddressDimension(spark, f"{output}/addresses").start(logs, lookups, every),
            CountryTraffic(spark, f"{output}/traffic").start(logs, lookups, every),
            LiveSessions(spark, f"{output}/sessions").start(logs, every),
        ]

    run_with_restarts(start_queries, restarts)
