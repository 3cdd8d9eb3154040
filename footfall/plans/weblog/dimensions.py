"""Dimension tables for the log's distinct IP addresses and user agents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.weblog.lookups import Lookups
from footfall.plans.weblog.service import LocationService
from footfall.session import side_by_side
from footfall.sources.storage import overwrite_parquet
from footfall.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dimensions:
    """Deduplicated tables of IPs with a known country and of all user agents with families."""

    addresses: DataFrame
    agents: DataFrame


def distinct_addresses(log: DataFrame) -> DataFrame:
    """Return distinct client IPs as `ip`. The IP at the start of a log line is only a proxy's."""
    return (
        log.where(F.col("ip1").isNotNull()).select(F.col("ip1").alias("ip")).distinct()
    )


def distinct_agents(log: DataFrame) -> DataFrame:
    """Return distinct user agents, including null if the log retains unmatched lines."""
    return log.select("agent").distinct()


def address_countries(ip_codes: DataFrame, lookups: Lookups) -> DataFrame:
    """Add cca3 and cn to (ip, cca2) rows, dropping those with an unknown country code."""
    return lookups.with_country(ip_codes).select("ip", "cca2", "cca3", "cn")


def agents_per_browser(agents: DataFrame) -> DataFrame:
    """Count distinct user agent strings, not requests, per browser family."""
    return agents.groupBy("browser_family").agg(F.count("*").alias("agents"))


def prepare_dimensions(
    log: DataFrame, lookups: Lookups, warehouse: Warehouse
) -> Dimensions:
    """Overwrite the client_addresses, address_codes, address_countries and agents tables.

    The log is scanned twice, so it should be materialized or cached.
    """

    def write_addresses() -> DataFrame:
        addresses = warehouse.replace("client_addresses", distinct_addresses(log))
        ip_codes = warehouse.replace("address_codes", lookups.address_codes(addresses))
        return warehouse.replace(
            "address_countries", address_countries(ip_codes, lookups)
        )

    def write_agents() -> DataFrame:
        return warehouse.replace("agents", lookups.with_families(distinct_agents(log)))

    return Dimensions(*side_by_side(log.sparkSession, write_addresses, write_agents))


def geolocate_addresses(
    log: DataFrame, service: LocationService, path: str
) -> DataFrame:
    """Geolocate distinct client IPs with `service`, write the result to Parquet and return it."""
    return overwrite_parquet(service.locate(distinct_addresses(log)), path)
