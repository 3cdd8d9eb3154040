"""Lookups for IP geolocation and user agent classification."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.agents import DEFAULT_RULES, AgentRules
from footfall.functions.web import MAX_IPV4, ipv4_to_long
from footfall.operators.joins import broadcast_if_small
from footfall.operators.ranges import RangeIndex
from footfall.plans.weblog.service import CachedGeolocationService
from footfall.sources.countries import parse_countries
from footfall.sources.snapshot import Snapshot


@dataclass(frozen=True)
class Lookups:
    """Reference data that does not grow with the log: IP ranges, countries and user agent rules.

    Lookups run per row without shuffling the log, so hot keys such as crawler IPs cause no skew,
    and the same methods work for batch and streaming input. An optional `service` replaces the
    ranges in SQL and in `address_codes`, which queries it for uncached addresses.
    """

    ip_ranges: DataFrame | None
    country_codes: DataFrame
    agent_rules: DataFrame | None = None
    service: CachedGeolocationService | None = None

    @classmethod
    def of(cls, snapshot: Snapshot) -> "Lookups":
        countries = parse_countries(snapshot.table("country_lines"))
        return cls(
            snapshot.table("ip_ranges"), countries, snapshot.table("agent_rules")
        )

    @cached_property
    def rules(self) -> AgentRules:
        if self.agent_rules is None:
            return DEFAULT_RULES
        return AgentRules.from_table(self.agent_rules)

    @cached_property
    def ipv4_ranges(self) -> DataFrame:
        """The non-empty IP ranges, with ip_end clamped to the maximum IPv4 address."""
        if self.ip_ranges is None:
            raise ValueError("this job needs a table of address ranges")
        clamped = self.ip_ranges.selectExpr(
            "ip_start", f"least(ip_end, {MAX_IPV4}) AS ip_end", "cca2"
        )
        return clamped.where("ip_end >= greatest(ip_start, 0)")

    @cached_property
    def range_index(self) -> RangeIndex:
        return RangeIndex(self.ipv4_ranges, "ip_start", "ip_end")

    @cached_property
    def countries(self) -> DataFrame:
        """The country table, deduplicated on cca2 to prevent join fan-out.

        Keeps the first row for each code, ordered by cca3 and then cn with nulls last.
        """
        sort_key = F.struct(F.isnull("cca3"), "cca3", F.isnull("cn"), "cn")
        return broadcast_if_small(
            self.country_codes.where(F.col("cca2").isNotNull())
            .groupBy("cca2")
            .agg(F.min(sort_key).alias("line"))
            .select("cca2", "line.cca3", "line.cn", F.lit(True).alias("has_country"))
        )

    def with_code(self, df: DataFrame, ip_column: str = "ip1") -> DataFrame:
        """Add cca2 from the innermost range containing the IP, or null if no range matches."""
        return self.range_index.lookup(df, ipv4_to_long(ip_column))

    def address_codes(self, addresses: DataFrame) -> DataFrame:
        """Add cca2 to a table of distinct `ip`s, using the geolocation service if configured."""
        return (
            self.service.locate(addresses)
            if self.service
            else self.with_code(addresses, "ip")
        )

    def with_country(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Join the country table on cca2 to add cca3, cn and has_country.

        Rows with a null or unknown code are dropped, or kept with nulls if `keep_unknown` is set.
        """
        joined = df.join(self.countries, "cca2", "left" if keep_unknown else "inner")
        return joined.select(*df.columns, "cca3", "cn", "has_country")

    def located(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Geolocate each row's ip1, adding its country codes and name."""
        return self.with_country(self.with_code(df), keep_unknown)

    def with_families(self, df: DataFrame) -> DataFrame:
        """Classify each row's user agent, adding browser_family and os_family."""
        return self.rules.classify(df)
