"""Geolocate IP addresses through an external service when no IP range table is available."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.joins import broadcast_if_small
from footfall.operators.tasks import extend_rows, with_retries
from footfall.sources.byte_stores import download
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.scratch import Scratch


@dataclass(frozen=True)
class LocationService:
    """Geolocation client. `ask` takes an IP and returns a JSON object with an optional "country".

    At most `concurrency` calls run in parallel; the default is one per core.
    """

    ask: Callable[[str], str | bytes]
    concurrency: int | None = None
    attempts: int = 3
    pause_seconds: float = 0.5

    @classmethod
    def at(cls, url_template: str, **options) -> "LocationService":
        """Create a web service client from a URL template with an "{ip}" placeholder."""
        return cls(
            lambda ip: download(url_template.replace("{ip}", quote(ip, safe=":"))),
            **options
        )

    def locate(self, addresses: DataFrame) -> DataFrame:
        """Add `cca2` and `status` to a DataFrame of distinct `ip` values.

        Persist the result, or every action calls the service again. `status` is "ok", "unknown" if
        the response has no country, or "failed" if every attempt raised or returned invalid JSON.
        """
        num_partitions = (
            self.concurrency or addresses.sparkSession.sparkContext.defaultParallelism
        )
        repartitioned = addresses.repartition(num_partitions, "ip")
        return extend_rows(
            repartitioned,
            lambda row: self._answer(row["ip"]),
            "cca2 string, status string",
        )

    def _answer(self, ip: str) -> dict:
        """Look up one IP, catching any error from the user-supplied `ask` so the job continues."""
        try:
            response = with_retries(
                lambda: json.loads(self.ask(ip)),
                (Exception,),
                self.attempts,
                self.pause_seconds,
            )
        except Exception:
            return {"status": "failed"}
        country = response.get("country") if isinstance(response, dict) else None
        if isinstance(country, str):
            return {"cca2": country, "status": "ok"}
        return {"status": "unknown"}


class CachedGeolocationService:
    """A geolocation service that caches responses in a table under `root`, partitioned by load.

    An IP with a cached response, with or without a country, is never requested again. Failed
    lookups are retried in every later load until they succeed.
    """

    SCHEMA = "ip string, cca2 string, status string, load int"

    def __init__(self, spark: SparkSession, root: str, service: LocationService):
        self.table = PartitionedTable(
            spark, root, StructType.fromDDL(self.SCHEMA), "load"
        )
        self.service = service

    def next_load(self) -> int:
        return int(self.table.recover() or 0) + 1

    def replies(self) -> DataFrame:
        """Return one row per `ip` that has a cached response, with its `cca2` and `status`."""
        return self.table.read().where("status != 'failed'").drop("load")

    def ask(self, addresses: DataFrame) -> None:
        """Look up uncached and previously failed IPs, and write the results as the next load."""
        load_id = self.next_load()
        failed_ips = (
            self.table.read([str(load_id - 1)]).where("status = 'failed'").select("ip")
        )
        with Scratch(self.table.spark, "questions") as scratch:
            requested_ips = scratch.table(
                addresses.select("ip").union(failed_ips).distinct()
            )
            cache_hits = self.replies().join(
                broadcast_if_small(requested_ips), "ip", "left_semi"
            )
            responses = self.service.locate(
                requested_ips.join(cache_hits, "ip", "left_anti")
            )
            self.table.rewrite(
                [], responses.withColumn("load", F.lit(load_id)), str(load_id)
            )

    def locate(self, addresses: DataFrame) -> DataFrame:
        """Like `LocationService.locate`, but calls the service eagerly and only on cache misses."""
        self.ask(addresses)
        return addresses.join(self.replies(), "ip", "left").fillna("failed", "status")

    def register_function(self) -> None:
        """Register the SQL UDF `ip_country` over cached responses. It never calls the service."""
        self.replies().selectExpr("ip AS address", "cca2").createOrReplaceTempView(
            "located_ips"
        )
        self.table.spark.sql(
            "CREATE OR REPLACE TEMPORARY FUNCTION ip_country(ip STRING) "
            "RETURN (SELECT first(cca2) FROM located_ips WHERE address = ip)"
        )
