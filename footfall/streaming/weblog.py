"""Streaming tables that are updated incrementally as access log files arrive.

Checkpoints track which files have been processed, so no file is read twice. Results do not depend
on how files are grouped into micro-batches, or on how late a line arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.functions.times import truncate_to_hour, utc_date
from footfall.operators.joins import broadcast_if_small
from footfall.operators.sessions import merge_sessions
from footfall.plans.weblog.enrich import (
    REQUEST_COLUMNS,
    VISITOR_COLUMNS,
    enrich_lines,
    with_time,
)
from footfall.plans.weblog.journeys import (
    SESSION_GAP_SECONDS,
    count_sessions,
    parse_page_views,
)
from footfall.plans.weblog.lookups import Lookups
from footfall.plans.weblog.service import CachedGeolocationService
from footfall.sources.access_log import parse_lines
from footfall.sources.lines import stream_lines
from footfall.sources.listing import relative_path
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.scratch import Scratch
from footfall.streaming import jobs


def _day(timestamp: Column | str) -> Column:
    return utc_date(F.unix_seconds(timestamp))


class DailyRequests:
    """Enriched requests, partitioned by the UTC date of their event time."""

    SCHEMA = (
        "user_id string, cca3 string, datetime timestamp, browser_family string, "
        "os_family string, endpoint string, referrer string, method string, response_code int, "
        "content_size bigint, log_file string, day date"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(
        self, input_dir: str, lookups: Lookups, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest new logs. A log is a file or a directory of Spark part files, at any depth."""
        log_file = F.regexp_replace(
            relative_path(self.spark, input_dir), r"/part-\d{5,}[^/]*$", ""
        )
        lines = stream_lines(self.spark, input_dir).withColumn("log_file", log_file)
        requests = enrich_lines(lines, lookups).select(
            *REQUEST_COLUMNS, "log_file", _day("datetime").alias("day")
        )
        # Without rebalancing, late data would leave a small file per task in each older partition.
        return jobs.start_parquet_append(
            requests.hint("rebalance", "day"), self.root, "day", trigger_interval
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.root)

    def totals(self) -> DataFrame:
        """Return daily totals of requests, distinct visitors, bytes and source logs."""
        return (
            self.read()
            .groupBy("day")
            .agg(
                F.count("*").alias("requests"),
                F.count_distinct("user_id").alias("users"),
                F.try_sum("content_size").alias("bytes"),
                F.count_distinct("log_file").alias("log_files"),
            )
        )


class AddressDimension:
    """Client IP dimension with country code, request count, and first and last seen timestamps.

    Each load appends a partition with its own per-IP totals and leaves earlier ones untouched.
    Partitions are merged on read, and compacted once there are `max_folders` of them.
    """

    SCHEMA = (
        "ip string, cca2 string, requests bigint, first_seen timestamp, last_seen timestamp, "
        "load int"
    )

    def __init__(self, spark: SparkSession, root: str, max_folders: int = 64):
        self.table = PartitionedTable(
            spark, root, StructType.fromDDL(self.SCHEMA), "load"
        )
        self.max_folders = max_folders

    def start(
        self, input_dir: str, lookups: Lookups, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Ingest new logs. Each IP is geolocated once, in the first load that contains it."""

        def process_batch(lines: DataFrame, batch_id: str) -> None:
            if self.table.recover() == batch_id:
                return
            if len(self.table.partitions()) >= self.max_folders:
                self.compact()
            requests = with_time(parse_lines(lines, ["ip1", "datetime"]))
            totals = requests.groupBy(F.col("ip1").alias("ip")).agg(
                F.count("*").alias("requests"),
                F.min("datetime").alias("first_seen"),
                F.max("datetime").alias("last_seen"),
            )
            with Scratch(self.table.spark, "addresses") as scratch:
                geolocated = self._with_codes(scratch.table(totals), lookups)
                self.table.rewrite(
                    [],
                    geolocated.withColumn("load", F.lit(self._loads() + 1)),
                    batch_id,
                )

        return jobs.start_incremental_update(
            self.table,
            stream_lines(self.table.spark, input_dir),
            process_batch,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        measures = {"requests": F.sum, "first_seen": F.min, "last_seen": F.max}
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in measures.items())
        return self.table.read().groupBy("ip", "cca2").agg(*agg_exprs)

    def compact(self) -> None:
        """Merge all load partitions into the latest one."""
        last_batch_id = self.table.recover()
        merged = self.read().withColumn("load", F.lit(self._loads()))
        self.table.rewrite(self.table.partitions(), merged, last_batch_id)

    def _loads(self) -> int:
        return max(map(int, self.table.partitions()), default=0)

    def _with_codes(self, batch_totals: DataFrame, lookups: Lookups) -> DataFrame:
        existing = self.table.read().join(
            broadcast_if_small(batch_totals.select("ip")), "ip", "left_semi"
        )
        known_codes = existing.select("ip", F.struct("cca2").alias("known")).distinct()
        joined = batch_totals.join(known_codes, "ip", "left")
        new_ip = F.when(F.isnull("known"), F.col("ip"))
        geolocated = lookups.with_code(
            joined.withColumn("newcomer", new_ip), "newcomer"
        )
        return geolocated.withColumn("cca2", F.coalesce("known.cca2", "cca2"))


class GeolocatedAddresses:
    """Client IPs from incrementally loaded logs, geolocated by a service that may fail.

    `root` stores request counts per IP and load. Service responses are cached in `service`.
    """

    SCHEMA = "ip string, requests bigint, load int, batch int"

    def __init__(self, root: str, service: CachedGeolocationService):
        spark = service.table.spark
        self.table = PartitionedTable(
            spark, root, StructType.fromDDL(self.SCHEMA), "batch"
        )
        self.answers = service

    def load(self, input_dir: str) -> None:
        """Count requests in new logs, then look up every IP seen so far that has no response.

        A load completes once its responses are stored, so an interrupted load resumes with its ID.
        """
        load_id = self.answers.next_load()

        def process_batch(lines: DataFrame, batch_id: str) -> None:
            if self.table.recover() != batch_id:
                requests_by_ip = parse_lines(lines, ["ip1"]).groupBy(
                    F.col("ip1").alias("ip")
                )
                batch_columns = {
                    "load": F.lit(load_id),
                    "batch": F.lit(len(self.table.partitions())),
                }
                request_counts = requests_by_ip.agg(
                    F.count("*").alias("requests")
                ).withColumns(batch_columns)
                self.table.rewrite([], request_counts, batch_id)

        lines = stream_lines(self.table.spark, input_dir)
        jobs.run_with_restarts(
            lambda: jobs.start_incremental_update(
                self.table, lines, process_batch, None
            )
        )
        self.answers.ask(self.table.read().where(F.col("load") == load_id).select("ip"))

    def read(self) -> DataFrame:
        """Return each IP's status, first load, request count and number of loads that queried it."""
        requests_by_ip, lookups_by_ip = (
            source.table.read().groupBy("ip") for source in (self, self.answers)
        )
        request_stats = requests_by_ip.agg(
            F.min("load").alias("first_load"), F.sum("requests").alias("requests")
        )
        latest_status = F.max_by("status", "load").alias("status")
        lookup_stats = lookups_by_ip.agg(
            latest_status, F.count("*").cast("int").alias("loads_asked")
        )
        return request_stats.join(lookup_stats, "ip")


class CountryTraffic:
    """Requests, errors and bytes per hour, country and browser, partitioned by month."""

    SCHEMA = (
        "window_start timestamp, cca3 string, browser_family string, requests bigint, "
        "errors bigint, bytes decimal(38, 0), month date"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(
            spark, root, StructType.fromDDL(self.SCHEMA), "month"
        )

    def start(
        self, input_dir: str, lookups: Lookups, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Aggregate incoming requests that have both a country and a timestamp."""
        requests = enrich_lines(stream_lines(self.table.spark, input_dir), lookups)
        request_metrics = requests.where(F.col("datetime").isNotNull()).select(
            truncate_to_hour(F.unix_seconds("datetime")).alias("window_start"),
            "cca3",
            "browser_family",
            F.lit(1).alias("requests"),
            (F.col("response_code") >= 400).cast("int").alias("errors"),
            F.col("content_size").cast("decimal(38, 0)").alias("bytes"),
            F.trunc(_day("datetime"), "month").alias("month"),
        )
        measures = dict.fromkeys(["requests", "errors", "bytes"], F.sum)
        return jobs.start_running_totals(
            self.table, request_metrics, measures, trigger_interval
        )

    def read(self) -> DataFrame:
        traffic = self.table.read().drop("month")
        return traffic.withColumn("bytes", F.col("bytes").try_cast("bigint"))


class LiveSessions:
    """All visitor sessions so far, including open ones, partitioned by end date.

    The few sessions that cross midnight more than once go in the null partition. However late a
    line arrives, it can therefore affect only that partition and those near its event date.
    """

    SCHEMA = (
        "ip1 string, agent string, session_start timestamp, session_end timestamp, "
        "requests bigint, day date"
    )

    def __init__(
        self, spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        self.table = PartitionedTable(
            spark, root, StructType.fromDDL(self.SCHEMA), "day"
        )
        self.gap_seconds = gap_seconds

    def start(
        self, input_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Merge new logs into the table. A late-arriving line can extend a session or merge two."""
        lines = stream_lines(self.table.spark, input_dir)
        return jobs.start_incremental_update(
            self.table, lines, self._merge, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _merge(self, lines: DataFrame, batch_id: str) -> None:
        if self.table.recover() == batch_id:
            return
        with Scratch(self.table.spark, "sessions") as scratch:
            new_sessions = scratch.table(
                count_sessions(parse_page_views(lines), self.gap_seconds)
            )
            candidate_keys = scratch.table(self._reach(new_sessions))
            existing = self.table.read(self.table.partitions_of(candidate_keys))
            candidates = scratch.table(
                _join_session_bounds(existing, candidate_keys, "left_semi")
            )
            combined = candidates.drop("day").unionByName(new_sessions)
            merged = merge_sessions(
                combined, VISITOR_COLUMNS, {"requests": F.sum}, self.gap_seconds
            )
            updated = scratch.table(merged.withColumn("day", _partition_day()))

            affected_days = self.table.partitions_of(candidates.unionByName(updated))
            unchanged = _join_session_bounds(
                self.table.read(affected_days), candidate_keys, "left_anti"
            )
            self.table.rewrite(
                affected_days,
                unchanged.unionByName(self.table.gathered(updated)),
                batch_id,
            )

    def _reach(self, new_sessions: DataFrame) -> DataFrame:
        """Return the (visitor, day) keys that may hold a session within the gap of a new one."""
        first_day = utc_date(F.unix_seconds("session_start") - self.gap_seconds)
        last_day = F.date_add(
            utc_date(F.unix_seconds("session_end") + self.gap_seconds), 1
        )
        null_offset = F.lit(None).cast("int")
        offsets = F.array_append(
            F.sequence(F.lit(0), F.datediff(last_day, first_day)), null_offset
        )
        exploded = new_sessions.withColumn("offset", F.explode(offsets))
        return exploded.select(
            *VISITOR_COLUMNS, F.date_add(first_day, F.col("offset")).alias("day")
        ).distinct()


def _partition_day() -> Column:
    start_day = _day("session_start")
    end_day = _day("session_end")
    return F.when(F.datediff(end_day, start_day) <= 1, end_day)


def _join_session_bounds(
    sessions: DataFrame, candidate_keys: DataFrame, how: str
) -> DataFrame:
    join_conditions = [
        sessions[name].eqNullSafe(candidate_keys[name])
        for name in candidate_keys.columns
    ]
    return sessions.join(broadcast_if_small(candidate_keys), join_conditions, how)
