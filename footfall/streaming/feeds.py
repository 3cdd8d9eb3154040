"""Feed monitoring: field profiles, message gaps, volume, late arrivals and sensor statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.functions import json_values
from footfall.functions.times import truncate_to_hour, utc_date
from footfall.operators.joins import broadcast_if_small
from footfall.sources.partitioned import PartitionedTable
from footfall.streaming import jobs

# A message is late if it is received more than this many seconds after publication.
LATE_SECONDS = 600

# A channel with no messages for longer than this may have lost its connection.
MIN_GAP_SECONDS = 300

SENSOR_TOPIC = "sensors"
SENSOR_WINDOW = "60 minutes"
SENSOR_SLIDE = "15 minutes"


def field_profile(messages: DataFrame) -> DataFrame:
    """Count top-level payload fields by channel and JSON type, with first and last seen times."""
    payloads = messages.select("channel", "published_at", "payload")
    json_type = F.replace("kind", F.lit("integer"), F.lit("number")).alias("json_type")
    return (
        json_values.explode_json_fields(payloads, "payload")
        .groupBy("channel", "field", json_type)
        .agg(
            F.count("*").alias("messages"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )


def find_message_gaps(
    messages: DataFrame, min_seconds: int = MIN_GAP_SECONDS
) -> DataFrame:
    """Find gaps of more than `min_seconds` in each channel's receive times, to the microsecond.

    The gap after a channel's last message is flagged `is_open` and ends at the latest message
    across all channels. Messages are pre-aggregated into time buckets too short to contain a gap,
    so the window function processes only one row per bucket.
    """
    threshold_micros = min_seconds * 1_000_000
    time_buckets = messages.groupBy(
        "channel", F.expr(f"unix_micros(received_at) div {threshold_micros // 2}")
    ).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("silent_from")
    )
    next_received_at = F.lead("first").over(
        Window.partitionBy("channel").orderBy("first")
    )
    max_received_at = messages.agg(F.max("received_at")).scalar()
    gaps = time_buckets.withColumn("resumed", next_received_at).withColumn(
        "silent_until", F.coalesce("resumed", max_received_at)
    )
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return gaps.where(gap_micros > threshold_micros).select(
        *("channel", "silent_from", "silent_until"),
        (gap_micros / 1_000_000).alias("seconds"),
        F.isnull("resumed").alias("is_open"),
    )


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_date(F.unix_seconds("window_start")))


class TopicRates:
    """Message, empty payload, byte and late arrival counts per topic and hour of publication."""

    SCHEMA = (
        "topic string, window_start timestamp, messages bigint, empty_payloads bigint, "
        "payload_bytes bigint, late bigint, day date"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(
            spark, root, StructType.fromDDL(self.SCHEMA), "day"
        )

    def start(
        self,
        messages: DataFrame,
        routes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Aggregate a message stream. Channels without a route are counted under a null topic."""
        is_empty = json_values.is_empty_payload(F.col("payload"))
        delay_micros = F.unix_micros("received_at") - F.unix_micros("published_at")
        measures = {
            "messages": F.lit(1),
            "empty_payloads": is_empty.cast("int"),
            "payload_bytes": F.when(is_empty, 0).otherwise(F.octet_length("payload")),
            "late": (delay_micros > LATE_SECONDS * 1_000_000).cast("int"),
        }
        measures_df = messages.join(
            broadcast_if_small(routes), "channel", "left"
        ).select(
            "topic",
            truncate_to_hour(F.unix_seconds("published_at")).alias("window_start"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        return jobs.start_running_totals(
            self.table,
            _with_day(measures_df),
            dict.fromkeys(measures, F.sum),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


class SensorWindows:
    """Temperature statistics per sensor over one-hour windows that slide every 15 minutes."""

    SCHEMA = (
        "sensor_id string, window_start timestamp, readings bigint, total double, "
        "min_temperature double, max_temperature double, day date"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedTable(
            spark, root, StructType.fromDDL(self.SCHEMA), "day"
        )

    def start(
        self,
        messages: DataFrame,
        routes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Aggregate sensor topic readings with a string `sensor_id` and a numeric `temperature`."""
        sensor_routes = broadcast_if_small(routes.where(F.col("topic") == SENSOR_TOPIC))
        sensor_messages = messages.join(sensor_routes, "channel", "left_semi")
        fields = {"sensor_id": json_values.STRING, "temperature": json_values.NUMBER}
        readings = json_values.with_json_fields(
            sensor_messages, "payload", fields
        ).dropna(subset=list(fields))
        temperature_aggs = {
            "total": F.sum,
            "min_temperature": F.min,
            "max_temperature": F.max,
        }
        measures_df = readings.select(
            "sensor_id",
            F.window("published_at", SENSOR_WINDOW, SENSOR_SLIDE).start.alias(
                "window_start"
            ),
            F.lit(1).alias("readings"),
            *(F.col("temperature").alias(name) for name in temperature_aggs),
        )
        measures = {"readings": F.sum, **temperature_aggs}
        return jobs.start_running_totals(
            self.table, _with_day(measures_df), measures, trigger_interval
        )

    def read(self) -> DataFrame:
        avg_temperature = (F.col("total") / F.col("readings")).alias("avg_temperature")
        return self.table.read().select(
            "sensor_id",
            "window_start",
            "readings",
            avg_temperature,
            "min_temperature",
            "max_temperature",
        )
