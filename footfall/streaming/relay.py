"""Relay live feeds of JSON messages to their topics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.json_values import is_empty_payload
from footfall.operators.joins import broadcast_if_small
from footfall.operators.tasks import deduplicate_within_batches
from footfall.session import overridden
from footfall.streaming.jobs import run_with_restarts
from footfall.streaming.sinks import ConsoleSink, Sink, SinkUnavailable

log = logging.getLogger(__name__)

# Valid feed numbers that a user can select.
FEED_NUMBERS = range(1, 6)

# Keep deduplication state in RocksDB on executor disks and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def route_messages(
    messages: DataFrame, routes: DataFrame, feed: int | None = None
) -> DataFrame:
    """Return non-empty messages from one feed or all feeds, with `topic` and `value` added.

    `value` holds the raw payload bytes, whether or not they are valid JSON.
    """
    if feed is not None:
        if feed not in FEED_NUMBERS:
            raise ValueError(
                f"feed must be {FEED_NUMBERS[0]} to {FEED_NUMBERS[-1]}, not {feed}"
            )
        routes = routes.where(F.col("feed_number") == feed)
    return (
        messages.join(broadcast_if_small(routes.select("channel", "topic")), "channel")
        .where(~is_empty_payload(F.col("payload")))
        .withColumn("value", F.col("payload").cast("binary"))
    )


def deduplicate_messages(records: DataFrame) -> DataFrame:
    """Deduplicate on channel, message_id, published_at and payload, keeping the first record.

    The state holds a 32-byte digest per message. It never expires, because a redelivery can arrive
    at any time, and a watermark would also drop new messages in late-arriving files.
    """
    dedupe_key = F.struct(
        "channel",
        "message_id",
        F.unix_micros("published_at").alias("published"),
        "payload",
    )
    hashed_df = records.withColumn(
        "_digest", F.unhex(F.sha2(F.to_json(dedupe_key), 256))
    )
    batch_deduped_df = deduplicate_within_batches(hashed_df.drop("payload"), "_digest")
    return batch_deduped_df.dropDuplicates(["_digest"]).drop("_digest")


def encode_rows(df: DataFrame, topic: str) -> DataFrame:
    """Serialize each row as a JSON message for `topic`, including null fields."""
    message = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.select(F.lit(topic).alias("topic"), message.cast("binary").alias("value"))


def start_relay(
    messages: DataFrame,
    routes: DataFrame,
    sink: Sink,
    checkpoint_dir: str,
    *,
    feed: int | None = None,
    dedupe: bool = False,
    state_partitions: int | None = None,
    debug: bool = False,
    fallback: bool = False,
    console: Sink = ConsoleSink(),
    every: str | None = None,
) -> list[StreamingQuery]:
    """Relay one feed or all feeds to `sink` and return the active queries.

    `dedupe` drops redelivered messages, `debug` also writes messages to `console`, and `every` is
    the trigger interval. An unavailable sink raises an error unless `fallback` is set, in which
    case only the console query runs. The two queries have separate checkpoints, so the sink
    catches up after an outage.

    Spark fixes `state_partitions` on the first run, defaulting to the session's shuffle partition
    count. Size it for long-term message volume rather than for the current cluster.
    """
    records = route_messages(messages, routes, feed)
    if dedupe:
        records = deduplicate_messages(records)
    active_queries = []
    partition_conf = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with overridden(messages.sparkSession, STATE_SETTINGS | partition_conf):
        try:
            active_queries.append(sink.start(records, f"{checkpoint_dir}/topic", every))
        except SinkUnavailable as error:
            if not fallback:
                raise
            log.warning(
                "the topic sink cannot be opened, so messages are only printed: %s",
                error,
            )
        if debug or not active_queries:
            active_queries.append(
                console.start(records, f"{checkpoint_dir}/console", every)
            )
    return active_queries


def run_relay_with_restarts(
    messages: DataFrame,
    routes: DataFrame,
    sink: Sink,
    checkpoint_dir: str,
    restarts: int = 0,
    pause_seconds: float = 5,
    **options,
) -> None:
    """Run `start_relay` with `options`, restarting from the checkpoint after a failure.

    Pending messages stay in the input directory, so none are lost however long the sink is down.
    """
    run_with_restarts(
        lambda: start_relay(messages, routes, sink, checkpoint_dir, **options),
        restarts,
        pause_seconds,
    )
