"""Schemas and streaming reader for feed messages recorded by a subscriber."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import ntz_to_utc_timestamp
from footfall.sources.listing import watch_folder

MESSAGE_SCHEMA = (
    "message_id bigint, channel string, published_at timestamp_ntz, received_at timestamp_ntz, "
    "payload string"
)
ROUTE_SCHEMA = "channel string, feed_number bigint, topic string"


def with_utc_timestamps(messages: DataFrame) -> DataFrame:
    """Convert the timestamp_ntz columns to timestamps, interpreting them as UTC."""
    return messages.withColumns(
        {name: ntz_to_utc_timestamp(name) for name in ("published_at", "received_at")}
    )


def stream_messages(
    spark: SparkSession, input_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream messages from files as they arrive in a directory."""
    return with_utc_timestamps(
        watch_folder(spark).load(input_dir, file_format, MESSAGE_SCHEMA)
    )
