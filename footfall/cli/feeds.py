"""Commands for live feeds and their topics."""

from pyspark.sql import SparkSession

from footfall.cli.commands import STREAMING_OPTIONS, Argument, command
from footfall.sources.feeds import stream_messages
from footfall.streaming.comments import start_publishing
from footfall.streaming.feeds import SensorWindows, TopicRates
from footfall.streaming.jobs import run_with_restarts
from footfall.streaming.relay import FEED_NUMBERS, run_relay_with_restarts
from footfall.streaming.sinks import FolderSink, KafkaSink, Sink
from footfall.streaming.topic_tables import TopicTables

FEEDS = (
    Argument("inbox", "folder in which files of received messages land"),
    Argument("routes", "Parquet of channel, feed_number and topic"),
    Argument(
        "--inbox-format",
        "default: parquet",
        choices=["parquet", "json"],
        default="parquet",
    ),
)
PROGRESS = Argument("progress", "folder in which the job saves how far it got")
SINKS = (
    Argument(
        "--kafka",
        "the topics are on these brokers",
        metavar="HOST:PORT,...",
        type=KafkaSink,
    ),
    Argument("--folder", "the topics are subfolders of this folder", type=FolderSink),
)


@command(
    *FEEDS,
    PROGRESS,
    Argument("--feed", "default: all feeds", type=int, choices=FEED_NUMBERS),
    Argument("--dedupe", "suppress redeliveries", action="store_true"),
    Argument("--state-partitions", "for --dedupe; fixed by the first run", type=int),
    Argument("--debug", "also print the messages", action="store_true"),
    Argument(
        "--fallback",
        "only print them if the sink cannot be opened",
        action="store_true",
    ),
    *STREAMING_OPTIONS,
    one_of=SINKS,
)
def relay(
    spark: SparkSession,
    inbox: str,
    routes: str,
    inbox_format: str,
    kafka: Sink | None,
    folder: Sink | None,
    **options,
) -> None:
    """Relay one or all feeds to topics in Kafka or in a directory."""
    messages = stream_messages(spark, inbox, inbox_format)
    run_relay_with_restarts(
        messages, spark.read.parquet(routes), kafka or folder, **options
    )


@command(Argument("output", "folder for the tables"), *STREAMING_OPTIONS, one_of=SINKS)
def consume_topics(
    spark: SparkSession,
    output: str,
    kafka: KafkaSink | None,
    folder: FolderSink | None,
    every: str | None,
    restarts: int,
) -> None:
    """Append each topic's messages to a typed table, and quarantine those that fail to decode."""
    tables = TopicTables(spark, output)
    records = (kafka or folder).subscribe(spark, tables.fields)
    run_with_restarts(lambda: tables.start(records, every), restarts)


@command(*FEEDS, Argument("output", "folder for the tables"), *STREAMING_OPTIONS)
def monitor_feeds(
    spark: SparkSession,
    inbox: str,
    routes: str,
    inbox_format: str,
    output: str,
    every: str | None,
    restarts: int,
) -> None:
    """Update the rates and sensors tables as messages arrive."""
    messages = stream_messages(spark, inbox, inbox_format)
    routes_df = spark.read.parquet(routes)
    tables = TopicRates(spark, f"{output}/rates"), SensorWindows(
        spark, f"{output}/sensors"
    )
    run_with_restarts(
        lambda: [table.start(messages, routes_df, every) for table in tables], restarts
    )


@command(
    Argument("inbox", "folder in which Parquet files land"),
    PROGRESS,
    *STREAMING_OPTIONS,
    one_of=SINKS,
)
def publish_comments(
    spark: SparkSession,
    inbox: str,
    progress: str,
    kafka: Sink | None,
    folder: Sink | None,
    every: str | None,
    restarts: int,
) -> None:
    """Publish each comment to a topic as a JSON message."""
    run_with_restarts(
        lambda: start_publishing(spark, inbox, kafka or folder, progress, every),
        restarts,
    )
