"""Run the streaming jobs on a snapshot replayed in incremental loads, restarting between loads."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.sizing import repartition_if_small
from footfall.plans.comments.dataset import get_latest_stored_versions, open_dataset
from footfall.plans.community.topics import TopicModel, build_corpus
from footfall.plans.weblog.lookups import Lookups
from footfall.sources.feeds import stream_messages, with_utc_timestamps
from footfall.sources.scratch import Scratch
from footfall.sources.snapshot import Snapshot
from footfall.streaming import comments, feeds, weblog
from footfall.streaming.jobs import Jobs
from footfall.streaming.relay import run_relay_with_restarts, start_relay
from footfall.streaming.replay import replay_files, replay_in_order
from footfall.streaming.sinks import FolderSink
from footfall.streaming.topic_tables import TopicTables


def replay_feeds(
    snapshot: Snapshot, start_job: Callable[[DataFrame, DataFrame], Jobs]
) -> None:
    """Replay recorded messages through `start_job(messages, routes)` in `received_at` order."""
    routes = snapshot.table("feed_routes")
    replay_in_order(
        snapshot.table("feed_messages"),
        "timestamp(received_at)",
        "parquet",
        lambda input_dir: start_job(stream_messages(snapshot.spark, input_dir), routes),
    )


def _relay_and_read_topics(
    snapshot: Snapshot, extras: dict[str, str], **options
) -> DataFrame:
    sink = FolderSink(snapshot.work_path("topics"), extras=extras)
    checkpoint_dir = snapshot.work_path("progress")
    replay_feeds(
        snapshot, lambda *feed: start_relay(*feed, sink, checkpoint_dir, **options)
    )
    return sink.read(snapshot.spark)


def feed_relay(spark: SparkSession, folder: str, feed: int = 4) -> DataFrame:
    """Relay one feed and return the messages in its topic."""
    return _relay_and_read_topics(Snapshot(spark, folder), {}, feed=feed)


def feed_relay_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Relay all feeds and return the messages in every topic."""
    return _relay_and_read_topics(Snapshot(spark, folder), {})


def feed_relay_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Relay all feeds with deduplication and return the messages in every topic."""
    extra_columns = {"message_id": "bigint", "published_at": "timestamp"}
    return _relay_and_read_topics(Snapshot(spark, folder), extra_columns, dedupe=True)


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the payload fields of each channel."""
    messages = repartition_if_small(
        Snapshot(spark, folder).table("feed_messages"), "received_at"
    )
    return feeds.field_profile(with_utc_timestamps(messages))


def feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps of more than five minutes in which a channel received no messages."""
    return feeds.find_message_gaps(
        with_utc_timestamps(Snapshot(spark, folder).table("feed_messages"))
    )


def stream_topic_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly message volume and late arrival counts per topic."""
    snapshot = Snapshot(spark, folder)
    rates = feeds.TopicRates(spark, snapshot.work_path("topic_rates"))
    replay_feeds(snapshot, rates.start)
    return rates.read()


def stream_topic_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Relay and consume all topics incrementally and return the union of their typed tables."""
    snapshot = Snapshot(spark, folder)
    sink = FolderSink(snapshot.work_path("topics"))
    checkpoint_dir = snapshot.work_path("progress")
    tables = TopicTables(spark, snapshot.work_path("topic_tables"))

    def relay_and_consume(messages: DataFrame, routes: DataFrame) -> Jobs:
        run_relay_with_restarts(messages, routes, sink, checkpoint_dir)
        return tables.start(sink.subscribe(spark, tables.fields))

    replay_feeds(snapshot, relay_and_consume)
    views = tables.register_views()
    topic_dfs = (
        spark.sql(f"SELECT '{name}' AS topic, * FROM {views[name]}")
        for name in tables.fields
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), topic_dfs
    )
    return union_df.select(*union_df.drop("timestamp").columns, "timestamp")


def stream_sensor_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return sliding-window temperature statistics per sensor."""
    snapshot = Snapshot(spark, folder)
    windows = feeds.SensorWindows(spark, snapshot.work_path("sensor_windows"))
    replay_feeds(snapshot, windows.start)
    return windows.read()


def stream_comments_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish comments and return the topic's messages with their deserialized columns."""
    snapshot = Snapshot(spark, folder)
    sink = FolderSink(snapshot.work_path("topics"))
    checkpoint_dir = snapshot.work_path("progress")
    replay_in_order(
        snapshot.table("forum_comments"),
        "retrieved_on",
        "parquet",
        lambda input_dir: comments.start_publishing(
            spark, input_dir, sink, checkpoint_dir
        ),
    )
    return comments.decode_published(sink.read(spark))


def stream_comment_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest comments incrementally and return the year-partitioned dataset."""
    snapshot = Snapshot(spark, folder)
    root = snapshot.work_path("comments")
    lines = snapshot.table("comment_lines")
    replay_in_order(
        lines,
        "line_id",
        "text",
        lambda input_dir: comments.start_ingest(spark, input_dir, root),
    )
    return open_dataset(spark, root).read()


def stream_comment_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Label each incoming record using a topic model trained on the stored comments."""
    snapshot = Snapshot(spark, folder)
    model_path = snapshot.work_path("topic_model")
    latest_comments = get_latest_stored_versions(snapshot.table("forum_comments"))
    with Scratch(spark, "corpus") as scratch:
        TopicModel.fit(build_corpus(latest_comments, columns=[], scratch=scratch)).save(
            model_path
        )
    labelled_comments = comments.LabelledComments(spark, snapshot.work_path("labelled"))
    lines = snapshot.table("comment_lines")
    replay_in_order(
        lines,
        "line_id",
        "parquet",
        lambda input_dir: labelled_comments.start(input_dir, model_path),
    )
    return labelled_comments.read()


def stream_country_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly traffic per country and browser."""
    snapshot = Snapshot(spark, folder)
    traffic = weblog.CountryTraffic(spark, snapshot.work_path("country_traffic"))
    lines = snapshot.table("access_lines")
    lookups = Lookups.of(snapshot)
    replay_in_order(
        lines, "line_id", "text", lambda input_dir: traffic.start(input_dir, lookups)
    )
    return traffic.read()


def stream_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all visitor sessions after merging late-arriving log lines."""
    snapshot = Snapshot(spark, folder)
    sessions = weblog.LiveSessions(spark, snapshot.work_path("sessions"))
    replay_in_order(snapshot.table("access_lines"), "line_id", "text", sessions.start)
    return sessions.read()


def ip_dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IP address dimension table after three incremental loads of log files."""
    snapshot = Snapshot(spark, folder)
    ip_dimension = weblog.AddressDimension(spark, snapshot.work_path("addresses"))
    lines = snapshot.table("access_lines")
    lookups = Lookups.of(snapshot)
    replay_files(
        lines,
        "log_file",
        "text",
        lambda input_dir: ip_dimension.start(input_dir, lookups),
    )
    return ip_dimension.read()


def weblog_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily request totals after three incremental loads of log files."""
    snapshot = Snapshot(spark, folder)
    requests = weblog.DailyRequests(spark, snapshot.work_path("requests"))
    lines = snapshot.table("access_lines")
    lookups = Lookups.of(snapshot)
    replay_files(
        lines, "log_file", "text", lambda input_dir: requests.start(input_dir, lookups)
    )
    return requests.totals()
