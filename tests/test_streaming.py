"""Restart and failure recovery tests for streaming jobs. See test_queries for final results."""

import datetime as dt
import json
import logging
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    WriterCommitMessage,
)

from footfall.plans.weblog.lookups import Lookups
from footfall.plans.weblog.service import LocationService, CachedGeolocationService
from footfall.plans.weblog.sql_functions import register_log_functions
from footfall.sources.comments import COMMENT_COLUMNS
from footfall.sources.feeds import ROUTE_SCHEMA, stream_messages
from footfall.sources.lines import read_lines
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.snapshot import Snapshot
from footfall.sources.storage import Location
from footfall.streaming import queries, weblog
from footfall.streaming.feeds import TopicRates
from footfall.streaming.jobs import run_with_restarts
from footfall.streaming.relay import run_relay_with_restarts, start_relay
from footfall.streaming.replay import replay_files
from footfall.streaming.sinks import FolderSink, KafkaSink, SinkUnavailable
from footfall.streaming.topic_tables import TopicTables
from tests.builders import log_line, message, write_files, write_table
from tests.support import assert_matches_sql, collect_sorted_rows


class RelayHarness:
    """Test harness that writes messages to an input directory and runs a relay over it."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.messages = stream_messages(spark, write_files(folder / "inbox", {}))
        self.routes = spark.createDataFrame([("probes", 4, "sensors")], ROUTE_SCHEMA)
        self.topics = FolderSink(str(folder / "topics"))
        self.files = 0

    def send(self, *messages):
        self.files += 1
        write_table(self.folder / "draft", "feed_messages", messages)
        (self.folder / "draft").rename(self.folder / f"inbox/{self.files}.parquet")

    def relay(self, sink=None, **options):
        checkpoint_dir = str(self.folder / "progress")
        run_relay_with_restarts(
            self.messages, self.routes, sink or self.topics, checkpoint_dir, **options
        )

    def relayed(self) -> list[str]:
        return [
            value
            for _, value in collect_sorted_rows(
                self.topics.read(self.routes.sparkSession)
            )
        ]


@pytest.fixture
def feed(spark, tmp_path) -> RelayHarness:
    return RelayHarness(spark, tmp_path)


@pytest.mark.parametrize("number", [0, 6])
def test_relay_rejects_unknown_feed_before_starting(feed, number):
    with pytest.raises(ValueError, match="1 to 5"):
        feed.relay(feed=number)
    assert not (feed.folder / "progress").exists()


def test_relay_deduplicates_across_restarts_and_keeps_new_late_messages(feed):
    second_batch = [message(1, "[1]", delay=900 * 86400), message(2, "[1]")]
    for batch in (
        [message(1, "[1]")],
        second_batch,
        [],
        [message(3, "[3]", published="2001-01-01")],
    ):
        feed.send(*batch)
        feed.relay(dedupe=True)
    assert feed.relayed() == ["[1]", "[1]", "[3]"]


def test_state_store_uses_configured_partition_count(feed):
    feed.send(message(1, "[1]"))
    feed.relay(dedupe=True, state_partitions=3)
    assert len(list(feed.folder.glob("progress/topic/state/0/[0-9]*"))) == 3


def test_replay_delivers_whole_files_in_name_order_with_one_move_per_batch(
    spark, monkeypatch
):
    file_names = [None, "a b", "a/c", "b", "c"]
    lines_df = spark.createDataFrame(
        [(name, str(name)) for name in file_names * 2], "log string, line string"
    )
    original_move_to = Location.move_to
    moves = []
    lines_per_run = []
    monkeypatch.setattr(
        Location, "move_to", lambda *args: moves.append(original_move_to(*args))
    )

    def record_lines(input_dir: str) -> list:
        lines_per_run.append(
            [line for (line,) in collect_sorted_rows(read_lines(spark, input_dir))]
        )
        return []

    replay_files(lines_df, "log", "text", record_lines)
    assert lines_per_run == [
        sorted(map(str, file_names[:count] * 2)) for count in (2, 4, 5)
    ]
    assert len(moves) == 3


@pytest.mark.parametrize("mode", ["debug", "fallback"])
def test_console_sink_prints_each_message_once(feed, capsys, mode):
    payloads = sorted(f"[{n}]" for n in range(2500))
    sink = KafkaSink("no-port-given") if mode == "fallback" else None
    printed = []
    for _ in range(2):
        feed.send(
            *(message(*indexed_payload) for indexed_payload in enumerate(payloads))
        )
        feed.relay(sink, dedupe=True, **{mode: True})
        printed.append(sorted(re.findall(r"probes\t(.*)", capsys.readouterr().out)))
    assert printed == [payloads, []]


def test_relay_with_trigger_interval_stays_active(feed):
    checkpoint_dir = str(feed.folder / "progress")
    [query] = start_relay(
        feed.messages, feed.routes, feed.topics, checkpoint_dir, every="1 second"
    )
    try:
        for message_id in (1, 2):
            feed.send(message(message_id, f"[{message_id}]"))
            query.processAllAvailable()
        assert query.isActive and feed.relayed() == ["[1]", "[2]"]
    finally:
        query.stop()


def test_sink_receives_backlog_after_outage(feed, capsys, caplog):
    feed.send(message(1, "[1]"))
    unwritable_sink = FolderSink(str(feed.folder / "inbox/1.parquet/topics"))
    with pytest.raises(SinkUnavailable):
        feed.relay(unwritable_sink)
    with caplog.at_level(logging.WARNING, "footfall"):
        feed.relay(unwritable_sink, fallback=True)
    assert "cannot be opened" in caplog.text
    assert "probes\t[1]" in capsys.readouterr().out
    feed.relay(fallback=True)
    assert feed.relayed() == ["[1]"]
    assert capsys.readouterr().out == ""


def test_kafka_sink_is_unavailable_with_invalid_broker_address(feed):
    with pytest.raises(SinkUnavailable, match="no broker"):
        feed.relay(KafkaSink("no-port-given"))


def test_missing_kafka_connector_fails_without_retrying(feed, monkeypatch):
    reachability_results = iter([True])
    monkeypatch.setattr(
        KafkaSink, "is_reachable", lambda sink: next(reachability_results)
    )
    # The broker hostname is a placeholder.
    with pytest.raises(SinkUnavailable, match="cannot write"):
        feed.relay(KafkaSink("a:9092"), restarts=3, pause_seconds=0)


def test_kafka_connector_receives_unkeyed_records_and_bootstrap_servers(
    spark, tmp_path, monkeypatch
):
    output_path = tmp_path / "sent.json"

    # Fake Kafka connector; the broker hostnames are placeholders.
    class RecordingConnector(DataSource, DataSourceStreamWriter):
        @classmethod
        def name(cls):
            return "recording_connector"

        def streamWriter(self, schema, overwrite):
            return self

        def write(self, rows):
            for row in rows:
                servers = self.options["kafka.bootstrap.servers"]
                record = [servers, row.__fields__, row.topic, row.value.decode()]
                output_path.write_text(json.dumps(record))
            return WriterCommitMessage()

    spark.dataSource.register(RecordingConnector)
    monkeypatch.setattr(KafkaSink, "is_reachable", lambda sink: True)
    feed = RelayHarness(spark, tmp_path)
    feed.send(message(1, '"é"'))
    feed.relay(KafkaSink("a:9092,b:9092", connector=RecordingConnector.name()))
    assert json.loads(output_path.read_text()) == [
        "a:9092,b:9092",
        ["topic", "value"],
        "sensors",
        '"é"',
    ]


def test_relay_recovers_from_outage_spanning_multiple_restarts(feed, monkeypatch):
    reachability_results = iter([False] * 5 + [True])
    monkeypatch.setattr(
        KafkaSink, "is_reachable", lambda sink: next(reachability_results)
    )
    # Write to a local directory instead of the placeholder broker.
    kafka_sink = KafkaSink("a:9092", {"path": feed.topics.root}, connector="parquet")
    feed.send(message(1, "[1]"))
    with pytest.raises(SinkUnavailable):
        feed.relay(kafka_sink, restarts=1, pause_seconds=0)
    feed.relay(kafka_sink, restarts=3, pause_seconds=0)
    assert feed.relayed() == ["[1]"]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_counted_once_after_failure_before_or_after_publish(
    spark, feed, monkeypatch, published
):
    rates = TopicRates(spark, str(feed.folder / "rates"))
    original_publish = PartitionedTable._publish
    failures = iter([True, True])

    def publish_with_failures(table, entry):
        should_fail = next(failures, False)
        if published or not should_fail:
            original_publish(table, entry)
        if should_fail:
            raise OSError("the storage went away")

    feed.send(message(1, "[1]"))
    run_with_restarts(lambda: rates.start(feed.messages, feed.routes))
    feed.send(message(2, "[2]"))
    monkeypatch.setattr(PartitionedTable, "_publish", publish_with_failures)
    with pytest.raises(StreamingQueryException):
        run_with_restarts(lambda: rates.start(feed.messages, feed.routes))
    run_with_restarts(
        lambda: rates.start(feed.messages, feed.routes), restarts=1, pause_seconds=0
    )
    assert [row.messages for row in rates.read().collect()] == [2]


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_published_comments_round_trip_through_json(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    published_df = queries.stream_comments_publish(spark, snapshot_dir)
    expected_sql = "SELECT 'comments' AS topic, * FROM forum_comments"
    assert_matches_sql(published_df.drop("value"), snapshot_dir, expected_sql)
    for row in published_df.collect():
        assert json.loads(row.value) == {name: row[name] for name in COMMENT_COLUMNS}


def test_known_addresses_are_not_geolocated_again(spark, awkward, tmp_path):
    addresses = weblog.AddressDimension(
        spark, str(tmp_path / "addresses"), max_folders=2
    )
    lookups = Lookups.of(Snapshot(spark, awkward))
    updated_lookups = Lookups(
        lookups.ip_ranges.replace("NA", "XX"), lookups.country_codes
    )
    input_dir = write_files(tmp_path / "inbox", {"1.log": log_line("10.0.0.1")})
    run_with_restarts(lambda: addresses.start(input_dir, lookups))
    initial_files = set(tmp_path.glob("addresses/load=*/*.parquet"))
    second_log = f"{log_line('10.0.0.1')}\n{log_line('10.0.0.2')}"
    write_files(
        tmp_path / "inbox", {"1.log": log_line("10.0.0.1"), "2.log": second_log}
    )
    run_with_restarts(lambda: addresses.start(input_dir, updated_lookups))
    address_rows = collect_sorted_rows(
        addresses.read().select("ip", "cca2", "requests")
    )
    assert address_rows == [("10.0.0.1", "NA", 2), ("10.0.0.2", "XX", 1)]
    assert initial_files and initial_files < set(
        tmp_path.glob("addresses/load=*/*.parquet")
    )

    rows_before = collect_sorted_rows(addresses.read())
    write_files(tmp_path / "inbox", {"3.log": log_line("10.0.0.3")})
    run_with_restarts(lambda: addresses.start(input_dir, updated_lookups))
    assert (
        addresses.table.partitions(),
        collect_sorted_rows(addresses.read())[:2],
    ) == (["2", "3"], rows_before)


def test_geolocation_service_is_called_only_for_addresses_without_cached_response(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls"

    # Fake geolocation service that fails for one address until the reply file exists.
    def fetch_location(ip: str) -> str:
        with call_log_path.open("a") as call_log:
            call_log.write(f"{ip}\n")
        return {"a": '{"country": "NA"}', "b": "{}"}.get(ip) or (
            tmp_path / "reply"
        ).read_text()

    for batch_index, client_ips in enumerate(["abc", "ab", ""]):
        log_files = (
            {f"{batch_index}.log": "\n".join(map(log_line, client_ips))}
            if client_ips
            else {}
        )
        write_files(tmp_path, {} if client_ips else {"reply": '{"country": "CC"}'})
        cached_service = CachedGeolocationService(
            spark, f"{tmp_path}/answers", LocationService(fetch_location, attempts=1)
        )
        addresses = weblog.GeolocatedAddresses(f"{tmp_path}/sightings", cached_service)
        addresses.load(write_files(tmp_path / "inbox", log_files))

    register_log_functions(Lookups(None, spark.range(0), service=cached_service))
    geolocated_df = addresses.read().selectExpr("*", "ip_country(ip)")
    assert collect_sorted_rows(geolocated_df) == [
        ("a", 1, 2, "ok", 1, "NA"),
        ("b", 1, 2, "unknown", 1, None),
        ("c", 1, 1, "ok", 3, "CC"),
    ]
    assert sorted(call_log_path.read_text().split()) == list("abccc")


def test_late_event_merges_sessions_across_days(spark, tmp_path):
    sessions = weblog.LiveSessions(spark, str(tmp_path / "sessions"))
    session_counts = []
    for n, time in enumerate(
        ["22/Nov/2015:23:15", "23/Nov/2015:00:15", "22/Nov/2015:23:45"]
    ):
        input_dir = write_files(
            tmp_path / "inbox", {f"{n}.log": log_line(time=f"{time}:00 +0000")}
        )
        sessions.start(input_dir).awaitTermination()
        session_counts.append(sessions.read().count())
    assert session_counts == [1, 2, 1]
    [(_, _, *session)] = collect_sorted_rows(sessions.read())
    assert session == [
        dt.datetime(2015, 11, 22, 23, 15),
        dt.datetime(2015, 11, 23, 0, 15),
        3,
    ]


def test_late_event_extends_long_session_without_reading_unrelated_partitions(
    spark, tmp_path
):
    def build_log_lines(ip: str, *minute_offsets: int) -> list[str]:
        times = (
            dt.datetime(2015, 11, 1) + dt.timedelta(minutes=n) for n in minute_offsets
        )
        return [log_line(ip, time=f"{time:%d/%b/%Y:%H:%M:%S} +0000") for time in times]

    sessions = weblog.LiveSessions(spark, str(tmp_path / "sessions"))
    minutes_per_day = 1440
    initial_lines = build_log_lines(
        "robot", *range(30, 9 * minutes_per_day, 30)
    ) + build_log_lines("reader", 5, 20 * minutes_per_day)
    sessions.start(
        write_files(tmp_path / "inbox", {"1.log": "\n".join(initial_lines)})
    ).awaitTermination()
    # Corrupt an unrelated day partition so that any job that reads it fails.
    [unrelated_file] = tmp_path.glob("sessions/day=2015-11-21/*.parquet")
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(original_bytes[::-1])
    late_log = "\n".join(build_log_lines("robot", 0) + build_log_lines("reader", 0))
    sessions.start(
        write_files(tmp_path / "inbox", {"2.log": late_log})
    ).awaitTermination()
    unrelated_file.write_bytes(original_bytes)
    expected = [("reader", 1), ("reader", 2), ("robot", 9 * 48)]
    assert collect_sorted_rows(sessions.read().select("ip1", "requests")) == expected


def test_topics_load_into_typed_tables_and_invalid_payloads_are_quarantined(
    spark, feed
):
    feed.routes = spark.createDataFrame([("probes", 2, "twitter")], ROUTE_SCHEMA)
    tables = TopicTables(spark, str(feed.folder / "tables"))
    user_json = '{"handle": 7, "followers": 1, "followers": 2}'
    valid_payloads = [
        f'{{"text": "\\u00e9", "tags": ["a"], "Place": "x", "user": {user_json}}}',
        '[1, {"text": "b", "tags": [], "user": {"followers": 1.0}}, [{"text": "nested"}]]',
        '[{"text": "c", "tags": ["a", null], "user": "ann"}, {"text": "d", "tags": ["a", 1]}]',
    ]
    invalid_payloads = ['"text"', "[1, null]", '{"text": "cut', "{} junk"]
    for batch in ([*valid_payloads, *invalid_payloads], valid_payloads[:1]):
        feed.send(*(message(*indexed_payload) for indexed_payload in enumerate(batch)))
        feed.relay()
        run_with_restarts(
            lambda: tables.start(feed.topics.subscribe(spark, tables.fields))
        )

    tables.register_views()
    assert collect_sorted_rows(spark.table("feed_twitter")) == [
        ("b", [], None, None, None),
        ("c", None, None, None, None),
        ("d", None, None, None, None),
        *[("é", ["a"], None, None, 2)] * 2,
    ]
    assert collect_sorted_rows(spark.table("feed_quarantine")) == [
        ("twitter", value) for value in invalid_payloads
    ]
    assert spark.table("feed_sensors").isEmpty()


def test_sessionization_handles_minimum_timestamp(spark, tmp_path):
    sessions = weblog.LiveSessions(spark, str(tmp_path / "sessions"))
    for n, line in enumerate([log_line(), log_line(time="01/Jan/0001:00:00:00 +0000")]):
        sessions.start(
            write_files(tmp_path / "inbox", {f"{n}.log": line})
        ).awaitTermination()
    assert sessions.read().count() == 2
