"""End-to-end CLI tests, from raw files to printed reports. All input data is synthetic."""

import bz2
import hashlib
import json
import re

import pytest

from footfall.cli import main
from footfall.plans.archives.sql import ARCHIVE_MIRROR_AUDIT
from footfall.plans.comments.dataset import write_by_year
from footfall.plans.community import queries as community
from footfall.sources.comments import COMMENT_SCHEMA
from footfall.sources.snapshot import Snapshot
from footfall.streaming.sinks import FolderSink
from tests.builders import (
    comment,
    entry,
    epoch,
    log_line,
    manifest,
    message,
    record,
    write_files,
    write_table,
)
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns stdout with table padding removed."""

    def run_command(*args) -> str:
        main(list(map(str, args)))
        return re.sub(r" +\|", "|", capsys.readouterr().out)

    return run_command


def count_table_rows(spark, folder) -> dict[str, int]:
    return {
        path.name: spark.read.parquet(str(path)).count() for path in folder.iterdir()
    }


def test_archive_pipeline_end_to_end(spark, run, tmp_path):
    archive = bz2.compress(f"{record('a', score=1000)}\n{record('b')}\n".encode())
    mirror = write_files(tmp_path / "mirror", {"set/2014/a.bz2": archive})
    entries = entry("set/2014/a.bz2", md5=hashlib.md5(archive).hexdigest()), entry(
        "b.bz2"
    )
    source_args = (
        write_files(tmp_path / "manifests", {"set.xml": manifest(*entries)}),
        mirror,
    )
    landing = tmp_path / "load/landing"
    comments = tmp_path / "load/comments"
    late_record = record("c", created_utc=epoch("2011-01-01"))
    delivery = write_files(tmp_path / "delivery", {"1.json": late_record})

    assert "|ok|1|" in run("audit-mirror", *source_args, tmp_path / "audit")
    assert "|missing|1|" in run("ingest", *source_args, tmp_path / "load")
    assert "|skipped|1|" in run("transfer", *source_args, landing, tmp_path / "status")
    assert "|inserted|1|" in run("upsert", delivery, comments)
    assert "|json|1|\n|parquet|3|" in run("count", delivery, comments)
    assert "|Sunday|5 AM|1|" in run("comment-reports", comments, tmp_path / "warehouse")
    assert "|t3_x|3|" in run(
        "analyze", comments, "thread-summaries", tmp_path / "out", "--unique"
    )
    assert "compacted 0 years" in run("compact", comments)
    run("backfill", delivery, comments, 2014)
    run("follow-comments", delivery, tmp_path / "followed")
    for folder in (comments, tmp_path / "followed"):
        assert collect_sorted_rows(
            spark.read.parquet(str(folder)).select("id", "year")
        ) == [("c", 2011)]


def test_audit_mirror_with_empty_archive_matches_sql(spark, run, awkward, tmp_path):
    snapshot = Snapshot(spark, awkward)
    run(
        "audit-mirror",
        snapshot.unpack_manifests(),
        snapshot.unpack_mirror(),
        tmp_path / "audit",
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/audit"), awkward, ARCHIVE_MIRROR_AUDIT
    )


def test_all_five_comment_reports_are_saved_and_printed_untruncated(
    spark, run, tmp_path
):
    rows = [
        comment(str(n), score=n, created_utc=epoch("2011-01-01")) for n in range(500)
    ]
    dataset = write_by_year(
        spark.createDataFrame(rows, COMMENT_SCHEMA), f"{tmp_path}/comments"
    )
    output = run(
        "comment-reports", dataset.root, tmp_path / "warehouse", "--year", 2011
    )
    assert re.findall(r"\|(\d+)\|10\.0\|", output) == list(map(str, range(500)))
    assert sorted(count_table_rows(spark, tmp_path / "warehouse").values()) == [
        1,
        1,
        1,
        1,
        500,
    ]


def test_saved_topic_model_is_reused_for_analysis_and_labelling(spark, run, tmp_path):
    rows = [comment(str(n), body="oolong" if n < 5 else "") for n in range(100)]
    dataset = write_by_year(
        spark.createDataFrame(rows, COMMENT_SCHEMA), f"{tmp_path}/comments"
    )
    model_path = tmp_path / "model"
    labelled_path = tmp_path / "labelled"
    assert "|oolong|" in run("fit-topics", dataset.root, model_path, "--topics", 2)
    profiles = run(
        "analyze",
        dataset.root,
        "topic-profiles",
        tmp_path / "out",
        "--model",
        model_path,
    )
    assert "|ann|5|" in profiles
    write_table(
        tmp_path / "in/1.parquet",
        "comment_lines",
        [(1, "", record("a", body="Oolong"))],
    )
    run("label-comments", tmp_path / "in", model_path, labelled_path)
    assert spark.read.parquet(str(labelled_path)).first().top_terms == ["oolong"]


def test_delivery_is_audited_and_converted_with_all_fields(spark, run, tmp_path):
    delivery = write_files(
        tmp_path / "delivery", {"1.json": f"{record('a', gilded=2)}\n<html>"}
    )
    assert "|1.json|2|0|1|0|1|0|0|" in run(
        "audit-delivery", delivery, tmp_path / "quarantine"
    )
    run("convert", delivery, tmp_path / "comments", "--by-year", "--all-fields")
    converted_df = spark.read.parquet(str(tmp_path / "comments"))
    assert collect_sorted_rows(converted_df.select("id", "gilded", "year")) == [
        ("a", 2, 2014)
    ]


@pytest.mark.parametrize(
    "analysis, query",
    [
        ("depths", community.comment_thread_depth),
        ("descendants", community.comment_descendants),
        ("next-communities", community.community_recommendations),
    ],
)
def test_dataset_analysis_matches_snapshot_query(
    spark, run, awkward, tmp_path, analysis, query
):
    dataset = write_by_year(
        Snapshot(spark, awkward).table("forum_comments"), f"{tmp_path}/comments"
    )
    run("analyze", dataset.root, analysis, tmp_path / "result")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result")
    ) == collect_sorted_rows(query(spark, awkward))


def test_log_pipeline_end_to_end(spark, run, awkward, tmp_path):
    logs = write_files(
        tmp_path / "logs", {"a.log": f"{log_line()}\njunk\n{log_line()}"}
    )
    write_files(tmp_path, {"countries.csv": "Nor,NA,NAM"})
    lookup_args = (
        "--ranges",
        f"{awkward}/ip_ranges.parquet",
        "--countries",
        tmp_path / "countries.csv",
    )

    for _ in range(2):
        assert "|Firefox|1|2|1|" in run(
            "log-reports", logs, tmp_path / "warehouse", *lookup_args
        )
    exported_files = tmp_path.glob("warehouse/os_usage_export/*.csv")
    assert [path.read_text() for path in exported_files] == ["Linux,1\n"]
    run("follow-log", logs, tmp_path / "live", *lookup_args)
    row_counts = count_table_rows(spark, tmp_path / "live")
    assert row_counts == {"requests": 2, "addresses": 1, "traffic": 1, "sessions": 1}
    assert "|no_match|1|" in run("screen-log", logs, tmp_path / "screened")
    snapshot = tmp_path / "snapshot"
    run("pack", logs, snapshot, "access_lines")
    assert "|2|a.log|no_match|junk|" in run("query", snapshot, "access_log_quarantine")


def test_log_reports_with_geolocation_service(run, tmp_path):
    logs = write_files(
        tmp_path / "logs", {"a.log": f"{log_line()}\n{log_line('10.0.0.2')}"}
    )
    # Stub the service with local files. Only one of the two IP addresses has a response.
    write_files(
        tmp_path, {"countries.csv": "Nor,NA,NAM", "10.0.0.1.json": '{"country": "NA"}'}
    )
    service_url = f"file://{tmp_path}/{{ip}}.json"
    lookup_args = "--service", service_url, "--countries", tmp_path / "countries.csv"
    assert "|NAM|1|" in run("log-reports", logs, tmp_path / "warehouse", *lookup_args)
    write_files(
        tmp_path,
        {"10.0.0.1.json": "not asked again", "10.0.0.2.json": '{"country":"NA"}'},
    )
    assert "|ok|2|" in run("locate-log", logs, service_url, tmp_path / "warehouse")
    hash_key_args = "--visitor-key", "hash"
    assert "|NAM|2|" in run(
        "log-reports", logs, tmp_path / "warehouse", *lookup_args, *hash_key_args
    )


def test_find_crawlers_without_usable_reviews(spark, run, tmp_path):
    logs = write_files(tmp_path / "logs", {"a.log": log_line(agent="x")})
    reviews = [(1, "10.0.0.1", "x", "unsure"), (2, None, None, "crawler")]
    write_table(tmp_path / "reviews", "visitor_reviews", reviews)
    run("find-crawlers", logs, tmp_path / "reviews", tmp_path / "out")
    [row] = spark.read.parquet(str(tmp_path / "out")).collect()
    assert (row.verdict, row.probability) == (None, 0.5)


def test_relay(spark, run, awkward, tmp_path):
    feed_message = {
        "channel": "news",
        "published_at": "2017-02-27T10:00:00",
        "payload": "[1]",
    }
    inbox = write_files(tmp_path / "inbox", {"1.json": json.dumps(feed_message)})
    sink = FolderSink(str(tmp_path / "topics"))
    routes = f"{awkward}/feed_routes.parquet"
    relay_args = "relay", inbox, routes, tmp_path / "progress", "--folder", sink.root
    with pytest.raises(SystemExit):
        run(*relay_args, "--feed", 6)
    assert "news\t[1]" in run(*relay_args, "--inbox-format", "json", "--debug")
    assert collect_sorted_rows(sink.read(spark)) == [("007", "[1]")]


def test_feeds_are_monitored_and_consumed(spark, run, awkward, tmp_path):
    reading = message(1, '{"sensor_id": "a", "temperature": 20}')
    write_table(tmp_path / "inbox/1.parquet", "feed_messages", [reading])
    run(
        "monitor-feeds",
        tmp_path / "inbox",
        f"{awkward}/feed_routes.parquet",
        tmp_path / "tables",
    )
    assert count_table_rows(spark, tmp_path / "tables") == {"rates": 1, "sensors": 4}

    topic_args = "--folder", tmp_path / "topics"
    run(
        "relay",
        tmp_path / "inbox",
        f"{awkward}/feed_routes.parquet",
        tmp_path / "done",
        *topic_args,
    )
    run("consume-topics", tmp_path / "typed", *topic_args)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/typed/sensors")) == [
        ("a", 20.0, None, None)
    ]


def test_publish_comments(spark, run, tmp_path):
    write_table(tmp_path / "inbox/1.parquet", "forum_comments", [comment("a")])
    sink = FolderSink(str(tmp_path / "topics"))
    run(
        "publish-comments",
        tmp_path / "inbox",
        tmp_path / "progress",
        "--folder",
        sink.root,
    )
    assert [json.loads(row.value) for row in sink.read(spark).collect()] == [
        comment("a")
    ]
