"""Tests for manifests, transfers and end-to-end ingestion, using synthetic files and failures."""

import bz2
import hashlib
import io
import json
import os
from contextlib import suppress
from urllib.error import HTTPError

import pytest
from py4j.protocol import Py4JJavaError

from footfall.plans.archives import ingest, queries, sql, transfer
from footfall.plans.archives.transfer import ArchiveTransfer
from footfall.plans.comments.sql import (
    COMMENT_COLUMNS,
    DELIVERED,
    JSON_SCHEMA_INFERENCE,
    YEAR,
)
from footfall.sources import byte_stores
from footfall.sources.byte_stores import FileStore, WebStore
from footfall.sources.manifests import read_manifests
from tests.awkward import CORRUPT_ARCHIVES
from tests.builders import entry, epoch, manifest, record, write_files, write_snapshot
from tests.support import assert_matches_sql, fetch_rows, sort_rows, collect_sorted_rows


def read_folder_contents(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def make_file_listing_df(spark, sizes: dict):
    return spark.createDataFrame(list(sizes.items()), "fname string, fsize long")


def test_reads_only_named_top_level_entries_from_well_formed_manifests(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "nested.xml": "<all><dir><file name='deep'/></dir><file name=' a&#38;b '/></all>",
            "commented.xml": manifest(
                f"<!-- {entry('hidden')} -->", entry("", "<![CDATA[5]]>")
            ),
            "trailing.xml": manifest(entry("junk-behind")) + "<more/>",
            "unescaped.xml": '<files><file name="a&b"/></files>',
            "encoding.xml": '<?xml version="1.0" encoding="none"?>'
            + manifest(entry("x")),
        },
    )
    assert collect_sorted_rows(read_manifests(spark, folder)) == [
        ("", 5, None),
        (" a&b ", None, None),
    ]


def test_reads_manifest_from_url(spark, monkeypatch):
    # Stub the web server; the URL is fictitious.
    responses = {"https://mirror.example/set.xml": manifest(entry("a.bz2", 7)).encode()}
    monkeypatch.setattr(
        "footfall.sources.manifests.download", lambda url: responses[url]
    )
    assert collect_sorted_rows(read_manifests(spark, *responses)) == [
        ("a.bz2", 7, None)
    ]


@pytest.mark.parametrize("large_bytes", [0, 11, 1000])
def test_chunked_and_whole_file_copies_match_source(spark, tmp_path, large_bytes):
    files = {f"{size}.bz2": bytes(range(size)) for size in (0, 1, 10, 11, 95)}
    mirror = write_files(tmp_path / "a mirror", files)
    job = ArchiveTransfer(
        spark, mirror, str(tmp_path / "landing"), large_bytes, chunk_bytes=10
    )
    status_df = job.run(
        make_file_listing_df(spark, dict.fromkeys(files)), str(tmp_path / "status")
    )
    assert read_folder_contents(tmp_path / "landing") == files
    digests = {name: hashlib.sha256(data).hexdigest() for name, data in files.items()}
    assert dict(status_df.select("fname", "sha256").collect()) == digests


def test_each_chunk_is_fetched_once_across_tasks(spark, tmp_path, monkeypatch):
    offset_log = tmp_path / "asked"

    class RecordingStore(FileStore):
        def read(self, name, offset, length):
            with offset_log.open("a") as log_file:
                log_file.write(f"{offset}\n")
            return super().read(name, offset, length)

    monkeypatch.setattr(transfer, "BYTES_PER_TASK", 10)
    mirror = write_files(tmp_path / "mirror", {"a.bz2": bytes(range(95))})
    job = ArchiveTransfer(
        spark, mirror, str(tmp_path / "landing"), large_bytes=0, chunk_bytes=10
    )
    job.source = RecordingStore(f"file:{mirror}")
    job.run(make_file_listing_df(spark, {"a.bz2": 95}), str(tmp_path / "status"))
    assert read_folder_contents(tmp_path / "landing") == read_folder_contents(
        tmp_path / "mirror"
    )
    assert sorted(map(int, offset_log.read_text().split())) == list(range(0, 95, 10))


def test_rerun_repairs_partial_files_and_skips_complete_files(spark, tmp_path):
    files = {"done.bz2": b"1234", "half.bz2": b"5678", "absent.bz2": b"90"}
    landing = tmp_path / "landing"
    write_files(landing, {"done.bz2": b"1234", "half.bz2": b"56"})
    before = (landing / "done.bz2").stat()
    job = ArchiveTransfer(spark, write_files(tmp_path / "mirror", files), str(landing))

    def run_transfer():
        status_df = job.run(
            make_file_listing_df(spark, dict.fromkeys(files)), str(tmp_path / "status")
        )
        return dict(status_df.select("fname", "action").collect())

    assert run_transfer() == {
        "done.bz2": "skipped",
        "half.bz2": "repaired",
        "absent.bz2": "copied",
    }
    assert run_transfer() == dict.fromkeys(files, "skipped")
    assert read_folder_contents(landing) == files
    after = (landing / "done.bz2").stat()
    assert (after.st_ino, after.st_mtime_ns) == (before.st_ino, before.st_mtime_ns)


@pytest.mark.parametrize(
    "large_bytes, symptom", [(0, "2 of 3 chunks"), (1000, "25 of 30 bytes")]
)
def test_truncated_read_leaves_no_partial_file(
    spark, tmp_path, monkeypatch, large_bytes, symptom
):
    class TruncatingStore(FileStore):
        def read(self, name, offset, length):
            return super().read(name, offset, min(length, 25 - offset))

    monkeypatch.setattr(transfer, "RETRY_PAUSE_SECONDS", 0)
    mirror = write_files(
        tmp_path / "mirror", {"long.bz2": b"x" * 30, "short.bz2": b"y" * 20}
    )
    job = ArchiveTransfer(
        spark, mirror, str(tmp_path / "landing"), large_bytes, chunk_bytes=10
    )
    job.source = TruncatingStore(f"file:{mirror}")
    status_df = job.run(
        make_file_listing_df(spark, {"long.bz2": 30, "short.bz2": 20}),
        str(tmp_path / "status"),
    )
    failed, copied = status_df.orderBy("fname").collect()
    assert (failed.status, failed.bytes, copied.status) == ("failed", None, "copied")
    assert symptom in failed.error
    assert read_folder_contents(tmp_path / "landing") == {"short.bz2": b"y" * 20}


def test_worker_crash_during_copy_leaves_no_files(spark, tmp_path):
    class CrashingStore(FileStore):
        def read(self, name, offset, length):
            yield b"1"
            os._exit(1)

    mirror = write_files(tmp_path / "mirror", {"a.bz2": b"123"})
    job = ArchiveTransfer(spark, mirror, str(tmp_path / "landing"))
    original_source, job.source = job.source, CrashingStore(f"file:{mirror}")
    with pytest.raises(Py4JJavaError, match="worker exited"):
        job.run(make_file_listing_df(spark, {"a.bz2": 3}), str(tmp_path / "status"))
    assert read_folder_contents(tmp_path / "landing") == {}
    job.source = original_source
    job.run(make_file_listing_df(spark, {"a.bz2": 3}), str(tmp_path / "status"))
    assert read_folder_contents(tmp_path / "landing") == {"a.bz2": b"123"}


def test_transfer_prevents_path_traversal_outside_mirror(spark, tmp_path):
    write_files(
        tmp_path, {"private.bz2": b"x", "other.bz2": b"x", "mirror/public.bz2": b"y"}
    )
    names = dict.fromkeys(["../private.bz2", str(tmp_path / "other.bz2"), "bz2/"])
    job = ArchiveTransfer(spark, str(tmp_path / "mirror"), str(tmp_path / "landing"))
    status_df = job.run(make_file_listing_df(spark, names), str(tmp_path / "status"))
    assert {row.status for row in status_df.collect()} == {"missing"}


def test_web_store_requests_sizes_and_byte_ranges(monkeypatch):
    data = b"0123456789"

    # Stub the web server; the URLs are fictitious.
    def fake_urlopen(request, timeout):
        if not request.full_url.endswith("/a%20b.bz2"):
            raise HTTPError(request.full_url, 404, "not found", None, None)
        byte_range = request.get_header("Range", "bytes=0-9").removeprefix("bytes=")
        first, last = map(int, byte_range.split("-"))
        response = io.BytesIO(data[first : last + 1])
        response.status = 200 if "simple" in request.full_url else 206
        response.headers = {"Content-Length": str(len(data))}
        return response

    monkeypatch.setattr(byte_stores, "urlopen", fake_urlopen)
    store = WebStore("https://mirror.example/set/")
    assert (store.size("a b.bz2"), store.size("gone.bz2")) == (10, None)
    assert b"".join(store.read("a b.bz2", 3, 4)) == b"3456"
    with pytest.raises(OSError, match="byte ranges"):
        list(WebStore("https://simple.example").read("a b.bz2", 3, 4))


def write_delivery_snapshot(folder, files: list[tuple[str, bytes]]) -> str:
    """Write a snapshot of the files' comment lines, skipping corrupt or truncated files."""
    lines = []
    for name, data in files:
        if name not in CORRUPT_ARCHIVES:
            with suppress(ValueError):
                lines += (
                    bz2.decompress(data) if name.endswith(".bz2") else data
                ).splitlines()
    numbered_lines = [(n, "", line.decode()) for n, line in enumerate(lines)]
    return write_snapshot(folder, comment_lines=numbered_lines)


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_ingest_loads_only_valid_copied_archives(spark, request, tmp_path, snapshot):
    folder = request.getfixturevalue(snapshot)
    copied_files = fetch_rows(
        folder, f"SELECT fname, content FROM ({sql.TRANSFERS}) WHERE status = 'copied'"
    )
    expected_sql = f"SELECT {COMMENT_COLUMNS}, {YEAR} AS year FROM ({DELIVERED})"
    loaded_df = queries.archive_ingest(spark, folder)
    assert_matches_sql(
        loaded_df, write_delivery_snapshot(tmp_path, copied_files), expected_sql
    )


def holds(stored, source) -> bool:
    """Return whether stored JSON matches the source, ignoring null fields and stringification."""
    if isinstance(stored, str) and not isinstance(source, str):
        stored = json.loads(stored)
    if isinstance(source, dict):
        return all(holds(stored.get(key), source.get(key)) for key in stored | source)
    if isinstance(source, list):
        return len(stored) == len(source) and all(map(holds, stored, source))
    return stored == source


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_ingest_can_preserve_all_fields(spark, request, tmp_path, snapshot):
    folder = request.getfixturevalue(snapshot)
    copied_files = fetch_rows(
        folder, f"SELECT fname, content FROM ({sql.TRANSFERS}) WHERE status = 'copied'"
    )
    records = fetch_rows(
        write_delivery_snapshot(tmp_path, copied_files),
        f"SELECT id, {YEAR}, line FROM ({DELIVERED})",
    )
    write_snapshot(tmp_path, comment_lines=[(0, "", line) for *_, line in records])
    types = {
        name: data_type
        for name, data_type, _ in fetch_rows(str(tmp_path), JSON_SCHEMA_INFERENCE)
    }

    rows = queries.archive_ingest_all_fields(spark, folder).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        record[:2] for record in records
    )
    for row in rows:
        stored = json.loads(row.record)
        assert any(
            holds(stored, json.loads(line))
            for record_id, _, line in records
            if record_id == row.id
        )
        assert (row.fields, row.types) == (
            sorted(stored),
            [types[name] for name in sorted(stored)],
        )


def test_storage_footprint(spark, awkward, tmp_path):
    files = fetch_rows(
        awkward, "SELECT * FROM archive_files WHERE contains(fname, 'bz2')"
    )
    sizes = [len(data) for _, data in files if data]
    [(record_count,)] = fetch_rows(
        write_delivery_snapshot(tmp_path, files), f"SELECT count(*) FROM ({DELIVERED})"
    )
    [row] = queries.storage_footprint(spark, awkward).collect()
    assert row[:3] == (len(sizes), sum(sizes), record_count)
    assert row.size_ratio == row.parquet_bytes / row.raw_bytes > 0


def test_reingest_adds_no_duplicates_and_ignores_unlisted_files(spark, tmp_path):
    old_record = record("old", created_utc=epoch("2009-01-01"))
    files = {
        "a.bz2": bz2.compress(record("a").encode()),
        "b.bz2.txt": old_record,
        "c.bz2": "broken",
    }
    mirror = write_files(tmp_path / "mirror", files)

    def run_ingest(*names):
        manifests = write_files(
            tmp_path / "manifests", {"m.xml": manifest(*map(entry, names))}
        )
        return ingest.ingest(spark, manifests, mirror, str(tmp_path / "out"))

    first_run = run_ingest(*files, "d.bz2")
    statuses = [
        status
        for _, status in collect_sorted_rows(first_run.status.select("fname", "status"))
    ]
    assert statuses == ["loaded", "loaded", "damaged", "missing"]
    assert first_run.views == ["comments_2009", "comments_2014", "comments_all"]
    assert spark.table("comments_2009").drop("year").first().asDict() == json.loads(
        old_record
    )
    assert first_run.landing_bytes == sum(
        map(len, read_folder_contents(tmp_path / "mirror").values())
    )
    parquet_files = list(tmp_path.glob("out/comments/year=*/*.gz.parquet"))
    assert (
        first_run.parquet_bytes
        == sum(path.stat().st_size for path in parquet_files)
        > 0
    )
    assert [row.id for row in run_ingest("a.bz2").dataset.read().collect()] == ["a"]
