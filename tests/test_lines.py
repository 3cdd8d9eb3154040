"""Tests for reading text, bzip2 and JSON Lines files. All file corruption is synthetic."""

import bz2
import gzip
import hashlib
import json
import os
import random

import pytest

from footfall.plans.comments.deliveries import all_objects
from footfall.plans.comments.queries import json_scan
from footfall.plans.comments.sql import JSON_SCHEMA_INFERENCE, json_fields
from footfall.session import overridden
from footfall.sources import archives
from footfall.sources.archives import unpack
from footfall.sources.lines import read_lines, read_numbered_lines
from footfall.sources.listing import list_files
from footfall.streaming.comments import start_ingest
from tests.builders import record, write_files
from tests.support import assert_same_rows, fetch_rows, collect_sorted_rows

LINES = [hashlib.sha256(str(n).encode()).hexdigest() for n in range(12_000)]
MULTI_BLOCK_BZIP2 = bz2.compress(
    "".join(f"{line}\n" for line in LINES).encode(), compresslevel=1
)
MIXED_NEWLINE_BYTES = (
    "\ufeffone\r\ntwo\rthree\n\nfour\u2028\x0b\x0c\x85still four\nfive".encode()
)


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}" for n in range(300)] for name in ("a b.log", "c/d.log")
    }
    folder = write_files(
        tmp_path, {name: "\n".join(lines) for name, lines in files.items()}
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        numbered_lines = collect_sorted_rows(read_numbered_lines(spark, folder, "file"))
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    assert numbered_lines == [(n, *line) for n, line in enumerate(lines, 1)]


@pytest.mark.parametrize("copies", [1, 25])
def test_unpack_is_all_or_nothing_per_file_regardless_of_size(spark, tmp_path, copies):
    valid_archive = MULTI_BLOCK_BZIP2 * copies
    corrupt_files = {
        "cut.bz2": valid_archive[:-3],
        "holed.bz2": valid_archive[:9000] + valid_archive[9100:],
        "headless.bz2": valid_archive[9000:],
        "later-stream.bz2": valid_archive
        + b"BZh1?"
        + MULTI_BLOCK_BZIP2[5:]
        + MULTI_BLOCK_BZIP2,
        "padded.bz2": valid_archive + bytes(8),
        "cut.gz": gzip.compress(b"text")[:-3],
    }
    unpacked = unpack(
        spark, write_files(tmp_path, corrupt_files | {"_old/.sound.bz2": valid_archive})
    )
    assert collect_sorted_rows(unpacked.damaged) == [
        (name,) for name in sorted(corrupt_files)
    ]
    assert collect_sorted_rows(unpacked.lines.groupBy("line").count()) == [
        (x, copies) for x in sorted(LINES)
    ]


def test_line_splitting_matches_spark_text_reader(spark, tmp_path):
    files = {
        "plain.txt": MIXED_NEWLINE_BYTES,
        "packed.bz2": bz2.compress(MIXED_NEWLINE_BYTES),
        "zipped.gz": gzip.compress(MIXED_NEWLINE_BYTES),
    }
    folder = write_files(tmp_path, files)
    actual = collect_sorted_rows(unpack(spark, folder).lines)
    assert (
        actual == collect_sorted_rows(read_lines(spark, folder)) and len(actual) == 18
    )


def test_unpack_reads_only_selected_files(spark, tmp_path):
    folder = write_files(tmp_path, {"a [1].txt": "wanted", "b.txt": "stale"})
    selected_df = spark.createDataFrame([("a [1].txt", 6)], "path string, size long")
    assert collect_sorted_rows(unpack(spark, folder, selected_df).lines) == [
        ("wanted",)
    ]


def split_into_blocks(data: bytes, block_size: int) -> list[bytes]:
    return [
        data[start : start + block_size] for start in range(0, len(data), block_size)
    ]


@pytest.mark.parametrize("size", range(1, 9))
def test_line_splitting_is_independent_of_block_boundaries(size):
    lines = [
        line
        for batch in archives._split_lines(split_into_blocks(MIXED_NEWLINE_BYTES, size))
        for line in batch
    ]
    assert lines == MIXED_NEWLINE_BYTES[3:].splitlines()


def try_decompress(data: bytes, block_size: int) -> bytes | None:
    try:
        return b"".join(archives._decompress_bzip2(split_into_blocks(data, block_size)))
    except archives._CorruptArchiveError:
        return None


def test_detects_truncation_at_any_offset_and_block_size():
    texts = [b"one", b"", b"three" * 500_000]
    streams = list(map(bz2.compress, texts))
    data = b"".join(streams)
    expected_by_length = {
        sum(map(len, streams[:count])): b"".join(texts[:count]) for count in (1, 2, 3)
    }
    for length in range(1, len(data) + 1):
        for block_size in (1, 7, 500):
            assert try_decompress(data[:length], block_size) == expected_by_length.get(
                length
            )


def test_detects_bit_flip_in_any_block():
    rng = random.Random(9)
    for offset in [0, 5, *rng.sample(range(len(MULTI_BLOCK_BZIP2) - 10), 20)]:
        corrupt_data = bytearray(MULTI_BLOCK_BZIP2)
        corrupt_data[offset] ^= 1 << rng.randrange(8)
        assert try_decompress(bytes(corrupt_data), 70_000) is None


def test_list_files_excludes_only_metadata_and_temporary_files(spark, tmp_path):
    data_files = {f"_old/{n}/.part/_x.bz2": "12" for n in range(40)} | {
        ".hidden": "1",
        "a%20b": "123",
    }
    ignored_files = dict.fromkeys(
        ["_SUCCESS", "_old/.x.crc", "_old/7/_temporary/0/part"], "x"
    )
    folder = write_files(tmp_path, data_files | ignored_files | {"empty": ""})
    sizes = {path: len(content) for path, content in data_files.items()}
    assert dict(list_files(spark, folder).drop("name").collect()) == sizes
    assert list_files(spark, folder, with_empty=True).count() == len(sizes) + 1


def test_json_scan_preserves_all_fields(spark, sample):
    scanned_df = json_scan(spark, sample)
    types = {name: data_type.partition("<")[0] for name, data_type in scanned_df.dtypes}
    assert types == {
        name: data_type
        for name, data_type, _ in fetch_rows(sample, JSON_SCHEMA_INFERENCE)
    }
    lines = fetch_rows(
        sample, f"SELECT line FROM ({json_fields('comment_lines', 'line')})"
    )
    columns = ["id", "body", "gilded", "score_hidden"]
    expected = [map(json.loads(line).get, columns) for (line,) in lines]
    assert_same_rows(scanned_df.select(*columns).collect(), expected)


def test_json_scan_accepts_only_single_objects_and_keeps_last_duplicate_key(
    spark, awkward
):
    lines = fetch_rows(
        awkward, f"SELECT line FROM ({json_fields('comment_lines', 'line')})"
    )
    rows = json_scan(spark, awkward).collect()
    rows_by_id = {row.id: row for row in rows}
    assert len(rows) == len(lines)
    assert not rows_by_id.keys() & {
        "in-array",
        "junk",
        "twice",
        "listed",
        "single-quoted",
        "first",
    }
    assert (rows_by_id["last"].body, rows_by_id["last"].score) == ("kept", "x")
    assert (rows_by_id["types"].body, rows_by_id["huge"].retrieved_on) == (
        '{"a":1}',
        1000.0,
    )
    assert {row.ID_2 for row in rows} == {None, "upper"}


def test_schema_inference_keeps_sparse_and_nested_fields_and_skips_malformed_lines(
    spark, tmp_path
):
    lines = [
        '{"id": "a", "n": 1}',
        "",
        "<html>",
        '{"id": "cut',
        '{"n": 1.5, "at": {"x": [true]}}',
    ]
    files = {"1.json": "\n".join(lines), "2.json.bz2": bz2.compress(lines[0].encode())}
    scanned_df = all_objects(read_lines(spark, write_files(tmp_path, files))).select(
        "id", "n", "at.x"
    )
    assert collect_sorted_rows(scanned_df) == [
        (None, 1.5, [True]),
        ("a", 1.0, None),
        ("a", 1.0, None),
    ]


def test_stream_ingests_new_file_with_old_modification_time(spark, tmp_path):
    for name in ("recent", "restored"):
        landing = write_files(tmp_path / "landing", {name: record(name)})
        if name == "restored":
            os.utime(f"{landing}/{name}", (10**9, 10**9))
        start_ingest(spark, landing, str(tmp_path / "comments")).awaitTermination()
    comments_df = spark.read.parquet(str(tmp_path / "comments"))
    assert collect_sorted_rows(comments_df.select("id")) == [("recent",), ("restored",)]
