"""Read lines from directories of archives, some of which may be corrupt.

Spark's own reader either fails on a corrupt file or silently truncates it. Integrity is only known
at EOF, so each file is decompressed once, as a stream, into a staging table of lines. Downstream
work, including parsing, is then parallelized regardless of the original file size.
"""

import bz2
import gzip
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.chunks import repartition_work
from footfall.operators.joins import lookup_join
from footfall.sources.byte_stores import BLOCK_BYTES, FileStore, open_store
from footfall.sources.listing import list_files, total_size
from footfall.sources.scratch import materialize

# Decompression is slow, so each task gets less data than a typical input split.
BYTES_PER_TASK = 16 << 20

# Each row is either a line or an end-of-file marker with the file's integrity status.
_STAGING_SCHEMA = pa.schema(
    {"path": pa.string(), "line": pa.binary(), "is_intact": pa.bool_()}
)


class _CorruptArchiveError(Exception):
    """The archive is corrupt. Storage errors, by contrast, fail the task so that it is retried."""


@dataclass(frozen=True)
class UnpackResult:
    """The lines of the valid files (`line`) and the paths of the corrupt files (`path`)."""

    lines: DataFrame
    damaged: DataFrame


def unpack(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> UnpackResult:
    """Read the plain, ".bz2" and ".gz" files in a directory, dropping all lines of corrupt files.

    A bzip2 file of any size is valid if it contains only complete streams. `only` is a materialized
    DataFrame with the relative path and size of each file to read; by default all files are read.
    """
    files = materialize(list_files(spark, folder)) if only is None else only
    paths = repartition_work(
        files.select("path"), 1 + total_size(files) // BYTES_PER_TASK
    )
    stage_files = partial(_stage_files, store=open_store(spark, folder))
    staged = materialize(
        paths.mapInArrow(stage_files, "path string, line binary, is_intact boolean")
    )

    corrupt_files = materialize(
        staged.where("NOT is_intact").select("path", "is_intact")
    )
    lines = staged.where("line IS NOT NULL").select(
        "path", F.col("line").cast("string")
    )
    valid_lines = lookup_join(lines, corrupt_files, "path", "left").where(
        "is_intact IS NULL"
    )
    return UnpackResult(valid_lines.select("line"), corrupt_files.select("path"))


def _stage_files(
    batches: Iterable[pa.RecordBatch], store: FileStore
) -> Iterator[pa.RecordBatch]:
    def build_batch(path: str, lines: list, is_intact: bool | None) -> pa.RecordBatch:
        status = pa.repeat(pa.scalar(is_intact, pa.bool_()), len(lines))
        return pa.record_batch(
            [pa.repeat(path, len(lines)), lines, status], schema=_STAGING_SCHEMA
        )

    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with store.open(path) as stream:
                for lines in _split_lines(_text(path, stream)):
                    yield build_batch(path, lines, None)
        except _CorruptArchiveError:
            yield build_batch(path, [None], False)
        else:
            yield build_batch(path, [None], True)


def _text(path: str, stream: BinaryIO) -> Iterator[bytes]:
    if path.endswith(".bz2"):
        return _decompress_bzip2(_read_blocks(stream))
    return _decompress_gzip(stream) if path.endswith(".gz") else _read_blocks(stream)


def _read_blocks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, BLOCK_BYTES), b"")


def _decompress_bzip2(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress bzip2 data. `bz2.open` would silently treat a corrupt later stream as padding."""
    decompressor = None
    for data in blocks:
        while data or decompressor and not decompressor.needs_input:
            decompressor = decompressor or bz2.BZ2Decompressor()
            try:
                yield decompressor.decompress(data, BLOCK_BYTES)
            except OSError as error:
                raise _CorruptArchiveError from error
            decompressor, data = (
                (None, decompressor.unused_data)
                if decompressor.eof
                else (decompressor, b"")
            )
    if decompressor:
        raise _CorruptArchiveError


def _decompress_gzip(stream: BinaryIO) -> Iterator[bytes]:
    try:
        yield from _read_blocks(gzip.GzipFile(fileobj=stream, mode="rb"))
    except (gzip.BadGzipFile, zlib.error, EOFError) as error:
        raise _CorruptArchiveError from error


def _split_lines(blocks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield batches of lines, split on the same line endings as Spark's text source."""
    pending, bom = [], BOM_UTF8
    for block in blocks:
        # A carriage return at the end of a block may be the first half of a CRLF.
        end = max(block.rfind(b"\n"), block.rfind(b"\r", 0, -1)) + 1
        if end:
            yield b"".join([*pending, block[:end]]).removeprefix(bom).splitlines()
            pending, bom = [], b""
        pending.append(block[end:])
    if remainder := b"".join(pending).removeprefix(bom):
        yield remainder.splitlines()
