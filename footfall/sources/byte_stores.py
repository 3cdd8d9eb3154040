"""Byte-level file access from within Spark tasks. I/O is streamed to support very large files."""

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

from pyarrow import fs
from pyspark.sql import SparkSession

from footfall.sources.storage import Location

BLOCK_BYTES = 1 << 20
WEB_SCHEMES = ("http", "https")
WEB_TIMEOUT_SECONDS = 60


def is_safe_relative_path(name: str) -> bool:
    """Return whether an untrusted name is a plain relative path with no path traversal."""
    return "\0" not in name and not {"", ".", ".."} & set(name.split("/"))


def is_web_url(location: str) -> bool:
    return urlsplit(location).scheme in WEB_SCHEMES


def download(url: str) -> bytes:
    """Download a small document, such as a manifest or an API response, into memory."""
    with urlopen(url, timeout=WEB_TIMEOUT_SECONDS) as response:
        return response.read()


def sha256_of(blocks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for block in blocks:
        digest.update(block)
    return digest.hexdigest()


def _read_blocks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length > 0 and (block := stream.read(min(BLOCK_BYTES, length))):
        length -= len(block)
        yield block


class FileStore:
    """Access to files under a root directory on a mounted disk, HDFS or an object store."""

    def __init__(self, uri: str):
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            self._fs = fs.LocalFileSystem()
            self._root = "/" + rest.lstrip("/")
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self._fs, self._root = fs.FileSystem.from_uri(
                f"{scheme}:{quote(rest, safe='/:@')}"
            )

    def _path(self, name: str) -> str:
        if not is_safe_relative_path(name):
            raise ValueError(f"{name!r} is not a relative path inside {self._root}")
        return f"{self._root}/{name}"

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if there is no such file under the root."""
        if not is_safe_relative_path(name):
            return None
        info = self._fs.get_file_info(self._path(name))
        return info.size if info.is_file else None

    def children(self, folder: str) -> list[tuple[str, int | None]]:
        """List (path, size) for each direct child of `folder`. Size is None for directories."""
        selector = fs.FileSelector(self._path(folder) if folder else self._root)
        return [
            (
                posixpath.join(folder, info.base_name),
                info.size if info.is_file else None,
            )
            for info in self._fs.get_file_info(selector)
            if info.type in (fs.FileType.File, fs.FileType.Directory)
        ]

    def open(self, name: str) -> BinaryIO:
        return self._fs.open_input_file(self._path(name))

    def read(self, name: str, offset: int, length: int) -> Iterator[bytes]:
        with self.open(name) as stream:
            stream.seek(offset)
            yield from _read_blocks(stream, length)

    def publish(
        self, name: str, blocks: Iterable[bytes], size: int, temp_dir: str = ""
    ) -> str:
        """Write a file and return its SHA-256. It is committed only if its length equals `size`.

        Each attempt writes its own hidden temporary file in the existing subdirectory `temp_dir`,
        so retried and speculative tasks never see each other's partial writes.
        """
        path = self._path(name)
        temp_path = self._path(posixpath.join(temp_dir, f".draft-{uuid.uuid4().hex}"))
        digest = hashlib.sha256()
        self._fs.create_dir(posixpath.dirname(path))
        try:
            with self._fs.open_output_stream(temp_path, compression=None) as stream:
                for block in blocks:
                    digest.update(block)
                    stream.write(block)
            bytes_written = self._fs.get_file_info(temp_path).size
            if bytes_written != size:
                raise OSError(f"{name}: received {bytes_written} of {size} bytes")
            self._fs.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                self._fs.delete_file(temp_path)
            raise
        return digest.hexdigest()


class WebStore:
    """Read-only HTTP access to files under a base URL."""

    def __init__(self, url: str):
        self._url = url.rstrip("/")

    def _request(self, name: str, **options):
        request = Request(f"{self._url}/{quote(name)}", **options)
        return urlopen(request, timeout=WEB_TIMEOUT_SECONDS)

    def size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if the server has no such file."""
        if not is_safe_relative_path(name):
            return None
        try:
            with self._request(name, method="HEAD") as response:
                length = response.headers.get("Content-Length")
        except HTTPError as error:
            if error.code in (404, 410):
                return None
            raise
        if length is None:
            raise OSError(f"{name}: the server states no length")
        return int(length)

    def read(self, name: str, offset: int, length: int) -> Iterator[bytes]:
        if length == 0:
            return
        headers = {"Range": f"bytes={offset}-{offset + length - 1}"}
        with self._request(name, headers=headers) as response:
            if offset and response.status != 206:
                raise OSError(f"{name}: the server does not serve byte ranges")
            yield from _read_blocks(response, length)


def open_store(spark: SparkSession, location: str) -> FileStore | WebStore:
    """Create a store for use in tasks. Paths without a scheme resolve as they do in Spark."""
    if is_web_url(location):
        return WebStore(location)
    return FileStore(Location(spark, location).uri)
