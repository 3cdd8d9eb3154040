"""List the files under a directory as a DataFrame."""

import hashlib
import re
from collections import deque
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from footfall.operators.chunks import repartition_work
from footfall.operators.sizing import MAX_SPLIT_BYTES, coalesce_small_files
from footfall.operators.tasks import extend_rows, flat_map_rows
from footfall.sources.byte_stores import FileStore, open_store
from footfall.sources.scratch import materialize
from footfall.sources.storage import Location

# Metadata and temporary paths that Spark, Hadoop and these jobs write alongside the data.
METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_(spark_|common_)?metadata|_journal|_progress"
    r"|\..+\.crc|\.spark-staging-.+|\.drafts?-[0-9a-f]{32}"
)

# Process a backlog in micro-batches of this size, so that a failure replays only one batch.
BYTES_PER_TRIGGER = 64 << 30


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's URL-decoded source file path, relative to the scanned `folder`."""
    encoded_path = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    depth = len([part for part in Location(spark, folder).uri.split("/") if part])
    return F.regexp_replace(
        F.url_decode(encoded_path), rf"\A(?:[^/]+/+){{{depth}}}", ""
    )


def watch_folder(spark: SparkSession) -> DataStreamReader:
    """Create a recursive file stream reader. Files must be fully written when they appear.

    `maxFileAge` is raised because Spark otherwise ignores files over a week older than the newest.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=BYTES_PER_TRIGGER,
    )


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file visible to Spark. Contents are read only if `content` is selected."""
    return coalesce_small_files(
        spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    )


def table_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative path and size of each data file Spark reads from a table directory."""
    return scan_files(spark, folder).select(
        relative_path(spark, folder).alias("path"), F.col("length").alias("size")
    )


def list_files(spark: SparkSession, folder: str, with_empty: bool = False) -> DataFrame:
    """Recursively list each file's relative path, name and stored size, excluding metadata files.

    Spark's own listing skips empty files and names starting with "_" or ".". Here, a single task
    walks the tree until it has one subdirectory per core, and those are then listed in parallel.
    """
    store = open_store(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism

    def expand_entry(entry: dict) -> Iterator[dict]:
        return _walk(store, entry["path"]) if entry["size"] is None else iter([entry])

    schema = "path string, size bigint"
    entries = flat_map_rows(
        spark.range(0, 1, 1, 1), lambda _: _walk(store, "", parallelism), schema
    )
    files = flat_map_rows(repartition_work(entries), expand_entry, schema)
    listing = files.select(
        "path", F.substring_index("path", "/", -1).alias("name"), "size"
    )
    return listing if with_empty else listing.where("size > 0")


def digest_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files, including empty ones, with their MD5. Hashing streams files of any size."""
    store = open_store(spark, folder)

    def compute_md5(file: dict) -> dict:
        with store.open(file["path"]) as stream:
            return {"md5": hashlib.file_digest(stream, "md5").hexdigest()}

    files = materialize(list_files(spark, folder, with_empty=True))
    return extend_rows(
        repartition_work(files, total_size(files) // MAX_SPLIT_BYTES),
        compute_md5,
        "md5 string",
    )


def total_size(files: DataFrame) -> int:
    return files.agg(F.sum("size")).first()[0] or 0


def _walk(
    store: FileStore, root: str, max_pending_dirs: int | None = None
) -> Iterator[dict]:
    """Yield files under `root` breadth-first, then any unvisited directories if stopped early."""
    pending_dirs = deque([root])
    while pending_dirs and not (
        max_pending_dirs and len(pending_dirs) >= max_pending_dirs
    ):
        for path, size in store.children(pending_dirs.popleft()):
            if METADATA_FILE_PATTERN.fullmatch(path.rpartition("/")[2]):
                continue
            if size is None:
                pending_dirs.append(path)
            else:
                yield {"path": path, "size": size}
    yield from ({"path": path, "size": None} for path in pending_dirs)
