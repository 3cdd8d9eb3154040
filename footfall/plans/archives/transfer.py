"""Copy listed archives from a mirror to a landing folder, in parallel on the executors."""

import posixpath
import uuid
from collections.abc import Callable
from functools import reduce
from http.client import HTTPException
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.chunks import split_into_chunks, repartition_work
from footfall.operators.tasks import extend_rows, with_retries
from footfall.plans.archives.inventory import CHUNK_BYTES, LARGE_BYTES, base_name
from footfall.session import cached
from footfall.sources.byte_stores import open_store, sha256_of
from footfall.sources.scratch import Scratch
from footfall.sources.storage import ManagedFolder, overwrite_parquet

ATTEMPTS = 3
RETRY_PAUSE_SECONDS = 0.5

# Target data volume per task, used to choose the number of partitions.
BYTES_PER_TASK = 1 << 30


class ArchiveTransfer:
    """Copies archives from `source`, a folder or URL, to their base names in the folder `target`.

    A copy becomes visible only after its byte count is verified, and one failed archive does not
    block the others. Runs are idempotent: files already complete in the target are skipped, so an
    interrupted transfer can be resumed by rerunning it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        large_bytes: int = LARGE_BYTES,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        self.spark = spark
        self.source = open_store(spark, source)
        self.target = open_store(spark, target)
        self.target_folder = target.rstrip("/")
        # Staging folder for partial files, even from lost executors. Deleted when the run ends.
        self.drafts = f".drafts-{uuid.uuid4().hex}"
        self.large_bytes = large_bytes
        self.chunk_bytes = chunk_bytes

    def run(self, archives: DataFrame, status_path: str) -> DataFrame:
        """Transfer `archives` (distinct fname, fsize rows); write and return a status row for each.

        `status` is one of "copied", "name_clash" (another archive has the same base name),
        "missing", "size_mismatch" (the source differs from the listed size) or "failed" (see
        `error`). For a copied archive, `action` records whether this run "copied", "repaired" or
        "skipped" it, and `bytes` and `sha256` describe the stored file.
        """
        with (
            Scratch(self.spark, "transfer") as scratch,
            ManagedFolder(self.spark, f"{self.target_folder}/{self.drafts}"),
        ):
            with cached(archives):
                plan = scratch.table(self._plan(archives))
            results = reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                self._carry_out(plan, f"{scratch.path}/parts"),
            )
            succeeded = F.col("sha256").isNotNull()
            failure_reason = F.coalesce("refusal", F.lit("failed"))
            dst_prefix = F.lit(f"{posixpath.basename(self.target_folder)}/")
            status = results.select(
                "fname",
                F.concat(dst_prefix, "name").alias("dst_path"),
                F.when(succeeded, "copied").otherwise(failure_reason).alias("status"),
                F.when(succeeded, F.col("action"))
                .otherwise(failure_reason)
                .alias("action"),
                F.when(succeeded, F.col("size")).alias("bytes"),
                "sha256",
                "error",
            )
            return overwrite_parquet(status, status_path)

    def chunk_digests(self, status: DataFrame) -> DataFrame:
        """Read back the copied files and return each chunk's byte range and SHA-256.

        An empty or failed archive has no chunks and yields one row with only its name and status.
        """
        target = self.target

        def hash_chunk(chunk: dict) -> dict:
            blocks = target.read(chunk["name"], chunk["byte_offset"], chunk["bytes"])
            return {"sha256": sha256_of(blocks)}

        files = status.select("fname", "status", base_name().alias("name"), "bytes")
        chunks = split_into_chunks(
            files.withColumnRenamed("bytes", "size"), "size", self.chunk_bytes
        )
        (total_bytes,) = status.selectExpr("coalesce(sum(bytes), 0)").first()
        digests = extend_rows(
            repartition_work(chunks, total_bytes // BYTES_PER_TASK),
            hash_chunk,
            "sha256 string",
        )
        empty_or_failed = files.where("coalesce(bytes, 0) = 0").select(
            "fname", "status"
        )
        return digests.unionByName(empty_or_failed, allowMissingColumns=True).select(
            "fname", "part_num", "byte_offset", "bytes", "sha256", "status"
        )

    def _plan(self, archives: DataFrame) -> DataFrame:
        """Look up each archive's source and target sizes and choose its copy strategy (`route`)."""
        source, target = self.source, self.target

        def get_sizes(file: dict) -> dict:
            return {
                "size": source.size(file["fname"]),
                "landed": target.size(file["name"]),
            }

        files = archives.select("fname", "fsize", base_name().alias("name"))
        name_collisions = (
            files.groupBy("name").agg((F.count("*") > 1).alias("clash")).where("clash")
        )
        files_with_sizes = extend_rows(
            repartition_work(files.join(name_collisions, "name", "left")),
            _with_error_reporting(get_sizes),
            "size bigint, landed bigint, error string",
        )
        source_size = F.col("size")
        target_size = F.col("landed")
        rejection_reason = (
            F.when(F.col("clash"), "name_clash")
            .when(F.col("error").isNotNull(), "failed")
            .when(source_size.isNull(), "missing")
            .when(source_size != F.col("fsize"), "size_mismatch")
        )
        action = F.when(target_size.isNull(), "copied").when(
            target_size == source_size, "skipped"
        )
        route = (
            F.when(rejection_reason.isNotNull(), "none")
            .when(
                target_size.eqNullSafe(source_size)
                | (source_size < max(self.large_bytes, 1)),
                "whole",
            )
            .otherwise("chunks")
        )
        return files_with_sizes.withColumns(
            {
                "refusal": rejection_reason,
                "action": action.otherwise("repaired"),
                "route": route,
            }
        )

    def _carry_out(self, plan: DataFrame, chunks_folder: str) -> list[DataFrame]:
        """Return the rejected archives and a result DataFrame for each copy route in the plan."""
        num_tasks = F.ceil(F.sum("size") / BYTES_PER_TASK)
        tasks_by_route = dict(plan.groupBy("route").agg(num_tasks).collect())

        def filter_by_route(route: str) -> DataFrame:
            return plan.where(F.col("route") == route).select(
                "fname", "name", "action", "size"
            )

        results = [
            plan.where("route = 'none'").withColumn(
                "sha256", F.lit(None).cast("string")
            )
        ]
        if "whole" in tasks_by_route:
            results.append(
                self._copy_whole(filter_by_route("whole"), tasks_by_route["whole"])
            )
        if "chunks" in tasks_by_route:
            results.append(
                self._copy_chunks(
                    filter_by_route("chunks"), tasks_by_route["chunks"], chunks_folder
                )
            )
        return results

    def _copy_whole(self, files: DataFrame, num_tasks: int) -> DataFrame:
        source = self.source
        target = self.target
        staging_folder = self.drafts

        def copy_file(file: dict) -> dict:
            name, size = file["name"], file["size"]
            if file["action"] == "skipped":
                return {"sha256": sha256_of(target.read(name, 0, size))}
            blocks = source.read(file["fname"], 0, size)
            return {"sha256": target.publish(name, blocks, size, staging_folder)}

        return extend_rows(
            repartition_work(files, num_tasks),
            _with_error_reporting(copy_file),
            "sha256 string, error string",
        )

    def _copy_chunks(
        self, files: DataFrame, num_tasks: int, chunks_folder: str
    ) -> DataFrame:
        """Fetch all chunks in parallel, then assemble each file that has no missing chunks.

        Chunks are staged in this run's scratch folder and deleted with it.
        """
        source = self.source
        target = self.target
        staging_folder = self.drafts
        chunk_store = open_store(self.spark, chunks_folder)
        chunk_bytes = self.chunk_bytes

        def fetch_chunk(chunk: dict) -> dict:
            blocks = source.read(chunk["fname"], chunk["byte_offset"], chunk["bytes"])
            chunk_store.publish(
                f"{chunk['name']}/{chunk['part_num']}", blocks, chunk["bytes"]
            )
            return {}

        def assemble_file(file: dict) -> dict:
            name, num_chunks = file["name"], file["parts"]
            if file["arrived"] < num_chunks:
                return {
                    "error": f"{file['arrived']} of {num_chunks} chunks arrived: {file['cause']}"
                }
            chunk_streams = (
                chunk_store.read(f"{name}/{i}", 0, chunk_bytes)
                for i in range(1, num_chunks + 1)
            )
            blocks = chain.from_iterable(chunk_streams)
            return {
                "sha256": target.publish(name, blocks, file["size"], staging_folder)
            }

        chunks = repartition_work(
            split_into_chunks(files, "size", chunk_bytes), num_tasks
        )
        fetch_summary = (
            extend_rows(chunks, _with_error_reporting(fetch_chunk), "error string")
            .groupBy(*files.columns, "parts")
            .agg(
                F.count_if(F.col("error").isNull()).alias("arrived"),
                F.min("error").alias("cause"),
            )
        )
        return extend_rows(
            repartition_work(fetch_summary, num_tasks),
            _with_error_reporting(assemble_file),
            "sha256 string, error string",
        )


def _with_error_reporting(func: Callable[[dict], dict]) -> Callable[[dict], dict]:
    """Wrap `func` to retry on storage and network errors, reporting a final failure in `error`."""
    retryable_errors = (OSError, HTTPException)

    def wrapper(row: dict) -> dict:
        try:
            return with_retries(
                lambda: func(row), retryable_errors, ATTEMPTS, RETRY_PAUSE_SECONDS
            )
        except retryable_errors as error:
            return {"error": f"{type(error).__name__}: {error}"}

    return wrapper
