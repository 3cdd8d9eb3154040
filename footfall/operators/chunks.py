"""Split files into byte ranges and distribute the work across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_chunks(files: DataFrame, size_col: str, chunk_bytes: int) -> DataFrame:
    """Explode each file into one row per chunk, adding part_num, parts, byte_offset and bytes.

    Part numbers start at 1. Chunks are never empty, so files with a zero or null size are dropped.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    return (
        files.where(F.col(size_col) > 0)
        .selectExpr("*", f"int((`{size_col}` - 1) div {chunk_bytes} + 1) AS parts")
        .selectExpr("*", "explode(sequence(1, parts)) AS part_num")
        .selectExpr("*", f"(part_num - 1L) * {chunk_bytes} AS byte_offset")
        .selectExpr("*", f"least({chunk_bytes}, `{size_col}` - byte_offset) AS bytes")
    )


def repartition_work(work_items: DataFrame, n_partitions: int = 1) -> DataFrame:
    """Repartition work items into `n_partitions` partitions, with a minimum of one per core.

    The rows are tiny, so Spark would otherwise process them all in one task. Round-robin
    partitioning is uneven with few rows, so range partitioning is used when `n_partitions` > 1.
    That scans the input twice, so it should be materialised or come from a shuffle.
    """
    cores = work_items.sparkSession.sparkContext.defaultParallelism
    if n_partitions <= 1:
        return work_items.repartition(cores)
    return work_items.repartitionByRange(
        max(n_partitions, cores), F.xxhash64(*work_items.columns)
    )
