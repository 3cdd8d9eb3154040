"""Size estimation and size-based partitioning helpers."""

from pyspark.sql import DataFrame

# Bounds on file split size under Spark's default configuration.
MIN_SPLIT_BYTES = 4 << 20
MAX_SPLIT_BYTES = 128 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table by `key` if its scan would leave most cores idle.

    Use before expensive per-row work. Larger tables are returned unchanged, so this never shuffles
    more than a few megabytes per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * estimate_size_bytes(df) < cores * MIN_SPLIT_BYTES:
        return df.repartition(cores, key)
    return df


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a file scan toward one full split per partition, stopping at one partition per core.

    Spark packs at most 32 files into a partition, however small they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(cores, estimate_size_bytes(df) // MAX_SPLIT_BYTES))
