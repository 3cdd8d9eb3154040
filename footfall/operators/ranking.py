"""Ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources.scratch import materialize


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows in the given order, with a 1-based `position`.

    Each task keeps only its local top rows, so the unpartitioned window sees at most `n` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so a skewed
    group shuffles only `n` rows from each task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def distributed_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `position` within each group, or across all rows if `keys` is empty.

    A distributed sort spreads a large group over several partitions, which are numbered locally.
    The cumulative sum that offsets those numbers runs over just one row per group and partition.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "_run": F.struct(*keys, F.spark_partition_id().alias("task")),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    run_stats = sorted_df.groupBy("_run").agg(
        F.min("_serial").alias("first"), F.count("*").alias("size")
    )
    window = Window.partitionBy(*(f"_run.{key}" for key in keys)).orderBy("_run.task")
    offset = F.sum("size").over(window) - F.col("size") + 1 - F.col("first")
    return sorted_df.join(
        run_stats.select("_run", offset.alias("_shift")), "_run"
    ).select(*df.columns, (F.col("_serial") + F.col("_shift")).alias("position"))
