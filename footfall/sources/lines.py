"""Read directories of plain or compressed text files as DataFrames of lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.sources.listing import relative_path, watch_folder
from footfall.sources.scratch import materialize


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a directory as one row per `line`, including blank lines."""
    return spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("value").alias("line")
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from files as they arrive in a directory."""
    return watch_folder(spark).text(input_dir).select(F.col("value").alias("line"))


def read_numbered_lines(
    spark: SparkSession, folder: str, file_column: str
) -> DataFrame:
    """Read each `line` with its source file and a global 1-based line_id, in file name order.

    Each task numbers the lines in its own file splits. Only the per-split summary, roughly one
    row per 128 MB, is sorted globally to compute each split's starting offset.
    """
    split_keys = [file_column, "split_start"]
    lines = materialize(
        read_lines(spark, folder).select(
            relative_path(spark, folder).alias(file_column),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            "line",
        )
    )
    splits = lines.groupBy(*split_keys).agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    lines_before = F.sum("size").over(Window.orderBy(*split_keys)) - F.col("size")
    offsets = splits.select(
        *split_keys, (lines_before + 1 - F.col("first")).alias("shift")
    )
    line_id = F.col("serial") + F.col("shift")
    return lines.join(offsets, split_keys).select(
        line_id.alias("line_id"), file_column, "line"
    )
