"""Approximate aggregations that use bounded-size sketches to avoid shuffling distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A theta sketch retains the 2**14 smallest hashes. It is exact up to that many distinct values,
# has a standard error of 0.8% above that, and is unaffected by input order or duplicates.
SKETCH_BITS = 14

# Number of per-partition sketches merged together, so no task merges those of an entire scan.
MERGE_FAN_IN = 256


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_merge_group", F.floor(F.spark_partition_id() / MERGE_FAN_IN))


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return each group's exact row count (`events`) and a `sketch` of its distinct values."""
    partial_sketches = (
        _with_merge_group(df.select(*keys, value.alias("_value")))
        .groupBy(*keys, "_merge_group")
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_agg("_value", SKETCH_BITS).alias("sketch"),
        )
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("events").alias("events"), merge_sketches(F.col("sketch")).alias("sketch")
    )


def merge_sketches(sketch: Column) -> Column:
    """Return an aggregate expression that computes the union of theta sketches."""
    return F.theta_union_agg(sketch, SKETCH_BITS)


def estimate_distinct_count(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch)


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return all values with a relative frequency of at least `min_support`, with count estimates.

    Values below half that frequency are never returned. A frequent-items sketch that tracks m
    values has an error below 3.5 / m of the row count, here less than a quarter of `min_support`.
    """
    max_items_tracked = int(16 / min_support)
    top_k = int(2 / min_support)
    partial_sketches = (
        _with_merge_group(df.select(column))
        .groupBy("_merge_group")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Sketches cannot be combined on empty input; grouping by a constant returns no rows instead.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("total").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged.select(
            "total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .where(F.col("count") >= 0.75 * min_support * F.col("total"))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )
