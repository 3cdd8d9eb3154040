"""Reshape reports for charts, using a custom label order."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import string_array_literal


def level_position(label: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of `label` in `levels`, or null if it is not found."""
    return F.nullif(
        F.array_position(string_array_literal(levels), label), F.lit(0)
    ).cast("int")


def pivot_matrix(
    df: DataFrame,
    row_col: str,
    row_levels: Sequence[str],
    pivot_col: str,
    column_names: Mapping[str, str],
    value_col: str,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Pivot to one row per row level, with its `position`, and one column per pivot value.

    `column_names` maps each value of `pivot_col` to its output column name. Cells with no input
    are null, and row levels with no input are kept with all cells null.
    """
    levels = df.sparkSession.tvf.explode(string_array_literal(row_levels)).toDF(row_col)
    matrix = (
        levels.join(df, row_col, "left")
        .groupBy(row_col, level_position(F.col(row_col), row_levels).alias("position"))
        .pivot(pivot_col, list(column_names))
        .agg(agg_func(value_col))
    )
    return matrix.toDF(row_col, "position", *column_names.values()).orderBy("position")
