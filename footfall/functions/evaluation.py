"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated only once per row.

    When the optimizer pushes a filter below a projection, it inlines the projected expression
    into the filter at every reference. It cannot do that to a generator's output. Use this
    at the top level of `select` or `withColumn`. For a struct, use `inline` instead.
    """
    return F.explode(F.array(expr))
