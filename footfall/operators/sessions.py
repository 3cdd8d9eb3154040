"""Sessionization and session transitions for events with heavily skewed keys.

A window partitioned by key would put all of a crawler's events into one task. Both operators first
bucket each key's events into time slices and pre-aggregate each slice to one row. The rows per key
are then bounded by the time range (48 a day for half-hour slices) rather than by event volume.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Events with the same key and second are sorted in runs of this many sequence numbers.
SERIALS_PER_RUN = 1 << 16


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
    gap_seconds: int,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap_seconds` apart.

    An interval runs from session_start to session_end, in whole seconds. It may be a single event
    or an existing session, so new events can be merged incrementally. `measures` maps additional
    columns to aggregate functions that can be reapplied to partial results, such as sum or min.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be positive")
    agg_funcs = {"session_start": F.min, "session_end": F.max, **measures}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    start = F.unix_seconds("session_start")
    end = F.unix_seconds("session_end")

    # Intervals that start within `gap_seconds` of each other always belong to the same session.
    slices = intervals.groupBy(*keys, F.floor(start / gap_seconds).alias("_slice")).agg(
        *agg_exprs
    )

    window = Window.partitionBy(*keys).orderBy("_slice")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        slices.withColumn("_opens", start - max_previous_end > gap_seconds)
        .withColumn("_session", F.count_if("_opens").over(cumulative_window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Callable[[str], Column]],
    gap_seconds: int,
) -> DataFrame:
    """Return one row per session, splitting a key's events at gaps longer than `gap_seconds`."""
    intervals = events.withColumns(
        {"session_start": F.col(time_col), "session_end": F.col(time_col)}
    )
    return merge_sessions(intervals, keys, measures, gap_seconds)


def get_session_transitions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    value_col: str,
    gap_seconds: int,
    run_size: int = SERIALS_PER_RUN,
) -> DataFrame:
    """Return the `before` and `after` values of each pair of consecutive events in a session.

    Events are ordered by time, then by the unique `sequence_col`. Adjacent events are paired in
    progressively coarser slices: part of a second, one session gap, then the full time range. Each
    slice passes only its first and last event to the next level, so even a burst within one second
    is spread across tasks.
    """
    event = F.struct(
        F.unix_seconds(time_col).alias("second"),
        F.col(sequence_col).alias("serial"),
        F.col(value_col).alias("value"),
    )
    levels = [
        {
            "_slice": F.col("first.second"),
            "_run": F.expr(f"first.serial div {run_size}"),
        },
        {"_slice": F.expr(f"first.second div {gap_seconds}")},
        {},
    ]
    runs = events.select(*keys, event.alias("first"))
    last_event = F.col("first")
    transitions = []
    for level in levels:
        group_cols = [*keys, *level]
        # The window and the aggregation at each level reuse the same shuffle.
        sliced = runs.withColumns(level).repartition(*group_cols)
        previous_event = F.lag(last_event).over(
            Window.partitionBy(*group_cols).orderBy("first")
        )
        transitions.append(sliced.select(previous_event.alias("previous"), "first"))
        runs = sliced.groupBy(*group_cols).agg(
            F.min("first").alias("first"), F.max(last_event).alias("last")
        )
        last_event = F.col("last")
    return (
        reduce(DataFrame.union, transitions)
        .where(F.col("first.second") - F.col("previous.second") <= gap_seconds)
        .select(
            F.col("previous.value").alias("before"), F.col("first.value").alias("after")
        )
    )
