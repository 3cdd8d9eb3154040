"""Helpers for running streaming queries and incrementally updating tables from them."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

POLL_SECONDS = 1
MAX_PAUSE_SECONDS = 300

Jobs = StreamingQuery | Sequence[StreamingQuery]


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to `checkpoint_dir`.

    With a `trigger_interval` such as "1 minute", the query runs indefinitely. Without one, it
    processes all available data and stops, which suits scheduled runs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_parquet_append(
    df: DataFrame,
    root: str,
    partition_cols: str | list[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Append a stream to partitioned Parquet. Output is exactly-once when read through Spark."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(partition_cols)
        .option("path", root)
    )
    return start(writer, f"{root}/_progress", trigger_interval)


def start_incremental_update(
    table: PartitionedTable,
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `process_batch(batch_df, step_id)` per micro-batch, checkpointing under the table root.

    The table itself holds the query's state, so no watermark is needed to bound state size.
    Instead of being dropped, a late row causes its partition to be rewritten.
    """
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    )
    return start(writer, f"{table.root}/_progress", trigger_interval)


def start_running_totals(
    table: PartitionedTable,
    df: DataFrame,
    measures: Mapping[str, Callable[[str], Column]],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Maintain running aggregates in `table` from a stream with the same columns.

    `measures` maps columns to aggregate functions that can merge their own partial results, such
    as sum or min. All other columns form the grouping key.
    """
    group_cols = [name for name in table.schema.names if name not in measures]

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*group_cols).agg(
            *(agg_func(name).alias(name) for name, agg_func in measures.items())
        )

    def merge_batch(batch_df: DataFrame, step_id: str) -> None:
        table.fold_in(
            aggregate(batch_df),
            lambda existing_df, new_df: aggregate(existing_df.unionByName(new_df)),
            step_id,
        )

    return start_incremental_update(table, df, merge_batch, trigger_interval)


def run_with_restarts(
    start_jobs: Callable[[], Jobs], restarts: int = 0, pause_seconds: float = 5
) -> None:
    """Start and await queries, restarting all of them from their checkpoints if any fails.

    An unreachable sink at startup also counts as a failure, so retries continue through a long
    outage. Uses exponential backoff and raises the failure once `restarts` is exhausted.
    """
    for attempt in range(restarts):
        try:
            return _await_jobs(start_jobs())
        except (StreamingQueryException, ConnectionError) as error:
            log.warning("restarting after failure %d: %s", attempt + 1, error)
        time.sleep(pause_seconds)
        pause_seconds = min(2 * pause_seconds, MAX_PAUSE_SECONDS)
    return _await_jobs(start_jobs())


def _await_jobs(queries: Jobs) -> None:
    """Block until all queries terminate. If one fails, stop the others."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
