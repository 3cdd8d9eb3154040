"""Helpers for running Python code on executors, such as a file copy or service call per row."""

import time
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BATCH_ROWS = 10_000

Result = TypeVar("Result")


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each row and flatten the results. Omitted fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            out for batch in batches for row in batch.to_pylist() for out in func(row)
        )
        while chunk := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def extend_rows(
    df: DataFrame, func: Callable[[dict], dict], columns_ddl: str
) -> DataFrame:
    """Add the columns declared in `columns_ddl`, using the values `func` returns for each row."""
    schema = StructType(df.schema.fields + StructType.fromDDL(columns_ddl).fields)
    return flat_map_rows(df, lambda row: [row | func(row)], schema)


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle.

    Spark deduplicates a stream only after the shuffle, so one task would receive every duplicate
    of a hot key. This reduces that to one row per batch. Only the keys are sent to Python.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), pa.array(range(len(keys))))

    return df.where(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(key)
    )


def with_retries(
    func: Callable[[], Result],
    retryable_errors: tuple[type[Exception], ...],
    max_attempts: int,
    backoff_seconds: float,
) -> Result:
    """Retry `func` on `retryable_errors` with exponential backoff; the final error propagates."""
    for attempt in range(max_attempts - 1):
        try:
            return func()
        except retryable_errors:
            time.sleep(backoff_seconds * 2**attempt)
    return func()
