"""Broadcast and salted joins for lookup tables of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.sizing import estimate_size_bytes
from footfall.sources.scratch import materialize

# Maximum on-disk size at which a lookup table is broadcast.
BROADCAST_BYTES = 16 << 20

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_TASK = 1_000_000

# Only the most frequent keys are salted. Any other key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast, based on the size of its files."""
    return estimate_size_bytes(table) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small; otherwise let Spark choose the join strategy."""
    return F.broadcast(table) if is_broadcastable(table) else table


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    counted_in: DataFrame | str | None = None,
) -> DataFrame:
    """Inner or left join `df` to a materialised lookup `table` that has few rows per key.

    Uses a broadcast join if the table is small, and `salted_join` otherwise.
    """
    _check_join_type(how)
    if is_broadcastable(table):
        return df.join(F.broadcast(table), key, how)
    return salted_join(df, table, key, how, counted_in)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    counted_in: DataFrame | str | None = None,
) -> DataFrame:
    """Inner or left join `df` to `table`, salting each hot key in proportion to its row count.

    `counted_in` provides the row count per key, either as a column name in `table` or as a
    (key, count) DataFrame. If omitted, the counts are computed from `df`, which should then be
    cheap to scan twice. Rows of `table` are replicated only for hot keys. Exact duplicate rows get
    the same salt; adaptive query execution splits any skewed partition that results.
    """
    _check_join_type(how)
    if isinstance(counted_in, str):
        hot_keys = _find_hot_keys(table.select(key, counted_in))
    else:
        key_counts = df.groupBy(key).count() if counted_in is None else counted_in
        hot_keys = materialize(_find_hot_keys(key_counts))
    is_hot_key = F.col(key).eqNullSafe(F.col("_hot"))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(F.broadcast(hot_keys), is_hot_key, "left").select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), n_salts).alias("_salt")
    )
    replicated = table.join(F.broadcast(hot_keys), is_hot_key, "left").select(
        *table.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    frequent_keys = key_counts.toDF("_hot", "rows").where(F.col("rows") > ROWS_PER_TASK)
    top_keys = frequent_keys.orderBy(F.desc("rows"), "_hot").limit(MAX_HOT_KEYS)
    return top_keys.select(
        "_hot", F.ceil(F.col("rows") / ROWS_PER_TASK).alias("_salts")
    )


def _check_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
