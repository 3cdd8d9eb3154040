"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "12 34 !?",
    "É é 🙂 ß",
    "a\x00b\x1fc\x0bd",
]

# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "count digest document file first_slot lane language lines n_words passages rank result row "
    "score set shard slot spans token_ids votes a.b back`tick"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of pseudo-words that do not recur in texts with other seeds."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    words = (
        (
            rng.choice(["the", "of", "a", "in"])
            if position % 3 == 1
            else "".join(rng.choices(syllables, k=3)) + "." * (position % 12 == 11)
        )
        for position in range(n_words)
    )
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: dict | Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with doc_id and text columns."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def changed_columns(df: DataFrame) -> set[str]:
    """Return the columns added by `with_conflicting_columns` whose values were overwritten."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert rows
    return {name for row in rows for name in CONFLICTING_COLUMNS if row[name] != "own"}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each doc_id to its column value, or to a tuple of values for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def stored(folder: str, table_name: str, column: str = "text") -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
