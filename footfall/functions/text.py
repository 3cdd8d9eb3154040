"""Column expressions and SQL quoting helpers for plain text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TERM_LENGTH = 3

# Escape "$" because Spark applies "${...}" variable substitution even inside SQL string literals.
_SQL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return f"'{text.translate(_SQL_ESCAPES)}'"


def quoted_name(name: str) -> str:
    """Escape and backtick-quote `name` as a column identifier."""
    return f"`{name.replace('`', '``')}`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return F.expr(
        f"CAST(array({', '.join(map(sql_literal, values))}) AS ARRAY<STRING>)"
    )


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def extract_terms(text: Column) -> Column:
    """Extract all sequences of three or more Unicode letters, lowercased and in order."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{{MIN_TERM_LENGTH},}}"), 0
    )
