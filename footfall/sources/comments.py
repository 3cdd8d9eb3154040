"""Schema and parsing for comments delivered as JSON Lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from footfall.functions import json_values
from footfall.functions.text import is_blank

COMMENT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("link_id", StringType()),
        StructField("parent_id", StringType()),
        StructField("author", StringType()),
        StructField("subreddit", StringType()),
        StructField("created_utc", StringType()),
        StructField("retrieved_on", LongType()),
        StructField("score", LongType()),
        StructField("controversiality", LongType()),
        StructField("body", StringType()),
    ]
)
COMMENT_COLUMNS = tuple(COMMENT_SCHEMA.names)

# The forum's placeholder for a deleted author or body.
DELETED = "[deleted]"

# Prefixes that indicate whether a parent_id refers to a comment or a thread.
COMMENT_PREFIX = "t1_"
THREAD_PREFIX = "t3_"

# Expected JSON type of each column. Publishers write created_utc as either a string or an integer.
_JSON_FIELDS = {
    field.name: (
        json_values.INTEGER if field.dataType == LongType() else json_values.STRING
    )
    for field in COMMENT_SCHEMA
} | {"created_utc": json_values.STRING_OR_INTEGER}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the comment columns and add its parse status as `verdict`.

    The status is "record" for a single JSON object with a string id, and otherwise "blank",
    "malformed" or "no_id". A field that is missing or has the wrong JSON type becomes null, and
    the rest of the record is kept.
    """
    parse_status = (
        F.when(F.col("id").isNotNull(), "record")
        .when(F.col("is_object"), "no_id")
        .when(is_blank(F.col("line")), "blank")
        .otherwise("malformed")
    )
    parsed = json_values.with_json_fields(lines, "line", _JSON_FIELDS)
    return parsed.withColumn("verdict", parse_status).drop("is_object")


def parse_records(lines: DataFrame) -> DataFrame:
    """Replace `line` with the parsed comment columns, dropping lines that are not valid records.

    The schema is explicit, so the input is scanned once and may be a streaming DataFrame.
    """
    return classify_lines(lines).where(F.col("id").isNotNull()).drop("line", "verdict")
