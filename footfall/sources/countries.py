"""Reader for the country CSV file: name, two-letter code and three-letter code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import is_blank
from footfall.sources.lines import read_lines

COUNTRY_SCHEMA = "cn string, cca2 string, cca3 string"


def parse_countries(lines: DataFrame) -> DataFrame:
    """Parse each non-blank `line` into a country row.

    Quoted fields may contain commas and doubled quotes. Empty and missing fields become null,
    extra fields are ignored, and "NA" is treated as a regular code rather than null.
    """
    fields = F.from_csv("line", COUNTRY_SCHEMA, {"escape": '"', "mode": "PERMISSIVE"})
    return lines.where(~is_blank(F.col("line"))).select(F.inline(F.array(fields)))


def register_countries(
    spark: SparkSession, path: str, view: str = "country_codes"
) -> DataFrame:
    """Read a headerless country file and register it as a temporary view."""
    parse_countries(read_lines(spark, path)).createOrReplaceTempView(view)
    return spark.table(view)
