"""Convert, count and profile comment deliveries in JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import json_values
from footfall.functions.text import is_blank
from footfall.plans.comments.dataset import (
    ARCHIVE_COMPRESSION,
    created_seconds,
    with_year,
)
from footfall.sources.comments import classify_lines, parse_records
from footfall.sources.json_objects import ObjectSchema
from footfall.sources.lines import read_lines
from footfall.sources.scratch import materialize
from footfall.sources.storage import overwrite_parquet

CONVERTED_VIEW = "comments_converted"


def convert_to_parquet(
    lines: DataFrame, target_path: str, view: str = CONVERTED_VIEW
) -> DataFrame:
    """Overwrite the Parquet dataset at `target_path` with the parsed records and register a view.

    This takes one pass over the input, without a shuffle.
    """
    records = parse_records(lines.select("line"))
    overwrite_parquet(
        records, target_path, compression=ARCHIVE_COMPRESSION
    ).createOrReplaceTempView(view)
    return lines.sparkSession.table(view)


def all_objects(lines: DataFrame) -> DataFrame:
    """Parse each line that is a single JSON object, keeping all fields, including nested ones.

    For duplicate keys, the last value is used. Schema inference requires an extra pass.
    """
    objects = json_values.parse_json_objects(lines, "line")
    return objects.select(
        F.inline(F.array(ObjectSchema.infer(objects, "object").typed("object")))
    )


def parse_full_records(lines: DataFrame) -> tuple[DataFrame, ObjectSchema]:
    """Parse like `all_objects`; return the records with an id, with `year` added, and the schema."""
    id_sql = json_values.variant_field_sql("object", "id", json_values.STRING)
    created_utc_sql = json_values.variant_field_sql(
        "object", "created_utc", json_values.STRING_OR_INTEGER
    )
    records = json_values.parse_json_objects(lines, "line").where(
        f"{id_sql} IS NOT NULL"
    )
    schema = ObjectSchema.infer(records, "object", reserved=["year"])
    records_with_year = with_year(
        records.withColumn("created_utc", F.expr(created_utc_sql))
    )
    return (
        records_with_year.select(F.inline(F.array(schema.typed("object"))), "year"),
        schema,
    )


def count_rows(spark: SparkSession, json_folder: str, parquet_root: str) -> DataFrame:
    """Count the rows in a JSON Lines folder and in a Parquet dataset, regardless of schema.

    Every non-blank line counts as a row. No JSON is parsed and no Parquet column is read.
    """
    json_rows = read_lines(spark, json_folder).where(~is_blank(F.col("line")))
    parquet_rows = spark.read.schema("unread int").parquet(parquet_root)
    json_count, parquet_count = (
        df.select(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in (("json", json_rows), ("parquet", parquet_rows))
    )
    return json_count.union(parquet_count)


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count of each top-level JSON field across all lines.

    Mixed integers and floats widen to double. Other mixed types and all-null fields become string.
    """
    json_type = F.col("kind")
    non_null_count = F.count_if(json_type != "null")

    def has_only_types(*json_types: str) -> Column:
        return F.count_if(json_type.isin(*json_types)) == non_null_count

    data_type = (
        F.when(non_null_count == 0, "string")
        .when(has_only_types("integer"), "bigint")
        .when(has_only_types("integer", "number"), "double")
        .when(has_only_types("boolean"), "boolean")
        .when(has_only_types("object"), "struct")
        .when(has_only_types("array"), "array")
        .otherwise("string")
    )
    fields = json_values.explode_json_fields(lines.select("line"), "line")
    return fields.groupBy("field").agg(
        data_type.alias("data_type"), non_null_count.alias("filled")
    )


def audit_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count each src_file's lines by verdict, and write rejected lines to `quarantine_path`.

    `bad_time` counts records without a valid timestamp, and `repeated` counts records whose id
    also appears at a lower line_id. A file's duplicate count is its record count minus the number
    of ids first seen in it, which avoids sorting all rows that share an id.
    """
    verdict = F.col("verdict")
    is_rejected = verdict.isin("malformed", "no_id")
    is_record = verdict == "record"
    classified_lines = materialize(
        classify_lines(lines).select(
            "line_id",
            "src_file",
            "verdict",
            "id",
            (is_record & created_seconds().isNull()).alias("bad_time"),
            F.when(is_rejected, F.col("line")).alias("line"),
        )
    )
    rejected_lines = classified_lines.where(is_rejected).select(
        "line_id", "src_file", verdict.alias("reason"), "line"
    )
    overwrite_parquet(rejected_lines, quarantine_path)

    counts = classified_lines.groupBy("src_file").agg(
        F.count("*").alias("lines"),
        *(
            F.count_if(verdict == name).alias(name)
            for name in ("blank", "malformed", "no_id")
        ),
        F.count_if(is_record).alias("records"),
        F.count_if("bad_time").alias("bad_time"),
    )
    first_seen_counts = (
        classified_lines.where(is_record)
        .groupBy("id")
        .agg(F.min_by("src_file", "line_id").alias("src_file"))
        .groupBy("src_file")
        .agg(F.count("*").alias("debuts"))
    )
    duplicate_count = F.col("records") - F.coalesce("debuts", F.lit(0))
    return (
        counts.join(first_seen_counts, "src_file", "left")
        .withColumn("repeated", duplicate_count)
        .drop("debuts")
    )
