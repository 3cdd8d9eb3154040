"""Data quality checks for log lines dropped during parsing or enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.agents import UNKNOWN_FAMILY
from footfall.functions.text import is_blank
from footfall.functions.web import ipv4_to_long
from footfall.plans.weblog.enrich import VISITOR_COLUMNS, with_time
from footfall.plans.weblog.lookups import Lookups
from footfall.sources.access_log import SHORT_FORMAT, parse_lines
from footfall.sources.storage import overwrite_parquet


def validate_and_quarantine(
    lines: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Split lines into parsed records and quarantined lines with reasons; write and return both.

    A single pass writes the `verdict=accepted` and `verdict=quarantined` partitions under
    `output_path`, so every input line ends up in exactly one of them.
    """
    line = F.col("line")
    is_unmatched = F.col("ip1").isNull()
    reason = (
        F.when(is_unmatched & is_blank(line), "blank")
        .when(is_unmatched & line.rlike(rf"\A{SHORT_FORMAT.pattern}\z"), "short_format")
        .when(is_unmatched, "no_match")
        .when(F.col("datetime").isNull(), "bad_time")
        .when(F.col("content_size").isNull(), "bad_size")
        .when(ipv4_to_long("ip1").isNull(), "not_ipv4")
    )
    is_rejected = F.col("reason").isNotNull()
    validated = (
        with_time(parse_lines(lines, keep_unmatched=True))
        .withColumn("reason", reason)
        .withColumn("line", F.when(is_rejected, line))
        .withColumn("verdict", F.when(is_rejected, "quarantined").otherwise("accepted"))
    )
    stored = overwrite_parquet(validated, output_path, "verdict")
    metadata_columns = [name for name in lines.columns if name != "line"]
    return (
        stored.where("verdict = 'accepted'").drop("line", "reason", "verdict"),
        stored.where("verdict = 'quarantined'").select(
            *metadata_columns, "reason", "line"
        ),
    )


def enrichment_coverage(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Count lines per log_file by enrichment outcome, including unknown browser or OS families."""
    visitor_counts = (
        parse_lines(lines, VISITOR_COLUMNS, keep_unmatched=True)
        .groupBy("log_file", *VISITOR_COLUMNS)
        .agg(F.count("*").alias("lines"))
    )
    stage = (
        F.when(F.col("ip1").isNull(), "unmatched")
        .when(F.col("cca2").isNull(), "no_code")
        .when(F.col("has_country").isNull(), "no_country")
        .otherwise("enriched")
    )
    conditions = {
        name: stage == name
        for name in ("unmatched", "no_code", "no_country", "enriched")
    }
    for family_type in ("browser", "os"):
        is_unknown = F.col(f"{family_type}_family") == UNKNOWN_FAMILY
        conditions[f"unknown_{family_type}"] = conditions["enriched"] & is_unknown
    return (
        lookups.with_families(lookups.located(visitor_counts, keep_unknown=True))
        .groupBy("log_file")
        .agg(
            F.sum("lines").alias("lines"),
            *(
                F.sum(F.when(condition, F.col("lines")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
