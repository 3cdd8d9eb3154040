"""Sketch-based estimates for logs where shuffling every distinct visitor is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import utc_date
from footfall.operators import sketches
from footfall.plans.weblog.enrich import VISITOR_COLUMNS

# Minimum share of all requests for an IP address to count as a heavy hitter.
HEAVY_HITTER_MIN_SHARE = 0.001


def _visitor_hash() -> Column:
    return F.xxhash64(*VISITOR_COLUMNS)


def users_per_country(geolocated: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct visitor count per country."""
    return sketches.build_distinct_sketches(
        geolocated, ["cca3"], _visitor_hash()
    ).select(
        "cca3",
        "events",
        sketches.estimate_distinct_count(F.col("sketch")).alias("users_estimate"),
    )


def daily_summaries(views: DataFrame) -> DataFrame:
    """Build an event count and visitor sketch (at most 128 KiB) per UTC day, for persisting."""
    views_with_day = views.withColumn("day", utc_date(F.unix_seconds("datetime")))
    return sketches.build_distinct_sketches(views_with_day, ["day"], _visitor_hash())


def rolling_users(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct visitors per day and over the trailing `days`, from daily summaries."""
    is_same_day = F.col("days_back") == 0
    return (
        summaries.withColumn(
            "days_back", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", "days_back").alias("day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("events"))).alias("events"),
            sketches.merge_sketches(F.when(is_same_day, F.col("sketch"))).alias("own"),
            sketches.merge_sketches(F.col("sketch")).alias("span"),
        )
        .where(F.col("events").isNotNull())
        .select(
            "day",
            "events",
            sketches.estimate_distinct_count(F.col("own")).alias("users_1d"),
            sketches.estimate_distinct_count(F.col("span")).alias(f"users_{days}d"),
        )
    )


def heavy_hitter_addresses(
    log: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find client IPs that account for at least `min_share` of all requests, such as crawlers."""
    heavy_hitters = sketches.find_frequent_values(log, "ip1", min_share)
    return heavy_hitters.withColumnRenamed("estimate", "requests_estimate")
