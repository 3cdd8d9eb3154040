"""Activity reports over comments with a `year` column. Input rows are not deduplicated.

On the year-partitioned dataset, reports that filter by year read only the matching partitions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import (
    HOURS,
    PACIFIC_TIMEZONE,
    WEEKDAYS,
    hour_label,
    hour_of_week,
    weekday_label,
)
from footfall.operators.ranking import top_n_per_group, top_n_rows
from footfall.operators.reshape import level_position, pivot_matrix
from footfall.plans.comments.dataset import (
    ALL_YEARS_VIEW,
    created_seconds,
    register_year_views,
)
from footfall.session import side_by_side
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.scratch import materialize
from footfall.sources.warehouse import Warehouse

# Default years, thresholds and row limits for the reports.
REPORT_YEAR = 2014
LENGTH_YEARS = (2010, 2011, 2012)
HIGH_SCORE = 1000
SCORE_RANGE = (-200, 2000)
TOP_COMMUNITIES = 20

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def count_by_year(comments: DataFrame) -> DataFrame:
    """Count comments per year, ordered by year ascending with nulls first."""
    return (
        comments.groupBy("year").agg(F.count("*").alias("num_comments")).orderBy("year")
    )


def count_by_hour_of_week(
    comments: DataFrame,
    year: int,
    min_score: int,
    zone: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count a UTC year's total and high-scoring comments per group and hour of week in `zone`."""
    return (
        comments.where(F.col("year") == year)
        .groupBy(*group_cols, hour_of_week(created_seconds(), zone).alias("slot"))
        .agg(
            F.count_if(F.col("score") >= min_score).alias("score_gt_1k"),
            F.count("*").alias("num_comments"),
        )
        .withColumns(
            {"day": weekday_label(F.col("slot")), "hour": hour_label(F.col("slot"))}
        )
    )


def count_by_weekday(comments: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count a year's comments per UTC weekday, ordered by count ascending."""
    hourly_counts = count_by_hour_of_week(comments, year, HIGH_SCORE, "UTC")
    weekday_counts = hourly_counts.groupBy("day").agg(
        F.sum("num_comments").alias("counts")
    )
    return top_n_rows(weekday_counts, ["counts", "day"], len(WEEKDAYS))


def best_time(
    comments: DataFrame,
    year: int = REPORT_YEAR,
    min_score: int = HIGH_SCORE,
    zone: str = PACIFIC_TIMEZONE,
) -> DataFrame:
    """Count comments scoring at least `min_score`, per local weekday and hour with any comments."""
    return count_by_hour_of_week(comments, year, min_score, zone).select(
        "day", "hour", "score_gt_1k"
    )


def stored_best_time(
    comments: DataFrame,
    warehouse: Warehouse,
    year: int = REPORT_YEAR,
    min_score: int = HIGH_SCORE,
    zone: str = PACIFIC_TIMEZONE,
    table: str | None = None,
) -> DataFrame:
    """Return the `best_time` table (`best_time_<year>` by default), creating it only if missing."""
    counts = best_time(comments, year, min_score, zone)
    return warehouse.create_if_absent(table or f"best_time_{year}", counts)


def best_time_per_community(
    comments: DataFrame,
    year: int = REPORT_YEAR,
    min_score: int = HIGH_SCORE,
    zone: str = PACIFIC_TIMEZONE,
) -> DataFrame:
    """Return each community's hour of the week with the most high scores, the earliest on ties."""
    community_comments = comments.where(F.col("subreddit").isNotNull())
    hourly_counts = count_by_hour_of_week(
        community_comments, year, min_score, zone, ["subreddit"]
    ).where("score_gt_1k > 0")
    best_hours = top_n_per_group(
        hourly_counts, ["subreddit"], [F.desc("score_gt_1k"), "slot"], 1
    )
    return best_hours.select("subreddit", "day", "hour", "score_gt_1k", "num_comments")


def weekday_by_hour(best_times: DataFrame) -> DataFrame:
    """Pivot `best_time` to seven weekday rows by 24 hour columns, for a heat map."""
    column_names = {hour: f"h_{hour.replace(' ', '').lower()}" for hour in HOURS}
    return pivot_matrix(
        best_times, "day", WEEKDAYS, "hour", column_names, "score_gt_1k"
    )


def hour_by_weekday(best_times: DataFrame) -> DataFrame:
    """Pivot `best_time` to 24 hour rows by seven weekday columns."""
    column_names = {day: day.lower() for day in WEEKDAYS}
    return pivot_matrix(best_times, "hour", HOURS, "day", column_names, "score_gt_1k")


def unpivot_best_times(best_times: DataFrame) -> DataFrame:
    """Unpivot `best_time` to long format, with positions for a heat map whose y axis points up."""
    return best_times.unpivot(["day", "hour"], None, "variable", "value").withColumns(
        {
            "day_position": level_position(F.col("day"), WEEKDAYS),
            "hour_position": level_position(F.col("hour"), HOURS[::-1]),
        }
    )


def register_years_view(
    comments: DataFrame, years: Sequence[int] = LENGTH_YEARS
) -> DataFrame:
    """Register and return a view of `years`, e.g. `comments_2010_2011_2012`, keeping duplicates."""
    view = "_".join(["comments", *map(str, years)])
    comments.where(F.col("year").isin(*years)).createOrReplaceTempView(view)
    return comments.sparkSession.table(view)


def length_by_score(
    comments: DataFrame, score_range: tuple[int, int] = SCORE_RANGE
) -> DataFrame:
    """Compute the mean body length in characters and its standard error for each score in range.

    Null bodies are excluded from the length statistics but count in the standard error's divisor.
    """
    body_length = F.length("body")
    comment_count = F.count("*")
    return (
        comments.where(F.col("score").between(*score_range))
        .groupBy("score")
        .agg(
            F.avg(body_length).alias("avg_comment_length"),
            (F.stddev_samp(body_length) / F.sqrt(comment_count)).alias(
                "se_comment_length"
            ),
            comment_count.alias("num_comments"),
        )
        .orderBy("score")
    )


def top_communities(
    comments: DataFrame, year: int = REPORT_YEAR, top_n: int = TOP_COMMUNITIES
) -> DataFrame:
    """Return a year's top communities by comment count, breaking ties by name ascending."""
    year_comments = comments.where(F.col("year") == year)
    counts = year_comments.groupBy("subreddit").agg(F.count("*").alias("num_comments"))
    return top_n_rows(counts, [F.desc("num_comments"), "subreddit"], top_n)


def yearly_ranks(comments: DataFrame, top_n: int = TOP_COMMUNITIES) -> DataFrame:
    """Return each year's top communities, with their share of comments and previous-year rank.

    The previous rank may be far outside `top_n`. It is computed by counting the communities that
    ranked ahead of each top community, which avoids a full sort of any year. The broadcast tables
    have at most `top_n` rows per year.
    """
    counts = materialize(
        comments.dropna(subset=["year", "subreddit"])
        .groupBy("year", "subreddit")
        .agg(F.count("*").alias("num_comments"))
    )
    top_per_year = top_n_per_group(
        counts, ["year"], [F.desc("num_comments"), "subreddit"], top_n
    )
    totals = counts.groupBy("year").agg(F.sum("num_comments").alias("total"))

    sort_key = F.struct((-F.col("num_comments")).alias("size"), "subreddit").alias(
        "standing"
    )
    previous_keys = counts.select(
        (F.col("year") + 1).alias("year"), "subreddit", sort_key
    )
    top_previous_keys = previous_keys.join(
        F.broadcast(top_per_year), ["year", "subreddit"], "left_semi"
    )
    previous_ranks = (
        previous_keys.select("year", F.col("standing").alias("rival"))
        .join(F.broadcast(top_previous_keys), "year")
        .where(F.col("rival") <= F.col("standing"))
        .groupBy("year", "subreddit")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    share = (F.col("num_comments") / F.col("total")).alias("share")
    return (
        top_per_year.join(F.broadcast(totals), "year")
        .join(F.broadcast(previous_ranks), ["year", "subreddit"], "left")
        .select(
            "year", "position", "subreddit", "num_comments", share, "previous_position"
        )
    )


def score_quantiles(
    comments: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile score per community and year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        comments.dropna(subset=["year", "score"])
        .groupBy("subreddit", "year")
        .agg(
            F.count("*").alias("num_comments"),
            F.percentile_approx("score", list(quantiles.values()), accuracy).alias(
                "scores"
            ),
        )
        .withColumns(
            {name: F.col("scores")[index] for index, name in enumerate(quantiles)}
        )
        .drop("scores")
    )


def run_reports(
    dataset: PartitionedTable,
    warehouse: Warehouse,
    year: int = REPORT_YEAR,
    length_years: Sequence[int] = LENGTH_YEARS,
) -> dict[str, DataFrame]:
    """Register the dataset's views, save all five reports to the warehouse and return them by name.

    The best-time table is reused if it exists. The other four are overwritten.
    """
    register_year_views(dataset)
    comments = dataset.spark.table(ALL_YEARS_VIEW)
    reports_to_overwrite = {
        "comments_per_year": count_by_year(comments),
        "comments_per_weekday": count_by_weekday(comments, year),
        "length_by_score": length_by_score(register_years_view(comments, length_years)),
        "top_communities": top_communities(comments, year),
    }
    # Reports are small (bounded by the calendar, score range or top N). One file preserves order.
    write_jobs = {
        name: partial(warehouse.replace, name, df.coalesce(1))
        for name, df in reports_to_overwrite.items()
    } | {"best_time_to_comment": partial(stored_best_time, comments, warehouse, year)}
    return dict(zip(write_jobs, side_by_side(dataset.spark, *write_jobs.values())))
