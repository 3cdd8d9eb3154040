"""Predict which live threads each author will comment in next.

An author's affinity for a thread is heat times interest. Heat is the thread's time-decayed comment
count. Interest is 1 if the author has commented in the thread, otherwise the fraction of their
comments posted in its community, with a lower bound of `DEFAULT_INTEREST`.

Within each of these three cases, the ranking depends only on heat. The exact top N can therefore
be computed from the author's own threads, the top threads by heat in each of their communities,
and the top threads by heat overall.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY_SECONDS, HOUR_SECONDS
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import top_n_per_group
from footfall.plans.comments.dataset import created_seconds
from footfall.plans.community.recommend import NUM_RECOMMENDATIONS
from footfall.plans.community.threads import named_author
from footfall.sources.scratch import materialize

LIVE_SECONDS = 7 * DAY_SECONDS
HALF_LIFE_SECONDS = 6 * HOUR_SECONDS
DEFAULT_INTEREST = 0.01

# By default, a backtest splits the comments chronologically into this many equal-sized buckets.
BACKTEST_PARTS = 21

# Multiple cutoffs are processed together, so every step is keyed by `as_of`.
_CANDIDATE_COLUMNS = ["as_of", "author", "link_id", "subreddit"]


def recommend_threads(
    comments: DataFrame, as_of: int | None = None, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each author's top threads: author, position, link_id, subreddit and affinity.

    Only comments up to `as_of` (epoch seconds) are used. It defaults to the latest comment
    timestamp, ignoring comments whose creation time is after their retrieval time.
    """
    timestamped = _timestamped_comments(comments)
    history = _with_age(
        timestamped, [_latest_timestamp(timestamped) if as_of is None else as_of]
    ).where("age >= 0")
    top_threads = _top_threads_by_affinity(
        history.where("author IS NOT NULL"), _live_threads(history), count
    )
    return top_threads.select("author", "position", "link_id", "subreddit", "affinity")


def backtest(
    comments: DataFrame,
    cut_offs: Sequence[int] | None = None,
    count: int = 3,
    horizon_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Evaluate the top `count` recommendations at historical cutoffs against later activity.

    Returns one row per `cut_off` with eligible `authors`: those who commented before the cutoff
    and then in a live thread within the horizon. `hits` counts those who commented in a
    recommended thread, and `baseline_hits` those who commented in a top-`count` thread by heat.
    """
    timestamped = _timestamped_comments(comments)
    comments_with_age = _with_age(
        timestamped, _quantile_cutoffs(timestamped) if cut_offs is None else cut_offs
    )
    history = comments_with_age.where("age >= 0")
    active_threads = _live_threads(comments_with_age)
    author_keys = ["as_of", "author"]
    thread_keys = ["as_of", "link_id"]
    future_activity = comments_with_age.where(
        F.col("age").between(-horizon_seconds, -1)
    ).select(*author_keys, "link_id")
    actuals = materialize(
        future_activity.distinct().join(active_threads, thread_keys, "left_semi")
    )

    recommended = materialize(
        _top_threads_by_affinity(
            history.join(actuals, author_keys, "left_semi"), active_threads, count
        )
    )
    outcomes = (
        actuals.join(recommended, author_keys, "left_semi")
        .join(recommended.select(*actuals.columns, "position"), actuals.columns, "left")
        .join(
            F.broadcast(
                _top_threads_by_heat(active_threads, [], count).select(
                    *thread_keys, "heat"
                )
            ),
            thread_keys,
            "left",
        )
        .groupBy(*author_keys)
        .agg(F.min("position").alias("own"), F.min("heat").alias("hot"))
    )
    return outcomes.groupBy(F.timestamp_seconds("as_of").alias("cut_off")).agg(
        F.count("*").alias("authors"),
        F.count("own").alias("hits"),
        F.count("hot").alias("baseline_hits"),
    )


def _top_threads_by_affinity(
    authored_comments: DataFrame, active_threads: DataFrame, count: int
) -> DataFrame:
    activity = materialize(
        authored_comments.groupBy("as_of", "author", "subreddit").count()
    )
    author_totals = materialize(
        activity.groupBy("as_of", "author").agg(F.sum("count").alias("total"))
    )

    participated_threads = _join_as_of(
        authored_comments.select("as_of", "author", "link_id"),
        active_threads,
        "link_id",
    )
    author_communities = _join_as_of(
        activity.where("subreddit IS NOT NULL"), author_totals, "author"
    )
    community_candidates = _join_as_of(
        author_communities,
        _top_threads_by_heat(active_threads, ["subreddit"], count),
        "subreddit",
    )
    global_candidates = author_totals.join(
        F.broadcast(_top_threads_by_heat(active_threads, [], count)), "as_of"
    )

    scored = (
        participated_threads.selectExpr(*_CANDIDATE_COLUMNS, "heat AS affinity")
        .union(
            community_candidates.selectExpr(*_CANDIDATE_COLUMNS, "heat * count / total")
        )
        .union(
            global_candidates.select(
                *_CANDIDATE_COLUMNS, F.col("heat") * DEFAULT_INTEREST
            )
        )
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(F.max("affinity").alias("affinity"))
    )
    return top_n_per_group(
        scored, ["as_of", "author"], [F.desc("affinity"), "link_id"], count
    )


def _join_as_of(df: DataFrame, lookup: DataFrame, key_column: str) -> DataFrame:
    join_key = F.struct("as_of", key_column)
    keyed_lookup = lookup.withColumn("key", join_key).drop("as_of", key_column)
    return lookup_join(df.withColumn("key", join_key), keyed_lookup, "key").drop("key")


def _top_threads_by_heat(
    active_threads: DataFrame, group_columns: list[str], count: int
) -> DataFrame:
    return top_n_per_group(
        active_threads, ["as_of", *group_columns], [F.desc("heat"), "link_id"], count
    )


def _timestamped_comments(comments: DataFrame) -> DataFrame:
    created_at = created_seconds().alias("written")
    columns = [named_author(), "subreddit", "link_id", "retrieved_on", created_at]
    return materialize(comments.select(*columns).dropna(subset=["link_id", "written"]))


def _latest_timestamp(timestamped: DataFrame) -> int:
    return (
        timestamped.where("written <= retrieved_on").agg(F.max("written")).first()[0]
        or 0
    )


def _quantile_cutoffs(timestamped: DataFrame) -> list[int]:
    """Return the start time of each bucket except the first. The window has one row per hour."""
    by_hour = timestamped.groupBy(F.floor(F.col("written") / HOUR_SECONDS))
    hourly_counts = by_hour.agg(
        F.min("written").alias("first"), F.count("*").alias("n")
    )
    preceding_count = F.sum("n").over(Window.orderBy("first")) - F.col("n")
    bucket = F.floor(
        BACKTEST_PARTS * preceding_count / F.sum("n").over(Window.partitionBy())
    )
    cut_offs = (
        hourly_counts.withColumn("part", bucket)
        .where("part > 0")
        .groupBy("part")
        .agg(F.min("first"))
    )
    return [timestamp for _, timestamp in cut_offs.collect()]


def _with_age(timestamped: DataFrame, cut_offs: Sequence[int]) -> DataFrame:
    """Return one row per comment and cutoff (`as_of`), with its `age` in seconds at that cutoff."""
    as_of = F.explode(F.lit(sorted(set(cut_offs))).cast("array<bigint>"))
    return timestamped.withColumn("as_of", as_of).withColumn(
        "age", F.col("as_of") - F.col("written")
    )


def _live_threads(comments_with_age: DataFrame) -> DataFrame:
    heat = F.round(F.sum(F.pow(0.5, F.col("age") / HALF_LIFE_SECONDS)), 12)
    return materialize(
        comments_with_age.where(F.col("age").between(0, LIVE_SECONDS))
        .groupBy("as_of", "link_id")
        .agg(F.min("subreddit").alias("subreddit"), heat.alias("heat"))
    )
