"""Comment thread analytics: reply metrics, thread summaries and reply trees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import HOUR_SECONDS
from footfall.operators.forest import Forest
from footfall.operators.joins import MAX_HOT_KEYS
from footfall.plans.comments.dataset import created_seconds
from footfall.sources.comments import COMMENT_PREFIX, DELETED, THREAD_PREFIX

# Target number of comments per salt bucket when aggregating a large thread.
COMMENTS_PER_PART = 1_000

# Sample 1 in N ids to detect large threads. Sampling affects only partitioning, not results.
SIZING_STEP = 100

# Only a thread's top authors can be hot keys: any other author has under 1% of its comments.
MAX_BUSY_AUTHORS = 100


def named_author() -> Column:
    """Return the author, or null for a deleted account."""
    return F.nullif("author", F.lit(DELETED)).alias("author")


def parent_comment_id() -> Column:
    """Return the parent comment's id, or null for a top-level comment."""
    is_reply = F.col("parent_id").startswith(COMMENT_PREFIX)
    parent = F.substr("parent_id", F.lit(len(COMMENT_PREFIX) + 1))
    return F.when(is_reply, parent).alias("parent")


def with_replies(comments: DataFrame, *columns: str) -> DataFrame:
    """Return each comment's id, `columns`, count of direct `replies` and `first_reply` time.

    Each row is grouped twice: under its own id, and as a reply under its parent's. Unlike a
    self-join, this scans the input once and pre-aggregates hot keys before the shuffle.
    """
    is_own = F.col("is_own")
    return (
        comments.withColumn("is_own", F.explode(F.lit([True, False])))
        .groupBy(F.when(is_own, F.col("id")).otherwise(parent_comment_id()).alias("id"))
        .agg(
            *(F.max(F.when(is_own, F.col(name))).alias(name) for name in columns),
            F.count_if(~is_own).alias("replies"),
            F.min(F.when(~is_own, created_seconds())).alias("first_reply"),
            F.bool_or(is_own).alias("is_present"),
        )
        .where("is_present")
        .drop("is_present")
    )


def reply_rates(comments: DataFrame) -> DataFrame:
    """Compute the share of comments that get a reply, by subreddit and controversiality."""
    return (
        with_replies(comments, "subreddit", "controversiality")
        .groupBy("subreddit", "controversiality")
        .agg(
            F.count("*").alias("num_comments"),
            F.count_if(F.col("replies") > 0).alias("answered"),
            F.sum("replies").alias("replies"),
        )
        .withColumn("reply_rate", F.col("answered") / F.col("num_comments"))
    )


def reply_delays(comments: DataFrame) -> DataFrame:
    """Compute time-to-first-reply metrics per subreddit, for comments that have a reply.

    Comments whose first reply predates them have an invalid timestamp and are excluded.
    """
    return (
        with_replies(
            comments.withColumn("written", created_seconds()), "subreddit", "written"
        )
        .withColumn("wait", F.col("first_reply") - F.col("written"))
        .where("wait >= 0")
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("answered"),
            F.avg("wait").alias("avg_seconds"),
            (F.count_if(F.col("wait") <= HOUR_SECONDS) / F.count("*")).alias(
                "within_an_hour"
            ),
        )
    )


def _large_threads(comments: DataFrame) -> DataFrame:
    """Find the threads large enough to cause skew, and their number of salt buckets (`parts`).

    `early_ids` maps each author who alone exceeds the bucket size to their lowest sampled id.
    """
    author_sizes = (
        comments.where(F.xxhash64("id") % SIZING_STEP == 0)
        .groupBy("link_id", "author")
        .agg((F.count("*") * SIZING_STEP).alias("size"), F.min("id").alias("id"))
    )
    is_large = F.col("size") > COMMENTS_PER_PART
    hot_author = F.when(
        is_large & F.isnotnull("author"), F.struct("size", "author", "id")
    )
    thread_sizes = author_sizes.groupBy("link_id").agg(
        F.sum("size").alias("size"),
        F.slice(
            F.sort_array(F.collect_list(hot_author), asc=False), 1, MAX_BUSY_AUTHORS
        ).alias("busy"),
    )
    hot_threads = (
        thread_sizes.where(is_large)
        .orderBy(F.desc("size"), "link_id")
        .limit(MAX_HOT_KEYS)
    )
    return hot_threads.select(
        "link_id",
        F.ceil(F.col("size") / COMMENTS_PER_PART).alias("parts"),
        F.map_from_arrays("busy.author", "busy.id").alias("early_ids"),
    )


def _partition_by_salted_thread(comments: DataFrame) -> DataFrame:
    """Repartition by link_id and salt (`part`), keeping each author of a thread in one bucket.

    Most threads have one bucket. Large threads are salted by author, or by id if author is null.
    Authors who exceed the bucket size are set to null on all but their first few comments.
    """
    salt = F.pmod(F.hash(F.coalesce("author", "id")), F.coalesce("parts", F.lit(1)))
    return (
        comments.join(F.broadcast(_large_threads(comments)), "link_id", "left")
        .withColumn("author", F.expr("IF(id > early_ids[author], NULL, author)"))
        .select(*comments.columns, salt.alias("part"))
        .repartition("link_id", "part")
    )


def summaries(comments: DataFrame) -> DataFrame:
    """Summarize each thread's size, participants, controversy, duration and top-scoring comment.

    Comments are shuffled once, into salt buckets whose distinct author counts are additive. A
    second scan of id, link_id and author detects the threads that need salting.
    """
    thread_comments = comments.where(F.col("link_id").isNotNull()).select(
        "id",
        "link_id",
        "score",
        named_author(),
        created_seconds().alias("created"),
        (F.col("parent_id") == F.col("link_id")).alias("top_level"),
        (F.col("controversiality") == 1).alias("controversial"),
    )
    # Bitwise NOT sorts scores in descending order and, unlike negation, cannot overflow.
    score_sort_key = F.struct(F.isnull("score"), F.bitwise_not("score"), "id")
    count_exprs = {
        "num_comments": F.count("*"),
        "top_level": F.count_if("top_level"),
        "controversial": F.count_if("controversial"),
        "authors": F.count_distinct("author"),
    }
    return (
        _partition_by_salted_thread(thread_comments)
        .groupBy("link_id", "part")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("created").alias("first"),
            F.max("created").alias("last"),
            F.min(score_sort_key).alias("best"),
        )
        .groupBy("link_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.timestamp_seconds(F.min("first")).alias("first_at"),
            F.timestamp_seconds(F.max("last")).alias("last_at"),
            F.min("best")["id"].alias("best_id"),
        )
    )


def reply_trees(comments: DataFrame) -> Forest:
    """Build the forest of reply trees, with `tag` marking top-level comments."""
    columns = [
        parent_comment_id(),
        F.col("link_id").alias("locality"),
        F.col("parent_id").startswith(THREAD_PREFIX).alias("tag"),
    ]
    return Forest(comments.select("id", *columns))


def depths(trees: Forest) -> DataFrame:
    """Return each comment's root and depth, and whether the root is top-level (`anchored`)."""
    return trees.roots().selectExpr(
        "id",
        "root AS root_id",
        "int(depth) AS depth",
        "coalesce(tag, false) AS anchored",
    )


def descendants(trees: Forest) -> DataFrame:
    """Return each comment's direct reply count, descendant count and subtree height."""
    return trees.subtrees().selectExpr(
        "id",
        "children AS direct_replies",
        "size - 1 AS descendants",
        "int(height) AS height",
    )
