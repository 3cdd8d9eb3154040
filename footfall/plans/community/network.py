"""Graph analyses of authors linked by replies and communities linked by shared authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.joins import lookup_join
from footfall.operators.overlap import find_overlapping_groups
from footfall.operators.pagerank import pagerank
from footfall.operators.ranking import top_n_per_group
from footfall.plans.comments.dataset import with_year
from footfall.plans.community.threads import named_author, parent_comment_id
from footfall.sources.scratch import Scratch, materialize

# Two communities overlap if they share at least this many authors. They are clustered together
# if their Jaccard similarity is also at least 1 / CLUSTER_ONE_IN.
MIN_SHARED_AUTHORS = 3
CLUSTER_ONE_IN = 10


def reply_edges(comments: DataFrame) -> DataFrame:
    """Materialize reply counts (weight) from one non-deleted author (src) to another (dst)."""
    with Scratch(comments.sparkSession, "replies") as scratch:
        links = comments.select("id", named_author(), parent_comment_id())
        authored_comments = scratch.table(links.where("author IS NOT NULL"))
        parents = authored_comments.selectExpr("id AS parent", "author AS dst")
        return materialize(
            lookup_join(
                authored_comments.where("parent IS NOT NULL"), parents, "parent"
            )
            .where("author != dst")
            .groupBy(F.col("author").alias("src"), "dst")
            .agg(F.count("*").alias("weight"))
        )


def influence(comments: DataFrame) -> DataFrame:
    """Return each author's number of replies received and PageRank in the reply graph."""
    edges = reply_edges(comments)
    reply_counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("replies")
    )
    return (
        pagerank(edges)
        .join(reply_counts, "node", "left")
        .selectExpr(
            "node AS author",
            "coalesce(replies, 0) AS replies_received",
            "rank AS influence",
        )
    )


def migrations(comments: DataFrame) -> DataFrame:
    """Count authors who changed primary community, by year and pair of communities.

    An author's primary community is the one they commented in most that year, with ties broken by
    ascending name. Each window partition has one row per year.
    """
    valid_comments = (
        with_year(comments).select(named_author(), "year", "subreddit").dropna()
    )
    activity = valid_comments.groupBy("author", "year", "subreddit").count()
    primary_communities = top_n_per_group(
        activity, ["author", "year"], [F.desc("count"), "subreddit"], 1
    )
    previous = F.lag(F.struct("year", "subreddit")).over(
        Window.partitionBy("author").orderBy("year")
    )
    return (
        primary_communities.withColumn("before", previous)
        .where("before.year = year - 1 AND before.subreddit != subreddit")
        .selectExpr(
            "year", "before.subreddit AS from_subreddit", "subreddit AS to_subreddit"
        )
        .groupBy("year", "from_subreddit", "to_subreddit")
        .agg(F.count("*").alias("authors"))
    )


def _memberships(comments: DataFrame) -> DataFrame:
    """Materialize distinct pairs of community (group) and author (member, null if deleted)."""
    pairs = comments.select("subreddit", named_author()).toDF("group", "member")
    return materialize(pairs.where("group IS NOT NULL").distinct())


def overlaps(comments: DataFrame, min_shared: int = MIN_SHARED_AUTHORS) -> DataFrame:
    """Return overlapping community pairs with their shared author count and Jaccard similarity."""
    return find_overlapping_groups(
        _memberships(comments).dropna(), min_shared
    ).selectExpr(
        "a AS subreddit_a",
        "b AS subreddit_b",
        "shared AS shared_authors",
        "shared / either AS jaccard",
    )


def clusters(
    comments: DataFrame,
    min_shared: int = MIN_SHARED_AUTHORS,
    one_in: int = CLUSTER_ONE_IN,
) -> DataFrame:
    """Return each community's cluster label (the cluster's minimum name) and cluster size."""
    memberships = _memberships(comments)
    components = connected_components(
        find_overlapping_groups(memberships.dropna(), min_shared, one_in)
    )
    non_root_counts = materialize(
        components.groupBy(F.col("component").alias("cluster")).count()
    )
    labelled = (
        memberships.selectExpr("group AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS subreddit", "coalesce(component, node) AS cluster")
    )
    return lookup_join(labelled, non_root_counts, "cluster", "left").selectExpr(
        "subreddit", "cluster", "coalesce(count, 0) + 1 AS cluster_size"
    )
