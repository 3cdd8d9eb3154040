"""Entry points that run the conversation, network and topic analyses on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.comments.dataset import (
    get_latest_stored_versions,
    get_latest_versions,
)
from footfall.plans.community import live_threads, network, recommend, replies, threads
from footfall.plans.community.analyses import topic_profiles, topic_trends
from footfall.plans.community.topics import TopicModel, build_corpus
from footfall.sources.snapshot import Snapshot


def _load_latest_comments(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_versions(Snapshot(spark, folder).table("forum_comments"))


def reply_rate_by_controversiality(spark: SparkSession, folder: str) -> DataFrame:
    """Return reply rates by community and controversiality."""
    return threads.reply_rates(_load_latest_comments(spark, folder))


def first_reply_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return time-to-first-reply statistics for each community."""
    return threads.reply_delays(_load_latest_comments(spark, folder))


def thread_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each thread's size, participants, controversy, duration and top comment."""
    return threads.summaries(_load_latest_comments(spark, folder))


def comment_thread_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's root and depth in its reply tree."""
    return threads.depths(threads.reply_trees(_load_latest_comments(spark, folder)))


def comment_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's direct reply count, descendant count and subtree height."""
    return threads.descendants(
        threads.reply_trees(_load_latest_comments(spark, folder))
    )


def author_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's influence, measured by PageRank in the reply graph."""
    return network.influence(_load_latest_comments(spark, folder))


def community_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of communities that share authors."""
    return network.overlaps(_load_latest_comments(spark, folder))


def community_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster communities by shared authors."""
    return network.clusters(_load_latest_comments(spark, folder))


def community_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count year-over-year author migrations between communities."""
    return network.migrations(_load_latest_comments(spark, folder))


def comment_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ten-topic model, save it with its vocabulary and return each topic's top terms."""
    model = TopicModel.fit(build_corpus(_load_latest_comments(spark, folder)))
    model.save(Snapshot(spark, folder).work_path("topic_model"))
    return model.describe()


def community_topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return topic trends by community and year."""
    return topic_trends(
        get_latest_stored_versions(Snapshot(spark, folder).table("forum_comments"))
    )


def author_topic_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each author's topic profile."""
    return topic_profiles(_load_latest_comments(spark, folder))


def community_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten communities per author from pre-2015 data and print the hit rates."""
    recommended, hit_rates = recommend.backtest(_load_latest_comments(spark, folder))
    print(hit_rates)
    return recommended


def thread_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten live threads per author, as of the latest comment."""
    return live_threads.recommend_threads(_load_latest_comments(spark, folder))


def thread_recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits for thread recommendations and a popularity baseline at historical cutoffs."""
    return live_threads.backtest(_load_latest_comments(spark, folder))


def reply_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict reply probabilities for comments from 2015 onward and print the log losses."""
    versions = replies.with_features(Snapshot(spark, folder).table("forum_comments"))
    backtest = replies.backtest(get_latest_versions(versions))
    print(backtest)
    return backtest.predictions
