"""Registry of analyses by name. Each takes deduplicated comments and returns a DataFrame.

Topic analyses fit a new model unless a pretrained one is provided.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from footfall.plans.community import (
    live_threads,
    network,
    recommend,
    replies,
    threads,
    vocabulary,
)
from footfall.plans.community.topics import (
    CORPUS_COLUMNS,
    TREND_KEYS,
    Corpus,
    TopicModel,
    build_corpus,
)


def _fit_topic_model(
    comments: DataFrame,
    model: TopicModel | None,
    columns: Sequence[str] = CORPUS_COLUMNS,
) -> tuple[TopicModel, Corpus]:
    if model:
        return model, model.corpus_of(comments)
    corpus = build_corpus(comments, columns=columns)
    return TopicModel.fit(corpus), corpus


def topic_terms(comments: DataFrame, model: TopicModel | None = None) -> DataFrame:
    model, _ = _fit_topic_model(comments, model)
    return model.describe()


def topic_trends(comments: DataFrame, model: TopicModel | None = None) -> DataFrame:
    model, corpus = _fit_topic_model(comments, model, TREND_KEYS)
    return model.community_trends(corpus)


def topic_profiles(comments: DataFrame, model: TopicModel | None = None) -> DataFrame:
    model, corpus = _fit_topic_model(comments, model)
    return model.author_profiles(corpus)


def reply_chances(comments: DataFrame) -> DataFrame:
    return replies.backtest(replies.with_features(comments)).predictions


ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "thread-summaries": threads.summaries,
    "reply-rates": threads.reply_rates,
    "reply-delays": threads.reply_delays,
    "depths": lambda comments: threads.depths(threads.reply_trees(comments)),
    "descendants": lambda comments: threads.descendants(threads.reply_trees(comments)),
    "influence": network.influence,
    "overlaps": network.overlaps,
    "clusters": network.clusters,
    "migrations": network.migrations,
    "distinctive-terms": vocabulary.distinctive_terms,
    "rising-terms": vocabulary.rising_terms,
    "topic-terms": topic_terms,
    "topic-trends": topic_trends,
    "topic-profiles": topic_profiles,
    "next-communities": lambda comments: recommend.backtest(comments)[0],
    "next-threads": live_threads.recommend_threads,
    "next-threads-backtest": live_threads.backtest,
    "reply-chances": reply_chances,
}
