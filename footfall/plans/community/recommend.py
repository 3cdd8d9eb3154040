"""Recommend communities to authors without scoring every author-community pair.

A candidate's score is the maximum over a few signals, each of which ranks candidates in the same
order for all authors. An author's exact top N can therefore be computed from the top entries of a
few shared rankings, so the cost scales with the number of comments.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.operators.ranking import distributed_row_number, top_n_per_group
from footfall.plans.comments.dataset import with_year
from footfall.plans.community.replies import FIRST_TEST_YEAR
from footfall.plans.community.threads import named_author
from footfall.session import side_by_side
from footfall.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_RECOMMENDATIONS = 10

# A home community accounts for at least 1 / HOME_ONE_IN of an author's comments. This caps the
# number of home communities per author at HOME_ONE_IN; a bot that comments everywhere has none.
HOME_ONE_IN = 6

# Smoothing term added to a home community's weighted author count to limit one author's influence.
SHRINKAGE = 2

_AUTHOR_COMMUNITY_KEYS = ["author", "subreddit"]


@dataclass(frozen=True)
class HitRates:
    """Counts of authors who later joined a community, and of those who joined a recommended one."""

    testable: int
    hits: int
    baseline_hits: int

    def __str__(self) -> str:
        hit_rate, baseline_rate = (
            hits / max(self.testable, 1) for hits in (self.hits, self.baseline_hits)
        )
        return f"hits for {hit_rate:.1%} of {self.testable} authors, {baseline_rate:.1%} by popularity alone"


class CommunityRecommender:
    """Recommends communities based on the activity of authors who share a home community.

    Affinity is the fraction of an author's comments posted in a home community, times the weighted
    fraction of its authors who are active in the candidate. Any remaining slots fall back to
    popular communities, with an affinity of 0.
    """

    def __init__(self, activity: DataFrame, count: int = NUM_RECOMMENDATIONS):
        """`activity` is a materialized table of `comments` counts by author and subreddit."""
        self.activity = activity
        self.count = count
        author_totals = activity.groupBy("author").agg(
            F.sum("comments").alias("total"), F.count("*").alias("used")
        )
        member_counts = activity.groupBy("subreddit").agg(F.count("*").alias("members"))
        self.authors, self.popularity = side_by_side(
            activity.sparkSession,
            lambda: materialize(author_totals),
            lambda: materialize(
                distributed_row_number(
                    member_counts, [], [F.desc("members"), "subreddit"]
                )
            ),
        )

    def recommend(self) -> DataFrame:
        """Return each author's top unseen communities: author, position, subreddit and affinity."""
        home_communities = materialize(
            lookup_join(self.activity, self.authors, "author")
            .where(HOME_ONE_IN * F.col("comments") >= F.col("total"))
            .selectExpr(
                "author", "subreddit AS home", "comments / total AS loyalty", "used"
            )
        )
        weight_sum = F.round(F.sum("loyalty"), 9)
        smoothed_sizes = home_communities.groupBy("home").agg(
            (weight_sum + SHRINKAGE).alias("size")
        )
        cooccurrences = (
            lookup_join(self.activity, home_communities, "author")
            .groupBy("home", "subreddit")
            .agg(weight_sum.alias("pull"))
        )
        rankings = distributed_row_number(
            cooccurrences, ["home"], [F.desc("pull"), "subreddit"]
        )
        join_key = F.struct("home", "position").alias("place")
        author_positions = self._with_positions(
            lookup_join(home_communities, smoothed_sizes, "home")
        ).select("*", join_key)
        ranking_lookup = materialize(rankings.select(join_key, "subreddit", "pull"))
        candidates = lookup_join(author_positions, ranking_lookup, "place").selectExpr(
            *_AUTHOR_COMMUNITY_KEYS, "loyalty * pull / size AS affinity", "position"
        )
        return self._best_unused(candidates.union(self._popular(self.authors)))

    def hit_rates(self, recommended: DataFrame, test_pairs: DataFrame) -> HitRates:
        """Evaluate recommendations and a popularity baseline on held-out author-community pairs."""
        test_authors = self.authors.join(test_pairs, "author", "left_semi")
        baseline = self._best_unused(self._popular(test_authors))
        author_hits = (
            test_pairs.join(self.authors, "author", "left_semi")
            .join(self.popularity, "subreddit", "left_semi")
            .join(
                recommended.selectExpr(*_AUTHOR_COMMUNITY_KEYS, "true AS hit"),
                _AUTHOR_COMMUNITY_KEYS,
                "left",
            )
            .join(
                baseline.selectExpr(*_AUTHOR_COMMUNITY_KEYS, "true AS baseline_hit"),
                _AUTHOR_COMMUNITY_KEYS,
                "left",
            )
            .groupBy("author")
            .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit"))
        )
        return HitRates(
            *author_hits.agg(
                F.count("*"), F.count("hit"), F.count("baseline_hit")
            ).first()
        )

    def _popular(self, authors: DataFrame) -> DataFrame:
        candidates = lookup_join(
            self._with_positions(authors), self.popularity, "position"
        )
        return candidates.selectExpr(
            *_AUTHOR_COMMUNITY_KEYS, "0D AS affinity", "position"
        )

    def _with_positions(self, authors: DataFrame) -> DataFrame:
        """Generate enough rank positions to leave `count` after excluding seen communities."""
        return authors.selectExpr(
            "*", f"explode(sequence(1, used + {self.count})) AS position"
        )

    def _best_unused(self, candidates: DataFrame) -> DataFrame:
        unseen_candidates = (
            candidates.groupBy(*_AUTHOR_COMMUNITY_KEYS)
            .agg(F.max("affinity").alias("affinity"), F.min("position").alias("listed"))
            .join(self.activity, _AUTHOR_COMMUNITY_KEYS, "left_anti")
        )
        order_by = [F.desc("affinity"), "listed", "subreddit"]
        top_candidates = top_n_per_group(
            unseen_candidates, ["author"], order_by, self.count
        )
        return top_candidates.select("author", "position", "subreddit", "affinity")


def backtest(
    comments: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> tuple[DataFrame, HitRates]:
    """Build recommendations from the years before `first_test_year` and evaluate on the rest."""
    valid_comments = (
        with_year(comments).select(named_author(), "subreddit", "year").dropna()
    )
    training_count = F.count_if(F.col("year") < first_test_year).alias("comments")
    pairs = materialize(
        valid_comments.groupBy(*_AUTHOR_COMMUNITY_KEYS).agg(training_count)
    )
    recommender = CommunityRecommender(pairs.where("comments > 0"))
    recommended = materialize(recommender.recommend())
    hit_rates = recommender.hit_rates(recommended, pairs.where("comments = 0"))
    log.info("community recommendations: %s", hit_rates)
    return recommended, hit_rates
