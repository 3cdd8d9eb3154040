"""Predict from a comment's own columns whether it draws a reply."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.plans.comments.dataset import with_year
from footfall.plans.community.threads import with_replies
from footfall.session import cached
from footfall.sources.comments import DELETED, THREAD_PREFIX
from footfall.sources.scratch import materialize

log = logging.getLogger(__name__)

FIRST_TEST_YEAR = 2015

# No estimate comes closer than this to 0 or 1.
MIN_PROBABILITY = 1e-6

# Each feature as SQL; a null counts as 0. All take few values, so any number of comments
# reduces to a table of at most some hundred thousand weighted combinations to fit on.
FEATURES = {
    "controversial": "controversiality = 1",
    "upvotes": "floor(log2(1 + greatest(double(score), 0)))",
    "downvotes": "floor(log2(1 - least(double(score), 0)))",
    "noticed": "abs(double(score)) >= 5",
    "top_level": f"startswith(parent_id, '{THREAD_PREFIX}')",
    "length": "floor(2 * log2(1 + length(body)))",
    "short": "length(body) < 20",
    "question": "contains(body, '?')",
    "link": "contains(body, '://')",
    "deleted": f"body = '{DELETED}'",
}


@dataclass(frozen=True)
class ReplyModel:
    """A logistic regression over `FEATURES`, and the share of answered comments it learned from."""

    intercept: float
    weights: dict[str, float]
    base_rate: float

    @classmethod
    def fit(cls, examples: DataFrame) -> "ReplyModel":
        with cached(examples.groupBy(*FEATURES, "answered").count()) as cells:
            totals = dict(cells.groupBy("answered").agg(F.sum("count")).collect())
            if len(totals) < 2:
                rate = (totals.get(True, 0) + 1) / (sum(totals.values()) + 2)
                return cls(math.log(rate / (1 - rate)), {}, rate)
            training = cells.select(
                array_to_vector(F.array(*FEATURES)).alias("features"),
                F.col("answered").cast("double").alias("label"),
                "count",
            )
            fitted = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
                training
            )
        weights = dict(zip(FEATURES, map(float, fitted.coefficients.toArray())))
        return cls(fitted.intercept, weights, totals[True] / sum(totals.values()))

    def probability(self) -> Column:
        """The estimate for a row of features, as a native expression."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        estimate = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return F.least(
            F.greatest(estimate, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
        )


@dataclass(frozen=True)
class Backtest:
    """Predictions for the later comments. The losses are None if there are no such comments."""

    predictions: DataFrame
    log_loss: float | None
    baseline_log_loss: float | None

    def __str__(self) -> str:
        if self.log_loss is None:
            return "no later comments to measure the log loss on"
        return f"log loss {self.log_loss:.4f}, against {self.baseline_log_loss:.4f} for a constant"


def with_features(comments: DataFrame) -> DataFrame:
    """Add `FEATURES`. Done ahead of a shuffle, this spares it the bodies."""
    return comments.selectExpr(
        "*",
        *(f"coalesce(double({sql}), 0D) AS {name}" for name, sql in FEATURES.items()),
    )


def backtest(comments: DataFrame, first_test_year: int = FIRST_TEST_YEAR) -> Backtest:
    """Of comments `with_features`, learn from the years before a given one and predict the rest."""
    counted = with_replies(with_year(comments), "year", *FEATURES)
    examples = materialize(
        counted.selectExpr("id", "year", *FEATURES, "replies > 0 AS answered")
    )
    model = ReplyModel.fit(examples.where(F.col("year") < first_test_year))
    predictions = examples.where(F.col("year") >= first_test_year).select(
        "id", "answered", model.probability().alias("probability")
    )

    def log_loss(estimate: Column) -> Column:
        return F.avg(-F.ln(F.when(F.col("answered"), estimate).otherwise(1 - estimate)))

    losses = predictions.agg(
        log_loss(F.col("probability")), log_loss(F.lit(model.base_rate))
    )
    result = Backtest(predictions, *losses.first())
    log.info("reply prediction: %s", result)
    return result
