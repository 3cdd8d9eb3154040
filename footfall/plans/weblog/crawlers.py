"""Predict each visitor's crawler probability with a classifier trained on staff reviews.

Fixed thresholds misclassify people who open many pages at once and miss slow crawlers. A random
forest on visitor activity features can separate the two and is robust to label noise.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.plans.weblog.enrich import VISITOR_COLUMNS
from footfall.sources.scratch import materialize

# Hold out 1 in N visitors from training, for model evaluation.
HELD_OUT_ONE_IN = 5

# Model features, as SQL expressions over the output of `visitor_activity_features`.
FEATURES = (
    "requests",
    "minutes",
    "days",
    "peak_minute",
    "peak_hour",
    "longest_day",
    "requests / minutes",
    "minutes / hours",
    "hours / days",
    "double(agent RLIKE '(?i)bot|spider|crawl')",
)


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each visitor's latest "crawler" or "person" label, ignoring other reviews."""
    conclusive_reviews = reviews.where(F.col("judged_as").isin("crawler", "person"))
    return conclusive_reviews.groupBy(*VISITOR_COLUMNS).agg(
        F.max_by("judged_as", "review_id").alias("verdict")
    )


def visitor_activity_features(views: DataFrame) -> DataFrame:
    """Compute each visitor's request count, active minutes, hours and days, and peak activity.

    Requests are pre-aggregated by minute, so even a hot key has at most one row per minute.
    """
    minute_counts = views.groupBy(
        *VISITOR_COLUMNS, F.expr("unix_seconds(datetime) div 60 AS minute")
    ).count()
    # The remaining aggregations reuse this partitioning, avoiding further shuffles.
    by_hour = minute_counts.repartition(*VISITOR_COLUMNS).groupBy(
        *VISITOR_COLUMNS, F.expr("minute div 60 AS hour")
    )
    hourly_stats = by_hour.agg(
        F.sum("count").alias("requests"),
        F.count("*").alias("minutes"),
        F.max("count").alias("peak_minute"),
    )
    rollup_fns = {"requests": F.sum, "minutes": F.sum, "peak_minute": F.max}
    rollup_exprs = [agg_fn(name).alias(name) for name, agg_fn in rollup_fns.items()]
    daily_stats = hourly_stats.groupBy(*VISITOR_COLUMNS, F.expr("hour div 24")).agg(
        *rollup_exprs, F.count("*").alias("hours"), F.max("requests").alias("peak_hour")
    )
    return daily_stats.groupBy(*VISITOR_COLUMNS).agg(
        *rollup_exprs,
        F.sum("hours").alias("hours"),
        F.max("peak_hour").alias("peak_hour"),
        F.count("*").alias("days"),
        F.max("hours").alias("longest_day"),
    )


def predict_crawler_probabilities(
    views: DataFrame, reviews: DataFrame, seed: int = 7
) -> DataFrame:
    """Return each visitor's request count, `verdict` if any, `held_out` flag and `probability`.

    Falls back to the Laplace-smoothed crawler rate unless the training set has both classes.
    """
    visitors = materialize(
        visitor_activity_features(views).join(
            latest_verdicts(reviews), list(VISITOR_COLUMNS), "left"
        )
    )
    dataset = visitors.withColumns(
        {
            "held_out": F.pmod(F.xxhash64(*VISITOR_COLUMNS), HELD_OUT_ONE_IN) == 0,
            "features": array_to_vector(F.array(*map(F.expr, FEATURES))),
            "label": (F.col("verdict") == "crawler").cast("double"),
        }
    )
    training_set = dataset.where("label IS NOT NULL AND NOT held_out")
    num_crawlers, num_examples = training_set.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if 0 < num_crawlers < num_examples:
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=seed
        )
        dataset = classifier.fit(training_set).transform(dataset)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((num_crawlers + 1) / (num_examples + 2))
    output_columns = (*VISITOR_COLUMNS, "requests", "verdict", "held_out")
    return dataset.select(*output_columns, probability.alias("probability"))
