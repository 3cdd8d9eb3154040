"""Latent Dirichlet allocation (LDA) on comments, with subreddit trends and author profiles."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import extract_terms, string_array_literal
from footfall.operators.lda import GAMMA_SHAPE, fit_topics, infer_topic_distribution
from footfall.plans.comments.dataset import with_year
from footfall.plans.community.threads import named_author
from footfall.plans.community.vocabulary import comment_terms
from footfall.session import cached
from footfall.sources.comments import DELETED
from footfall.sources.scratch import Scratch, materialize

# The fitted model is sent to every task, at 8 bytes per term per topic. Exceeding this is an error.
MAX_MODEL_BYTES = 1 << 30

# Write options for term tables. Small row groups give even splits regardless of input layout.
STORAGE = {"compression": "zstd", "parquet.block.size": 4 << 20}

# Metadata columns a corpus can keep alongside its tokens, and the subset that trends group by.
CORPUS_COLUMNS = ("id", "author", "subreddit", "year")
TREND_KEYS = ("subreddit", "year")


@dataclass(frozen=True)
class TopicSettings:
    """Vocabulary thresholds and LDA hyperparameters.

    Vocabulary terms must occur in at least `min_comments` and at most `max_share` of comments.
    `passes` is the number of expectation-maximisation iterations over the full corpus. The priors
    are just above 1, which suits short texts: a comment is expected to have few topics.
    """

    topics: int = 10
    top_terms: int = 10
    min_comments: int = 5
    max_share: float = 0.05
    passes: int = 40
    comment_prior: float = 1.1
    topic_prior: float = 1.01
    seed: int = 7


@dataclass(frozen=True)
class Corpus:
    """A vocabulary and the comments that contain any of its terms, encoded as `tokens`."""

    comments: DataFrame
    features: list[str]

    @classmethod
    def of(cls, documents: DataFrame, features: list[str]) -> "Corpus":
        return cls(_with_tokens(documents, features).where("known_terms > 0"), features)


def build_corpus(
    comments: DataFrame,
    settings: TopicSettings = TopicSettings(),
    columns: Sequence[str] = CORPUS_COLUMNS,
    scratch: Scratch | None = None,
) -> Corpus:
    """Build the vocabulary and materialize each comment's `tokens` with the given columns.

    The corpus has the lifetime of `scratch` if given, and otherwise that of the application.
    """
    materialize_fn = scratch.table if scratch else materialize
    with Scratch(comments.sparkSession, "terms") as terms_scratch:
        documents = terms_scratch.table(
            _tokenize_comments(comments).select(*columns, "terms"), **STORAGE
        )
        features = _build_vocabulary(documents, settings)
        return Corpus(
            materialize_fn(Corpus.of(documents, features).comments, **STORAGE), features
        )


def _build_vocabulary(documents: DataFrame, settings: TopicSettings) -> list[str]:
    by_term = documents.select(
        F.explode(F.array_distinct("terms")).alias("term")
    ).groupBy("term")
    doc_freq = F.col("count")
    in_range = (doc_freq >= settings.min_comments) & (
        doc_freq / documents.count() <= settings.max_share
    )
    with cached(by_term.count().where(in_range)) as vocabulary:
        if 8 * settings.topics * vocabulary.count() > MAX_MODEL_BYTES:
            raise ValueError(
                "the vocabulary is too large for one model; raise min_comments"
            )
        return sorted(vocabulary.select("term").toArrow()["term"].to_pylist())


def _tokenize_comments(comments: DataFrame) -> DataFrame:
    return comment_terms(with_year(comments), [named_author(), "subreddit", "year"])


def _with_tokens(documents: DataFrame, features: list[str]) -> DataFrame:
    """Replace `terms` with vocabulary indices (`tokens`) and their count (`known_terms`).

    Out-of-vocabulary terms are dropped.
    """
    term_to_index = {term: index for index, term in enumerate(features)}

    @F.arrow_udf("array<int>")
    def encode_terms(term_lists: pa.Array) -> pa.Array:
        dict_array = term_lists.flatten().dictionary_encode()
        distinct_terms = dict_array.dictionary.to_numpy(zero_copy_only=False)
        tokens = np.array(
            [term_to_index.get(term, -1) for term in distinct_terms], np.int32
        )
        tokens = tokens[dict_array.indices.to_numpy()]
        known_positions = np.flatnonzero(tokens >= 0)
        end_offsets = np.searchsorted(
            known_positions,
            np.cumsum(term_lists.value_lengths().fill_null(0).to_numpy()),
        )
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), tokens[known_positions]
        )

    # Mark the UDF nondeterministic, or Spark evaluates it for both a filter and the projection.
    encoded = documents.withColumn(
        "tokens", encode_terms.asNondeterministic()("terms")
    ).drop("terms")
    return encoded.withColumn("known_terms", F.size("tokens").cast("bigint"))


def _to_spark_model(
    spark: SparkSession, totals: np.ndarray, settings: TopicSettings
) -> LocalLDAModel:
    """Build a persistable LocalLDAModel through the JVM, since PySpark cannot construct one."""
    num_topics, vocab_size = totals.shape
    jvm_spark = spark._jvm.org.apache.spark
    mllib_model = callJavaFunc(
        spark.sparkContext,
        jvm_spark.mllib.clustering.LocalLDAModel,
        DenseMatrix(vocab_size, num_topics, totals.ravel()),
        DenseVector([settings.comment_prior] * num_topics),
        float(settings.topic_prior),
        GAMMA_SHAPE,
    )
    uid = jvm_spark.ml.util.Identifiable.randomUID("LDA")
    model = LocalLDAModel(
        jvm_spark.ml.clustering.LocalLDAModel(
            uid, vocab_size, mllib_model, spark._jsparkSession
        )
    )
    return model.copy({model.k: num_topics, model.featuresCol: "counts"}).setSeed(
        settings.seed
    )


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model and its vocabulary. `lda` is None if the vocabulary is empty."""

    spark: SparkSession
    lda: LocalLDAModel | None
    features: list[str]
    settings: TopicSettings = TopicSettings()

    @classmethod
    def fit(
        cls, corpus: Corpus, settings: TopicSettings = TopicSettings()
    ) -> "TopicModel":
        """Fit the model on the full corpus, using the same settings regardless of corpus size."""
        spark = corpus.comments.sparkSession
        if not corpus.features:
            return cls(spark, None, [], settings)
        topic_term_counts = fit_topics(
            corpus.comments,
            "tokens",
            terms=len(corpus.features),
            topics=settings.topics,
            passes=settings.passes,
            document_prior=settings.comment_prior,
            topic_prior=settings.topic_prior,
            seed=settings.seed,
        )
        return cls(
            spark,
            _to_spark_model(spark, topic_term_counts, settings),
            corpus.features,
            settings,
        )

    def save(self, path: str) -> None:
        """Save the model and its (feature, term) vocabulary table to a new directory."""
        vocabulary = pa.table(
            {"feature": range(len(self.features)), "term": self.features}
        )
        vocabulary_df = self.spark.createDataFrame(
            vocabulary, "feature int, term string"
        )
        vocabulary_df.write.parquet(f"{path}/vocabulary")
        if self.lda:
            self.lda.save(f"{path}/lda")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        vocabulary = spark.read.parquet(f"{path}/vocabulary").orderBy("feature")
        features = [row.term for row in vocabulary.collect()]
        if not features:
            return cls(spark, None, [])
        lda = LocalLDAModel.load(f"{path}/lda")
        return cls(spark, lda, features, TopicSettings(topics=lda.getK()))

    def leading_terms(self) -> list[list[tuple[str, float]]]:
        """Return each topic's top terms with their probabilities."""
        if not self.lda:
            return [[] for _ in range(self.settings.topics)]
        weights = self.lda.topicsMatrix().toArray()
        return [
            [
                (self.features[index], float(term_probs[index]))
                for index in np.argsort(-term_probs, kind="stable")[
                    : self.settings.top_terms
                ]
            ]
            for term_probs in (weights / weights.sum(axis=0)).T
        ]

    def describe(self) -> DataFrame:
        """Return `leading_terms` as a DataFrame of topic, position, term and weight."""
        rows = [
            (topic, position, term, weight)
            for topic, top_terms in enumerate(self.leading_terms())
            for position, (term, weight) in enumerate(top_terms, 1)
        ]
        schema = "topic int, position int, term string, weight double"
        return self.spark.createDataFrame(rows, schema)

    def corpus_of(self, comments: DataFrame) -> Corpus:
        """Encode comments with the fitted vocabulary, for trends and profiles without refitting."""
        return Corpus.of(_tokenize_comments(comments), self.features)

    def label(self, comments: DataFrame) -> DataFrame:
        """Add known_terms, topic shares, the dominant topic and its top_terms, based on `body`.

        The last three are null if the body has no vocabulary terms. Supports streaming input.
        """
        body = F.coalesce(F.nullif("body", F.lit(DELETED)), F.lit(""))
        documents = comments.withColumn("terms", extract_terms(body))
        scored = self._with_mix(_with_tokens(documents, self.features))
        shares = F.col("mix").alias("shares")
        return self._with_leading_topic(
            scored.select(*comments.columns, "known_terms", shares)
        )

    def community_trends(self, corpus: Corpus) -> DataFrame:
        """Compute each topic's mean share by subreddit and year."""
        return (
            self._mean_shares(corpus, TREND_KEYS)
            .select(
                *TREND_KEYS,
                "num_comments",
                F.posexplode("shares").alias("topic", "share"),
            )
            .select(*TREND_KEYS, "topic", "num_comments", "share", self._top_terms())
        )

    def author_profiles(self, corpus: Corpus) -> DataFrame:
        """Compute the mean topic shares and dominant topic of each non-deleted author."""
        return self._with_leading_topic(self._mean_shares(corpus, ["author"]))

    def _with_leading_topic(self, df: DataFrame) -> DataFrame:
        dominant_topic = F.array_position("shares", F.array_max("shares")) - 1
        return df.withColumn("topic", dominant_topic.cast("int")).select(
            "*", self._top_terms()
        )

    def _with_mix(self, encoded: DataFrame) -> DataFrame:
        if not self.lda:
            return encoded.withColumn("mix", F.lit(None).cast("array<double>"))
        topic_term_counts = self.lda.topicsMatrix().toArray().T
        priors = self.lda.estimatedDocConcentration().toArray()
        return encoded.withColumn(
            "mix", infer_topic_distribution(F.col("tokens"), topic_term_counts, priors)
        )

    def _mean_shares(self, corpus: Corpus, keys: Sequence[str]) -> DataFrame:
        comments = self._with_mix(corpus.comments.dropna(subset=list(keys)))
        means = [F.avg(F.col("mix")[topic]) for topic in range(self.settings.topics)]
        return comments.groupBy(*keys).agg(
            F.count("*").alias("num_comments"), F.array(*means).alias("shares")
        )

    def _top_terms(self) -> Column:
        term_arrays = [
            string_array_literal(term for term, _ in top_terms)
            for top_terms in self.leading_terms()
        ]
        return F.get(F.array(*term_arrays), F.col("topic")).alias("top_terms")
