"""Latent Dirichlet allocation over arrays of term IDs, without shuffling the documents.

Training uses the same expectation-maximisation (EM) algorithm as `pyspark.ml.clustering.LDA`. That
estimator shuffles the full document-term graph on every pass and retains the shuffle files until
it finishes. Here, documents stay in their partitions along with their topic counts, and only the
topic-term totals are shuffled.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Use a few large tasks, because each one emits a model-sized matrix of totals on every pass.
DOCUMENTS_PER_TASK = 2_000_000

# Blocks are sized to fit in the CPU cache, and are built from several Arrow batches at a time.
TOKENS_PER_BLOCK = 1 << 14
BATCHES_AT_ONCE = 4

# Per-task totals are aggregated in slices of this many terms.
TERMS_PER_SLICE = 1 << 15

# Same values as Spark: the gamma distribution shape used for random initialisation, and the
# convergence tolerance on the mean change in a document's topic weights.
GAMMA_SHAPE = 100.0
SETTLED = 1e-3

# The training state is a pair RDD. Blocks use this key; slices are keyed by their first term ID.
BLOCK = -1


def fit_topics(
    documents: DataFrame,
    column: str,
    *,
    terms: int,
    topics: int,
    passes: int,
    document_prior: float,
    topic_prior: float,
    seed: int,
) -> np.ndarray:
    """Fit LDA with full-batch EM and return the count matrix of shape (topics, terms).

    Only the initial topics are random, so the result is independent of row order and partitioning.
    State is cached for two passes at a time. Lineage is preserved, so lost blocks are recomputed.
    """
    if topics < 2 or min(document_prior, topic_prior) <= 1:
        raise ValueError("the number of topics and both priors must be greater than 1")
    cores = documents.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = documents.count() // (cores * DOCUMENTS_PER_TASK) + 1
    coalesced = documents.select(column).coalesce(tasks_per_core * cores)
    serialized = coalesced.mapInArrow(
        _serialize_blocks, "tokens binary, lengths binary"
    )
    state = serialized.rdd.map(partial(_deserialize_block, topics))
    totals = np.random.default_rng(seed % 2**64).gamma(
        GAMMA_SHAPE, size=(topics, terms)
    )
    with ExitStack() as cleanup:
        for _ in range(passes):
            smoothed = totals + (topic_prior - 1)
            term_probs = (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
                np.float32
            )
            shared = state.context.broadcast(term_probs)
            cleanup.callback(shared.destroy)
            prev_state, state = state, state.mapPartitions(
                partial(_update_partition, shared, document_prior)
            )
            cleanup.callback(state.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
            totals = _sum_topic_totals(state, terms)
            prev_state.unpersist()
            shared.unpersist()
    return totals


def infer_topic_distribution(
    tokens: Column, totals: np.ndarray, priors: np.ndarray
) -> Column:
    """Return each document's distribution over the fitted topics, or null if it has no tokens.

    Uses the same variational inference as Spark's `LDAModel.transform`, vectorised per block.
    """
    clipped = np.maximum(totals, 1e-100, order="C")
    weights = np.exp(_digamma(clipped) - _digamma(clipped.sum(axis=1, keepdims=True)))

    @F.arrow_udf("array<double>")
    def infer(documents: pa.Array) -> pa.Array:
        probs = np.zeros((len(documents), len(weights)))
        for rows, block, lengths in _bucket_by_length(documents):
            probs[rows] = _infer_until_converged(
                weights.take(block, axis=1), lengths, priors[:, None]
            ).T
        offsets = pa.array(np.arange(len(probs) + 1) * len(weights), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, probs.ravel(), mask=pa.array(~probs.any(axis=1))
        )

    return infer(tokens)


def _bucket_by_length(
    documents: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group documents of similar length into blocks, yielding (row indices, tokens, lengths).

    Each column of the token matrix is one document, padded at the end. Empty documents are skipped.
    """
    tokens = documents.flatten().to_numpy()
    lengths = documents.value_lengths().fill_null(0).to_numpy()
    starts = np.cumsum(lengths) - lengths
    # Round up to three significant bits to limit the number of buckets with under 25% padding.
    step = 1 << np.maximum(np.frexp(lengths)[1] - 3, 0)
    padded = -(-lengths // step) * step
    for length in np.unique(padded[padded > 0]):
        bucket = np.flatnonzero(padded == length)
        block_size = max(TOKENS_PER_BLOCK // length, 1)
        for rows in np.split(bucket, range(block_size, len(bucket), block_size)):
            positions = np.minimum(np.arange(length)[:, None], lengths[rows] - 1)
            yield rows, tokens[starts[rows] + positions], lengths[rows]


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunks := [batch.column(0) for batch in islice(batches, BATCHES_AT_ONCE)]:
        for _, *arrays in _bucket_by_length(pa.concat_arrays(chunks)):
            columns = [[array.astype("<i4").tobytes()] for array in arrays]
            yield pa.record_batch(columns, names=["tokens", "lengths"])


def _deserialize_block(topics: int, row: Row) -> tuple:
    arrays = (np.frombuffer(buffer, "<i4") for buffer in row)
    tokens, lengths = (
        array.astype(np.min_scalar_type(array.max())) for array in arrays
    )
    topic_counts = np.zeros((topics, len(lengths)), np.float32)
    return BLOCK, (tokens.reshape(-1, len(lengths)), lengths, topic_counts)


def _compute_topic_counts(
    token_weights: np.ndarray, doc_weights: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Soft-assign each token to topics, in proportion to token weight times document weight.

    Returns the per-document topic counts and the factor that normalises each token's assignments
    to sum to 1. The einsum axes are topic (t), position (p) and document (d).
    """
    sums = np.einsum("tpd,td->pd", token_weights, doc_weights)
    scale = (np.arange(len(sums))[:, None] < lengths) / (sums + 1e-100)
    return doc_weights * np.einsum("tpd,pd->td", token_weights, scale), scale


def _update_partition(
    shared: Broadcast, prior: float, state: Iterator[tuple]
) -> Iterator[tuple]:
    """Run one EM pass over a partition, yielding its updated blocks, then its topic-term totals."""
    term_probs = shared.value
    totals = np.zeros(term_probs.shape)
    for tokens, lengths, topic_counts in (
        block for key, block in state if key == BLOCK
    ):
        terms = tokens.astype(np.intp)
        # All term IDs are in range; "wrap" is used only because it is the fastest mode.
        token_weights = term_probs.take(terms, axis=1, mode="wrap")
        doc_weights = topic_counts + np.float32(prior - 1)
        topic_counts, scale = _compute_topic_counts(token_weights, doc_weights, lengths)
        scale = scale.astype(float)
        for topic_totals, topic_weights in zip(totals, doc_weights.astype(float)):
            np.add.at(topic_totals, terms.ravel(), (scale * topic_weights).ravel())
        yield BLOCK, (tokens, lengths, topic_counts)
    totals *= term_probs
    for start in range(0, totals.shape[1], TERMS_PER_SLICE):
        yield start, totals[:, start : start + TERMS_PER_SLICE]


def _sum_topic_totals(state: RDD, terms: int) -> np.ndarray:
    n_partitions = min(-(-terms // TERMS_PER_SLICE), state.getNumPartitions())
    reduced = state.filter(lambda pair: pair[0] != BLOCK).reduceByKey(
        np.add, n_partitions
    )
    slices = reduced.collectAsMap()
    reduced.cleanShuffleDependencies()
    return np.hstack([slices[start] for start in sorted(slices)])


def _infer_until_converged(
    token_weights: np.ndarray, lengths: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Run variational updates until convergence and return the topic proportions.

    Convergence is checked per document, so its result does not depend on the rest of the block.
    """
    weights = np.ones((len(priors), len(lengths)))
    active = np.arange(len(lengths))
    while len(active):
        previous = weights.take(active, axis=1)
        updated = (
            priors
            + _compute_topic_counts(
                token_weights, np.exp(_digamma(previous)), lengths[active]
            )[0]
        )
        weights[:, active] = updated
        unconverged = np.abs(updated - previous).mean(axis=0) > SETTLED
        if not unconverged.all():
            active = active[unconverged]
            token_weights = token_weights.compress(unconverged, axis=2)
    return weights / weights.sum(axis=0)


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate digamma to 7 decimals using four recurrence steps and the asymptotic series."""
    inverse = 1 / (values + 4)
    inverse_sq = inverse * inverse
    series = inverse / 2 + inverse_sq * (
        1 / 12 - inverse_sq * (1 / 120 - inverse_sq / 252)
    )
    return -(np.log(inverse) + series + sum(1 / (values + step) for step in range(4)))
