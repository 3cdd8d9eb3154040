"""Document quality classifier using boosted trees on document-level text features."""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.boosting import BoostedTrees, BoostingParams
from footfall.llm.columns import with_struct_fields
from footfall.llm.texts import (
    TextBatches,
    RaggedArray,
    EncodedWords,
    map_text_batches,
    hash_shingles,
)

# Maximum number of labelled training documents, since the model is fitted in driver memory.
MAX_EXAMPLES = 100_000

# Each character set yields one feature: the fraction of a text's bytes that belong to it.
_CHARACTER_SETS = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".",
    ",;:",
    "!?",
    "#$%&*+/<=>@\\^_|~",
    "\"'()-[]{}",
    "\n",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train a classifier on document texts and their `quality` labels (0 or 1), joined on doc_id.

    If more than `max_examples` documents are labelled, those with the lowest doc_id hashes are
    sampled. Labels with a null doc_id or quality are ignored. Duplicate doc_ids are reduced to the
    lowest label and a single text. With no training examples, every score is 0.5.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sampled_labels = _sample_by_hash(deduplicated_labels, max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurized = with_struct_fields(
        labelled, map_text_batches("text", _featurize_batches, "measures array<double>")
    )
    examples = featurized.groupBy("doc_id", "quality").agg(
        F.min("measures").alias("measures")
    )

    table = examples.toArrow().sort_by("doc_id")
    n_features = extract_features(pa.array([""])).shape[1]
    features = pc.list_flatten(table["measures"]).to_numpy().reshape(-1, n_features)
    return BoostedTrees.fit(features, table["quality"].to_numpy(), params)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a `score` column with the predicted probability that a document's label is 1.

    The score depends only on the text, so duplicate rows get the same score. Null text is scored
    as an empty string, whose features are all 0.
    """
    score_fn = partial(_score_batches, model=model)
    return with_struct_fields(docs, map_text_batches("text", score_fn, "score double"))


def extract_features(texts: pa.StringArray) -> np.ndarray:
    """Return a matrix of length, character, word and repetition features, one row per text."""
    text_bytes = RaggedArray.of_bytes(texts)
    words = EncodedWords.of(texts)
    n_words = words.codes.lengths

    byte_counts = np.array([np.bincount(row, minlength=256) for row in text_bytes])
    byte_ratios = byte_counts / np.maximum(text_bytes.lengths, 1)[:, None]
    entropy = -np.sum(
        byte_ratios * np.log2(np.where(byte_counts, byte_ratios, 1)), axis=1
    )
    charset_ratios = [
        byte_ratios[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_SETS
    ]

    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    predicates = (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_title)
    word_flags = [np.asarray(predicate(words.distinct)) for predicate in predicates]
    word_features = [
        word_lengths,
        word_lengths == 1,
        word_lengths <= 3,
        word_lengths > 12,
        *word_flags,
    ]
    means = [
        words.codes.looked_up(feature).reduce() / np.maximum(n_words, 1)
        for feature in word_features
    ]
    max_word_length = words.codes.looked_up(word_lengths).reduce(np.maximum)

    hashes = words.hashes()
    duplicate_ratios = [
        (ngrams.lengths - ngrams.distinct().lengths) / np.maximum(ngrams.lengths, 1)
        for ngrams in (hashes, hash_shingles(hashes, 2), hash_shingles(hashes, 5))
    ]
    top_word_counts = [
        np.unique(row, return_counts=True)[1].max(initial=1) for row in words.codes
    ]
    top_word_ratio = (np.array(top_word_counts) - 1) / np.maximum(n_words, 1)
    return np.column_stack(
        [
            text_bytes.lengths,
            n_words,
            entropy,
            max_word_length,
            top_word_ratio,
            *charset_ratios,
            *means,
            *duplicate_ratios,
        ]
    )


def _sample_by_hash(labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows by doc_id hash.

    A prefilter ensures only about twice that many rows reach the task that applies the final limit.
    """
    fraction = (2 * limit + 100) / max(labels.count(), 1)
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        labels.where(normalized_hash <= fraction)
        .orderBy(normalized_hash, "doc_id")
        .limit(limit)
    )


def _featurize_batches(batches: TextBatches) -> Iterator[dict]:
    for texts in batches:
        yield {"measures": list(extract_features(texts))}


def _score_batches(batches: TextBatches, model: BoostedTrees) -> Iterator[dict]:
    for texts in batches:
        yield {"score": model.probability(extract_features(texts))}
