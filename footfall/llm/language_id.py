"""Span-level language identification for mixed-language texts.

A word's candidate languages are those that use its script. Each candidate is scored by a naive
Bayes model over character n-grams. Viterbi decoding then selects the best sequence of languages for
the whole text, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.columns import temp_column_name, with_struct_fields
from footfall.llm.spelling import (
    MAX_NGRAM_LENGTH,
    N_SCRIPTS,
    NO_NGRAM,
    NO_SCRIPT,
    WordFeatures,
)
from footfall.llm.texts import (
    BATCH_BYTES,
    TextBatches,
    RaggedArray,
    EncodedWords,
    split_batch,
    map_text_batches,
    readable,
    word_starts,
)
from footfall.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

# The model takes 1 MB per language regardless of corpus size, and every task gets a copy.
MAX_LANGUAGES = 256

# Minimum fraction of a language's words in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02

# The maximum penalty from a single word and the cost of a language switch, both in nats. A span
# embedded in another language incurs two switches, so it needs at least four unambiguous words.
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 10.0

_UNSEEN_NGRAM_SHARE = 1e-7
_EXCLUDED_SCORE = -1e4
_SPAN_TYPE = "struct<start: int, `end`: int, lang: string>"
_RESULT_SCHEMA = f"lang_pred string, score double, spans array<{_SPAN_TYPE}>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and script usage for each language, in alphabetical order."""

    languages: tuple[str, ...]
    log_shares: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model on n-gram and script counts from the `text` of rows with non-null `lang`."""
        train_df = train_df.where("lang IS NOT NULL")
        if train_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        docs = train_df.select(F.col("lang").cast("string"), readable("text")).toDF(
            "lang", "text"
        )
        partial_counts = docs.mapInArrow(
            _count_features, "lang string, feature bigint, n bigint"
        )
        totals = (
            partial_counts.groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )

        languages = pc.unique(totals["lang"]).sort()
        counts = np.zeros((len(languages), NO_NGRAM + N_SCRIPTS))
        counts[pc.index_in(totals["lang"], languages).to_numpy(), totals["feature"]] = (
            totals["n"]
        )
        ngram_probs, script_probs = (
            part / part.sum(axis=1, keepdims=True)
            for part in np.hsplit(counts, [NO_NGRAM])
        )
        log_probs = np.pad(np.log(ngram_probs + _UNSEEN_NGRAM_SHARE), [(0, 0), (0, 1)])
        return cls(
            tuple(languages.to_pylist()),
            log_probs.astype(np.float32),
            script_probs >= MIN_SCRIPT_SHARE,
        )

    def word_scores(self, features: WordFeatures) -> np.ndarray:
        """Return a language-by-word score matrix, shifted so each word's best language scores 0.

        A word with no letters, or in a script that no language uses, scores 0 for every language.
        """
        is_candidate = self.uses_script[:, features.script]
        log_likelihood = np.array(
            [
                sum(ngrams.looked_up(log_probs).reduce() for ngrams in features.ngrams)
                for log_probs in self.log_shares
            ]
        )
        best_score = log_likelihood.max(axis=0, where=is_candidate, initial=-np.inf)
        # Each letter appears in n-grams of every length, so average over the lengths.
        scores = np.maximum(
            (log_likelihood - best_score) / MAX_NGRAM_LENGTH, -MAX_WORD_EVIDENCE
        )
        fallback_scores = np.where(is_candidate.any(axis=0), _EXCLUDED_SCORE, 0)
        return np.where(is_candidate, scores, fallback_scores).astype(np.float32)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add each text's predicted language `lang_pred`, confidence `score` and language `spans`.

    The spans cover the whole text without overlap, with offsets in code points. `lang_pred` is the
    language with the most letters, with ties broken alphabetically. The score, from 0 to 1, is that
    language's fraction of the letters times its posterior probability given those letters. Letters
    in an unknown script lower that fraction.

    A text that is null or has no letters is labelled `und`, with score 0 and no spans, as is every
    text if the model has no languages. Only `text` is read, so duplicate rows get the same result.
    """
    return with_struct_fields(docs, _language_id_column(model, switch_penalty))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows identified as one of `languages` (default: any) that score at least `min_score`.

    Retained rows are unchanged. Texts that are null or have no letters are always dropped.
    """
    temp_col = temp_column_name(docs, "language")
    prediction = F.col(temp_col)
    is_allowed = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    is_confident = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    with_predictions = docs.withColumn(
        temp_col, _language_id_column(model, SWITCH_PENALTY)
    )
    return with_predictions.where(is_allowed & is_confident).drop(temp_col)


def _language_id_column(model: LanguageModel, switch_penalty: float) -> Column:
    # Memory use grows with words times languages, so larger models need smaller batches.
    batch_bytes = 8 * BATCH_BYTES // max(len(model.languages), 8)
    batch_fn = partial(_identify_batches, model=model, switch_penalty=switch_penalty)
    return map_text_batches("text", batch_fn, _RESULT_SCHEMA, batch_bytes)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features by language. Script indices follow the n-gram buckets."""
    counts = defaultdict(lambda: np.zeros(NO_NGRAM + N_SCRIPTS))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for texts in split_batch(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words = EncodedWords.of(texts)
                features = WordFeatures.of(words.distinct)
                word_counts = np.bincount(
                    words.codes.values, minlength=len(words.distinct)
                )
                word_counts[features.script == NO_SCRIPT] = 0
                counts[lang][NO_NGRAM:] += np.bincount(
                    features.script, word_counts, N_SCRIPTS
                )
                for ngrams in features.ngrams:
                    weights = np.repeat(word_counts, ngrams.lengths)
                    counts[lang][:NO_NGRAM] += np.bincount(ngrams.values, weights)[
                        :NO_NGRAM
                    ]
    for lang, totals in counts.items():
        feature_ids = np.flatnonzero(totals)
        columns = [
            pa.repeat(lang, len(feature_ids)),
            feature_ids,
            totals[feature_ids].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "feature", "n"])


def _identify_batches(
    batches: TextBatches, model: LanguageModel, switch_penalty: float
) -> Iterator[dict]:
    for texts in batches:
        if model.languages:
            yield _identify_batch(texts, model, switch_penalty)
        else:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
            yield {field: [value] * len(texts) for field, value in defaults.items()}


def _identify_batch(
    texts: pa.StringArray, model: LanguageModel, switch_penalty: float
) -> dict:
    words = EncodedWords.of(texts)
    features = WordFeatures.of(words.distinct)
    scores = model.word_scores(features)
    labels = viterbi_decode(scores, words.codes, switch_penalty)

    codes = words.codes
    text_idx = words.codes.owners()
    n_texts = len(texts)
    n_languages = len(model.languages)
    known_letters = features.letters * model.uses_script.any(axis=0)[features.script]
    letters_by_lang = np.bincount(
        text_idx * n_languages + labels,
        known_letters[codes.values],
        n_texts * n_languages,
    ).reshape(n_texts, n_languages)
    top_lang = letters_by_lang.argmax(axis=1)

    top_lang_words = codes.where(labels == top_lang[text_idx])
    logits = np.array([top_lang_words.looked_up(row).reduce() for row in scores])
    odds = np.exp(logits - logits.max(axis=0))
    posterior = odds[top_lang, np.arange(n_texts)] / odds.sum(axis=0)
    n_letters = codes.looked_up(features.letters).reduce()

    lang_names = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": lang_names.take(np.where(n_letters > 0, top_lang, n_languages)),
        "score": posterior * letters_by_lang.max(axis=1) / np.maximum(n_letters, 1),
        "spans": _build_spans(
            texts, RaggedArray(labels, codes.bounds), n_letters > 0, lang_names
        ),
    }


def _build_spans(
    texts: pa.StringArray,
    labels: RaggedArray,
    text_mask: np.ndarray,
    lang_names: pa.Array,
) -> pa.Array:
    text_idx = labels.owners()
    is_start = labels.is_first() | (labels.values != np.roll(labels.values, 1))
    start_words = RaggedArray(np.arange(len(is_start)), labels.bounds).where(
        is_start & text_mask[text_idx]
    )
    is_first_span = start_words.is_first()
    starts = np.where(is_first_span, 0, word_starts(texts, start_words.values))
    text_ends = pc.utf8_length(texts).to_numpy()[start_words.owners()]
    ends = np.where(np.roll(is_first_span, -1), text_ends, np.roll(starts, -1))
    spans = pa.StructArray.from_arrays(
        [
            starts.astype(np.int32),
            ends.astype(np.int32),
            lang_names.take(labels.values[start_words.values]),
        ],
        ["start", "end", "lang"],
    )
    return RaggedArray(spans, start_words.bounds).to_lists()
