"""Tests for language identification. The sentences are synthetic."""

from itertools import pairwise, product
from statistics import mean

import numpy as np
import pytest

from footfall.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language,
)
from footfall.llm.queries import document_languages
from footfall.llm.texts import RaggedArray
from footfall.llm.viterbi import viterbi_decode
from tests.llm.corpora import (
    collect_by_id,
    changed_columns,
    make_documents,
    stored,
    with_conflicting_columns,
)

SENTENCES = {
    "en": "The weather was bright and they walked through the woods with their children. ",
    "de": "Das Wetter war schön und sie gingen zusammen mit ihren Kindern durch den Wald. ",
    "fr": "Le temps était très beau et ils marchaient dans la forêt avec leurs enfants. ",
    "ru": "Погода была ясной и они гуляли по лесу вместе со своими детьми. ",
}


def fit(spark, rows) -> LanguageModel:
    return LanguageModel.fit(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    )


def run_language_id(spark, texts: dict, model: LanguageModel) -> dict:
    return collect_by_id(
        identify_languages(make_documents(spark, texts), model),
        "lang_pred",
        "score",
        "spans",
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit(
        spark, [*SENTENCES.items(), (None, "unlabelled"), ("en", None), ("xx", "12 34")]
    )


def test_held_out_accuracy(spark, sample):
    result = collect_by_id(
        document_languages(spark, sample), "held_out", "lang_pred", "score"
    )
    labels = stored(sample, "documents", "lang")
    assert result.keys() == labels.keys()
    assert (
        mean(lang == labels[n] for n, (held_out, lang, _) in result.items() if held_out)
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in result.values())


def test_segments_mixed_language_text_into_spans(spark, model):
    segments = [
        ("de", f"🙂 {SENTENCES['de']}"),
        ("en", SENTENCES["en"] * 3),
        ("ru", "лес 42\n"),
    ]
    segments += [("fr", SENTENCES["fr"])]
    texts = {
        1: "".join(text for _, text in segments),
        2: SENTENCES["en"].replace("the woods", "Wald"),
    }
    result = run_language_id(spark, texts, model)
    assert [
        (span.lang, texts[1][span.start : span.end]) for span in result[1][2]
    ] == segments
    assert result[1][:2] == ("en", pytest.approx(0.6, abs=0.01))
    assert result[2][2] == [(0, len(texts[2]), "en")]


def test_handles_edge_case_texts(spark, model):
    non_alphabetic = dict(enumerate([None, "", " \n", "12 ?! 🙂", "́"]))
    texts = non_alphabetic | {10: "καλημέρα", 11: "щъ", 12: SENTENCES["fr"] * 5000}
    result = run_language_id(spark, texts, model)
    assert model.languages == ("de", "en", "fr", "ru")
    assert [result[n] for n in non_alphabetic] == [("und", 0.0, [])] * len(
        non_alphabetic
    )
    assert [result[n][:2] for n in (10, 11, 12)] == [
        ("de", 0.0),
        ("ru", 1.0),
        ("fr", 1.0),
    ]


def test_filter_keeps_only_high_confidence_rows_in_requested_languages(spark, model):
    valid_rows = [(1, SENTENCES["en"]), (1, SENTENCES["en"]), (None, SENTENCES["de"])]
    rows = [
        *valid_rows,
        (2, None),
        (3, "123"),
        (4, "".join(SENTENCES.values())),
        (5, SENTENCES["ru"]),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert (
        filter_by_language(docs, model, languages=["de", "en"]).collect()
        == docs.collect()[:3]
    )
    assert changed_columns(identify_languages(docs, model)) == {"score", "spans"}


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_documents(spark, {}), model).collect() == []
    docs = make_documents(spark, {1: "words"})
    empty_model = fit(spark, [])
    assert collect_by_id(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == {1: ("und", 0.0)}
    assert filter_by_language(docs, empty_model).collect() == []
    assert collect_by_id(
        identify_languages(make_documents(spark, {1: None}), model), "lang_pred"
    ) == {1: "und"}


@pytest.mark.parametrize("penalty", [0, 1.5, 100])
def test_viterbi_matches_brute_force(penalty):
    rng = np.random.default_rng(4)
    scores = rng.normal(size=(3, 20))
    lengths = [4, 0, 7, 1, 7, 2]
    symbols = RaggedArray.of_lengths(rng.integers(20, size=sum(lengths)), lengths)

    def score_path(labels, row):
        switches = sum(a != b for a, b in pairwise(labels))
        return sum(scores[pair] for pair in zip(labels, row)) - penalty * switches

    decoded = RaggedArray(viterbi_decode(scores, symbols, penalty), symbols.bounds)
    for labels, row in zip(decoded, symbols):
        best_score = max(
            score_path(candidate, row)
            for candidate in product(range(3), repeat=len(row))
        )
        assert score_path(labels, row) == pytest.approx(best_score)
