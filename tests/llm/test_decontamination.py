"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.decontamination import drop_contaminated, find_contamination
from footfall.llm.passage_matcher import PassageMatcher
from footfall.llm.queries import benchmark_contamination
from tests.llm.brute_force import contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    changed_columns,
    make_documents,
    generate_prose,
    stored,
    with_conflicting_columns,
)

QUESTION = "Which of the nine é planets is 2nd from the sun, and why?"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, "and why: Venus"),
    (9, "É é"),
    (None, "nameless"),
]
ITEMS += [(3, None), (4, "?!")]
SMALL_VOCAB_TEXTS = st.lists(
    st.sampled_from(["a ", "A-", "b ", "ab\n", "é "]), max_size=25
).map("".join)


def make_benchmark_df(spark, items=ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def test_sample_matches_brute_force(spark, sample):
    reference = contamination(
        stored(sample, "documents"), stored(sample, "benchmark").items()
    )
    expected = {}
    for doc_id, (n_words, n_hit, item_ids) in reference.items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[doc_id] = (n_words, n_hit, len(item_ids), digest, n_hit > 0)
    columns = "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    assert collect_by_id(benchmark_contamination(spark, sample), *columns) == expected


@pytest.mark.parametrize("automaton_bytes", [10**6, 50])
def test_passage_offsets_refer_to_original_text(spark, automaton_bytes):
    reformatted = "WHICH of\nthe -- nine é planets is 2ND from the sun and why (Venus"
    texts = {
        1: f"🙂 ß {reformatted}) then and... why venus",
        2: "Which of the nine é planets is 2nd from the-",
        3: "Which of the nine é planets is 2nd from there",
        4: "sand why venus, Nameless",
        5: f"{generate_prose(1, 200_000)} and why Venus",
    } | dict(enumerate(EDGE_CASE_TEXTS, 100))
    docs = make_documents(spark, texts)
    result = find_contamination(
        docs, make_benchmark_df(spark), automaton_bytes=automaton_bytes
    )
    actual = collect_by_id(result, "n_words", "n_hit", "item_ids", "passages")
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == contamination(
        texts, ITEMS
    )
    assert [texts[1][passage.start : passage.end] for passage in actual[1][3]] == [
        reformatted,
        "and... why venus",
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(SMALL_VOCAB_TEXTS, max_size=4), SMALL_VOCAB_TEXTS, st.integers(1, 7))
def test_overlapping_items_match_brute_force(items, text, window):
    n_words, passages, item_ids = PassageMatcher(enumerate(items), window).scan(
        text.encode()
    )
    actual = n_words, sum(end - start for start, end, _, _ in passages), item_ids
    assert {1: actual} == contamination({1: text}, enumerate(items), window)


@pytest.mark.parametrize("window", [2, 9, 10, 13])
def test_matches_every_full_ngram_but_not_shorter_spans(window):
    words = [f"w{n}" for n in range(40)]
    matcher = PassageMatcher([(1, " ".join(words))], window)
    for start in range(len(words) - window + 1):
        for size, expected_ids in ((window, [1]), (window - 1, [])):
            assert (
                matcher.scan(" ".join(words[start : start + size]).encode())[2]
                == expected_ids
            )


def test_matches_question_and_answer_columns_separately(spark):
    items = spark.createDataFrame(
        [("q1", "a b c", "d e f")], ["item_id", "question", "answer"]
    )
    docs = make_documents(spark, {1: "b c", 2: "c d", 3: "e f"})
    result = find_contamination(docs, items, ["question", "answer"], window=2)
    assert collect_by_id(result, "item_ids") == {1: ["q1"], 2: [], 3: ["q1"]}


def test_preserves_clean_rows_with_duplicates_and_input_columns(spark):
    rows = [(1, QUESTION), (2, "clean"), (2, "clean"), (None, None)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark))
    assert clean_docs.collect() == docs.collect()[1:]
    assert changed_columns(find_contamination(docs, make_benchmark_df(spark))) == {
        "n_words",
        "passages",
    }


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, {}), make_benchmark_df(spark)
        ).collect()
        == []
    )
    result = find_contamination(
        make_documents(spark, {1: QUESTION}), make_benchmark_df(spark, [])
    )
    assert collect_by_id(result, "n_words", "contaminated") == {1: (13, False)}


def test_scan_tolerates_invalid_utf8(spark):
    docs = spark.sql(
        "SELECT 1 AS doc_id, string(concat(X'FF', binary(' and why Venus'))) AS text"
    )
    assert collect_by_id(
        find_contamination(docs, make_benchmark_df(spark)), "n_words", "n_hit"
    ) == {1: (4, 3)}
