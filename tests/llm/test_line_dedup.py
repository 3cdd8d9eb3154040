"""Tests for line-level deduplication. All texts are synthetic."""

import random

import pytest

from footfall.llm.line_dedup import remove_repeated_lines, winnow
from footfall.llm.queries import deduplicated_lines
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    changed_columns,
    make_documents,
    generate_prose,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def run_line_dedup(spark, texts: dict, **thresholds) -> dict:
    return collect_by_id(
        remove_repeated_lines(make_documents(spark, texts), **thresholds),
        "text",
        "n_lines_removed",
    )


def test_sample_matches_brute_force(spark, sample):
    result = collect_by_id(deduplicated_lines(spark, sample), "text", "n_lines_removed")
    assert result == deduplicate_lines(stored(sample, "documents"))


def test_removes_later_occurrences_of_passages_and_shared_lines(spark):
    passage = generate_prose(1, 51)
    texts = {
        1: f"a\nb\nc\nd\n{passage}\ne",
        2: "new\n  a \n\nb\r\nc\nd\n\nend",
        3: "a\nb\nother\nc\nd",
        4: f"before\n{passage}\ne\nafter",
        5: "b\nc\nd",
        6: "echo\n" * 6 + "done",
    }
    assert run_line_dedup(spark, texts) == {
        1: (texts[1], 0),
        2: ("new\nend", 6),
        3: ("other", 4),
        4: ("before\nafter", 2),
        5: ("", 3),
        6: ("echo\ndone", 5),
    }


def test_keeps_first_occurrence_of_short_shared_header_and_footer(spark, as_if_huge):
    texts = {
        n: f"Home\nbody {n}\nThanks for reading.\n\nShare this page" for n in range(250)
    }
    expected = {n: (f"body {n}", 4) for n in texts} | {0: (texts[0], 0)}
    assert run_line_dedup(spark, texts) == expected


def test_keeps_short_repeated_line_unless_shared_across_documents(spark):
    texts = {1: "own\na\nown\nb", 2: "shared\nc\nshared\nd", 3: "e\nshared"}
    assert run_line_dedup(spark, texts) == {
        1: (texts[1], 0),
        2: ("shared\nc\nd", 1),
        3: ("e", 1),
    }


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (4, 6)])
def test_high_frequency_lines_match_brute_force(
    spark, as_if_huge, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = ["", "footer", "footer", *(generate_prose(n, 1 + n % 7) for n in range(12))]
    texts = {n: "\n".join(rng.choices(lines, k=rng.randrange(14))) for n in range(300)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 1000))
    expected = deduplicate_lines(texts, min_lines, min_words)
    assert (
        run_line_dedup(spark, texts, min_lines=min_lines, min_words=min_words)
        == expected
    )


def test_winnowing_covers_every_window_with_few_fingerprints():
    fingerprints = winnow(
        "\n".join(map(str, range(1000))).encode(), min_lines=9, min_words=50
    )
    starts = sorted(start for *_, windows in fingerprints for _, _, start, _ in windows)
    assert starts == list(range(992))
    assert len(fingerprints) < 250


def test_handles_very_long_texts(spark):
    text = "\n".join(f"line {n}" for n in range(30_000))
    result = run_line_dedup(spark, {1: text, 2: f"top\n{text}\nbottom"})
    assert result == {1: (text, 0), 2: ("top\nbottom", 30_000)}


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(None, "a\nb\nc"), (7, "a\nb\nc"), (7, "a\nb\nc"), (7, "other")]
    result = remove_repeated_lines(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (None, ""),
        *rows[1:],
    ]
    assert changed_columns(result) == set()


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, {}) == {}
