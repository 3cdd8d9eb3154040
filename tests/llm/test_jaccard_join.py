"""Tests for the Jaccard similarity join against a brute-force reference. All texts are synthetic."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from footfall.llm import block_product, block_tiles
from footfall.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from footfall.llm.queries import near_copy_components
from footfall.llm.texts import RaggedArray
from tests.llm import brute_force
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


def components(join: JaccardJoin) -> dict:
    return collect_by_id(join.components(), "n_shingles", "component_id")


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [f"w{rng.randrange(10**6)}"]
    return " ".join(words)


def generate_near_duplicates() -> dict:
    """Generate texts through chains of small edits, so many pairs fall near any threshold."""
    rng = random.Random(3)
    texts = [
        generate_prose(seed, size) for seed, size in enumerate([3, 9, 40, 60, 60, 150])
    ]
    for _ in range(250):
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.choice([0, 1, 1, 2]))
        )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  TWO",
        "one\ntwo",
        "one two three",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_sample_matches_brute_force(spark, sample):
    result = collect_by_id(
        near_copy_components(spark, sample), "n_shingles", "component_id"
    )
    assert result == brute_force.components(
        stored(sample, "documents"), 4, Fraction(85, 100)
    )


@pytest.mark.parametrize("width, threshold", [(4, "0.85"), (2, "0.5")])
def test_finds_all_pairs_with_small_blocks_and_hot_keys(
    spark, as_if_huge, monkeypatch, width, threshold
):
    monkeypatch.setattr(block_tiles, "BLOCK_ROWS", 6)
    texts = generate_near_duplicates()
    join = JaccardJoin(make_documents(spark, texts), width, float(threshold))
    assert components(join) == brute_force.components(texts, width, Fraction(threshold))

    representatives = set(collect_by_id(join.members, "representative").values())
    similar_pairs = brute_force.find_similar_pairs(
        brute_force.shingle_sets(texts, width), Fraction(threshold)
    )
    expected = [
        (*pair, overlap)
        for pair, overlap in similar_pairs.items()
        if representatives.issuperset(pair)
    ]
    assert collect_sorted_rows(join.pairs().drop("jaccard")) == sorted(expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_prose(1, 103).split()
    long_text = generate_prose(2, 60_000)
    texts = {n: " ".join(words[: n + 3]) for n in (100, 85, 72)}
    texts |= {
        1: long_text,
        2: f"{long_text} {generate_prose(3, 9_000)}",
        3: f"{long_text} {generate_prose(4, 12_000)}",
    }
    actual = components(JaccardJoin(make_documents(spark, texts), 4, 0.85))
    assert {doc_id: row[1] for doc_id, row in actual.items()} == {
        **{100: 85, 85: 85, 72: 72},
        **{1: 1, 2: 1, 3: 3},
    }


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of tile rows in each block multiplication, using 50-row blocks."""
    monkeypatch.setattr(block_tiles, "BLOCK_ROWS", 50)
    original_multiply = JaccardJoin._multiply
    row_counts = []

    def multiply_spy(join, tiles, *args):
        row_counts.append(tiles.count())
        return original_multiply(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_multiply", multiply_spy)
    return row_counts


def test_large_near_duplicate_cluster_requires_linear_work(spark, seats):
    rng = random.Random(5)
    original = generate_prose(5, 200)
    texts = {n: apply_random_edits(original, rng, 1) for n in range(3000)}
    actual = components(JaccardJoin(make_documents(spark, texts)))
    assert {component for _, component in actual.values()} == {0}
    assert sum(seats) < 5 * len(texts)


def test_texts_sharing_only_a_template_are_pruned_before_multiplication(spark, seats):
    suffix_lengths = {n: 30 + n % 10 for n in range(2000)} | {7: 20, 8: 20, 9: 29}
    template = generate_prose(-1, 200)
    texts = {
        n: f"{template} page{n} {generate_prose(n + 2, size - 1)}"
        for n, size in suffix_lengths.items()
    }
    actual = components(JaccardJoin(make_documents(spark, texts)))
    assert {n: component for n, (_, component) in actual.items() if n != component} == {
        8: 7,
        9: 7,
    }
    assert sum(seats) < len(texts) / 10


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    expected = [(None, text), (1, None), (2, None), (3, ""), (4, text), (6, "apple")]
    rows = [*expected, (4, text), (5, f"{text} more"), (6, "pear"), (7, text.upper())]
    result = drop_near_duplicates(with_conflicting_columns(make_documents(spark, rows)))
    assert collect_sorted_rows(result.select("doc_id", "text")) == expected
    assert changed_columns(result) == set()


def test_handles_empty_input(spark):
    assert components(JaccardJoin(make_documents(spark, {}))) == {}


def test_overlaps_accumulate_over_panels(monkeypatch):
    monkeypatch.setattr(block_product, "PANEL_COLUMNS", 7)
    rng = random.Random(1)
    left, right = (
        [rng.sample(range(-40, 40), n) for n in range(1, 30, k)] for k in (2, 5)
    )
    operands = (RaggedArray.of_lists(pa.array(rows)) for rows in (left, right))
    expected = [[len(set(a) & set(b)) for b in right] for a in left]
    assert block_product.overlaps(*operands).tolist() == expected
