"""Tests for hierarchical hash sharding and limited data movement when the shard tree changes."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm.queries import document_shards
from footfall.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    changed_columns,
    make_documents,
    generate_prose,
    stored,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

NUM_KEYS = 60_000


def count_shard_moves(spark, before: ShardTree, after: ShardTree) -> Counter:
    """Count keys per (old shard, new shard) pair, including keys that do not move."""
    shard_cols = [tree.shard_of(F.col("id")) for tree in (before, after)]
    table = spark.range(NUM_KEYS).select(*shard_cols).toDF("before", "after").toArrow()
    return Counter(zip(*table.to_pydict().values()))


def assert_contiguous_slots(assigned) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assigned.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_shards_to_sample_documents(spark, sample):
    result = document_shards(spark, sample)
    encoded = {
        doc_id: text.encode() for doc_id, text in stored(sample, "documents").items()
    }
    expected = {
        n: (len(data) + 16, zlib.crc32(data), "key") for n, data in encoded.items()
    }
    assert collect_by_id(result, "size", "text_crc32", "law") == expected
    assignments = collect_by_id(result, "shard", "grown_shard").values()
    assert {shard for shard, _ in assignments} == set(range(40))
    assert {new_shard for shard, new_shard in assignments if new_shard != shard} == {40}
    assert_contiguous_slots(result)
    assert "Python" not in get_executed_plan(result)


def test_key_distribution_is_proportional_to_shard_weights(spark):
    tree = ShardTree.even(12).reweighted({0: 4, 5: 0, 9: 0.5})
    total_weight = sum(shard.weight for shard in tree.shards)
    key_counts = count_shard_moves(spark, tree, tree)
    for shard in tree.shards:
        expected = NUM_KEYS * shard.weight / total_weight
        assert key_counts[shard.number, shard.number] == pytest.approx(
            expected, rel=0.08
        )


@pytest.mark.parametrize(
    "place", [("region-0", "rack-1"), ("region-1", "new"), ("new", "new")]
)
def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, place):
    tree = ShardTree.even(19)
    moves = count_shard_moves(spark, tree, tree.grown(Shard(19, *place)))
    assert {after for before, after in moves if before != after} == {19}
    assert sum(moves[old_shard, 19] for old_shard in range(19)) == pytest.approx(
        NUM_KEYS / 20, rel=0.08
    )


def test_data_movement_is_confined_to_reweighted_subtrees(spark):
    tree = ShardTree.even(24)
    within_rack = count_shard_moves(spark, tree, tree.reweighted({0: 1.5, 1: 0.5}))
    assert {shard for pair in within_rack if len(set(pair)) > 1 for shard in pair} == {
        0,
        1,
        2,
        3,
    }
    into_region = count_shard_moves(spark, tree, tree.reweighted({0: 3}))
    assert all(after < 8 for before, after in into_region if before != after)


def test_slots_are_independent_of_partitioning(spark):
    docs = make_documents(spark, dict.fromkeys(range(500), "same"))
    tree = ShardTree.even(3)
    first, second = (assign_shards(docs.repartition(n), tree, lanes=8) for n in (1, 5))
    assert collect_by_id(first, "shard", "slot") == collect_by_id(
        second, "shard", "slot"
    )


def test_handles_duplicate_texts_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000), *["hot"] * 50] * 2),
        (None, "x"),
        (4, "x"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assigned = assign_shards(docs, ShardTree.even(5), key="text", lanes=4)
    assert assigned.count() == len(rows)
    assert (
        assigned.select("text", "shard").distinct().count() == len(EDGE_CASE_TEXTS) + 2
    )
    assert_contiguous_slots(assigned)
    assert changed_columns(assigned) == {"shard", "slot"}


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs = make_documents(spark, dict.fromkeys(range(99), "text"))
    write_shards(assign_shards(docs, ShardTree.even(2)), str(tmp_path / "shards"))
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = [row.slot for row in spark.read.parquet(str(file)).collect()]
        assert slots == list(range(slots[0], slots[0] + len(slots)))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 99


def test_handles_empty_input_and_rejects_empty_tree(spark):
    assert assign_shards(make_documents(spark, {}), ShardTree.even(2)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        ShardTree.even(0)
