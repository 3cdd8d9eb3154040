"""CRUSH-style sharding over a weighted hierarchy of regions, racks and shards (Weil et al., 2006).

Each level uses weighted rendezvous hashing. The row key and child name are hashed to an exponential
sample whose rate is the child's weight, and the child with the lowest sample is selected. Each
child therefore receives rows in proportion to its weight, and its sample is independent of its
siblings. When weights change, rows move only into or out of the affected subtrees.

Shards added later form a new *generation*, which is sampled separately from the existing shards in
the same region. The minimum of two exponential variables is exponential with the sum of their
rates, so rows are still distributed by total weight, but none move between two existing shards.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.columns import temp_column_name
from footfall.operators.joins import broadcast_if_small
from footfall.sources.scratch import materialize

# Number of hash buckets per shard. Rows in each bucket are numbered independently.
LANES = 1024

_NODES_TYPE_TEMPLATE = "array<struct<name: string, weight: double, below: {}>>"
_TREE_TYPE = _NODES_TYPE_TEMPLATE.format(
    _NODES_TYPE_TEMPLATE.format(_NODES_TYPE_TEMPLATE.format("int"))
)


@dataclass(frozen=True)
class Shard:
    """A leaf node in the shard tree. A shard with weight 0 receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy. A subtree's weight is the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError("weights must be finite, not negative and not all 0")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("two shards have the same number")

    @classmethod
    def even(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> Self:
        """Build a tree of equal-weight shards numbered from 0, filling racks and regions in order."""
        rack_by_shard = {
            number: number // shards_per_rack for number in range(n_shards)
        }
        return cls(
            tuple(
                Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
                for number, rack in rack_by_shard.items()
            )
        )

    def grown(self, *new_shards: Shard) -> Self:
        """Return a copy with `new_shards` added to any racks. Rows move only to the new shards."""
        generation = 1 + max(shard.generation for shard in self.shards)
        return ShardTree(
            (
                *self.shards,
                *(replace(shard, generation=generation) for shard in new_shards),
            )
        )

    def reweighted(self, weights: Mapping[int, float]) -> Self:
        """Return a copy with weights overridden by `weights`, which is keyed by shard number."""
        return ShardTree(
            tuple(
                replace(shard, weight=weights.get(shard.number, shard.weight))
                for shard in self.shards
            )
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are hashed as strings, and null is a valid key."""
        subtree = F.from_json(F.lit(json.dumps(self._regions())), _TREE_TYPE)
        for _level in ("region", "rack", "shard"):
            subtree = _select_weighted_node(subtree, key.cast("string"))["below"]
        return subtree

    def _regions(self) -> list[dict]:
        regions = defaultdict(lambda: defaultdict(list))
        for shard in self.shards:
            if shard.weight:
                region = f"{shard.generation}/{shard.region}"
                rack = f"{region}/{shard.rack}"
                name = f"{rack}/{shard.number}"
                regions[region][rack].append(
                    _make_node(name, shard.weight, shard.number)
                )
        return [
            _make_subtree(
                region, (_make_subtree(rack, leaves) for rack, leaves in racks.items())
            )
            for region, racks in regions.items()
        ]


def _make_node(name: str, weight: float, children_or_shard: list[dict] | int) -> dict:
    return {"name": name, "weight": weight, "below": children_or_shard}


def _make_subtree(name: str, children: Iterable[dict]) -> dict:
    children = list(children)
    return _make_node(name, math.fsum(child["weight"] for child in children), children)


def _select_weighted_node(nodes: Column, key: Column) -> Column:
    def score_node(node: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + 1) / float(
            2**53
        )
        return F.struct(
            (-F.ln(uniform) / node["weight"]).alias("time"), node.alias("node")
        )

    return F.array_min(F.transform(nodes, score_node))["node"]


def assign_shards(
    docs: DataFrame, tree: ShardTree, key: str = "doc_id", lanes: int = LANES
) -> DataFrame:
    """Add each row's `shard`, based on `key`, and its `slot`, a gapless 0-based index in the shard.

    Rows with equal keys, such as identical texts or nulls, share a shard. Slots are ordered by the
    hash of doc_id, giving a reproducible shuffle within each shard. They are numbered in `lanes`
    hash buckets, so no task processes an entire shard or hot key. Rows with the same doc_id get
    consecutive slots in arbitrary order.
    Keys and ids are read twice, so the input must be materialized or deterministic.
    """
    bucket_col = temp_column_name(docs, "lane")
    offset_col = temp_column_name(docs, "first_slot")
    id_hash = F.xxhash64(F.col("doc_id").cast("string"))
    bucketed = docs.withColumns(
        {"shard": tree.shard_of(F.col(key)), bucket_col: F.pmod(id_hash, lanes)}
    )

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    bucket_counts = bucketed.groupBy("shard", bucket_col).count()
    offsets = materialize(
        bucket_counts.select(
            "shard", bucket_col, (running_total - F.col("count")).alias(offset_col)
        )
    )

    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(id_hash, "doc_id")
    )
    joined = bucketed.join(broadcast_if_small(offsets), ["shard", bucket_col], "left")
    return joined.withColumn("slot", F.col(offset_col) + row_number - 1).drop(
        bucket_col, offset_col
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with one slot range per file."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
