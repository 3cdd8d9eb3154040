"""Compute roots, depths and subtree sizes for a forest represented by parent pointers.

Traversing one level per join would take hundreds of shuffles for deep trees. Instead, nodes are
sorted so that related nodes tend to be co-located, and each block of sorted rows is processed with
numpy. A connected part of a tree within one block is a *fragment*, identified by its local root.
The links between fragments, usually few, are then resolved with pointer-doubling joins.
A large tree simply spans many blocks, and poor locality affects performance but not correctness.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.sources.scratch import Scratch

_SUBTREE_COLUMNS = "children bigint, size bigint, height bigint"
_PLACED_SCHEMA = (
    "id string, parent string, block string, fragment string, hops bigint, tag boolean, "
    + _SUBTREE_COLUMNS
)


class Forest:
    """A forest of nodes with a unique string `id`, a `parent` ID, a `locality` and a boolean `tag`.

    A node whose parent is null or missing is a root. `locality` is a partitioning hint: any value
    shared by most nodes of the same tree.
    """

    def __init__(self, nodes: DataFrame):
        self._scratch = Scratch(nodes.sparkSession, "forest")
        sort_keys = ["locality", "id"]
        blocks = nodes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        self._placed = self._scratch.table(
            blocks.select("id", "parent", "tag").mapInArrow(
                _split_into_fragments, _PLACED_SCHEMA
            )
        )
        boundary_nodes = self._placed.where("hops = 0 AND parent IS NOT NULL")
        fragment_roots = self._scratch.table(
            boundary_nodes.select("fragment", "parent", "size", "height")
        )
        parent_lookup = self._placed.selectExpr(
            "id AS parent", "fragment AS above", "hops + 1 AS distance", "tag"
        )
        self._links = self._scratch.table(
            lookup_join(fragment_roots, parent_lookup, "parent")
        )
        self._climbed, self._doublings = self._climb()

    def roots(self) -> DataFrame:
        """Return each node's root, depth and root tag, or nulls if its ancestors form a cycle."""
        root_links = self._climbed.select(
            "fragment", F.struct("above", "distance", "tag", "settled").alias("up")
        )

        def resolve_expr(local_expr: str, linked_expr: str) -> str:
            return f"IF(up IS NULL, {local_expr}, IF(up.settled, {linked_expr}, NULL))"

        return self._placed.join(root_links, "fragment", "left").selectExpr(
            "id",
            resolve_expr("fragment", "up.above") + " AS root",
            resolve_expr("hops", "hops + up.distance") + " AS depth",
            resolve_expr("tag", "up.tag") + " AS tag",
        )

    def subtrees(self) -> DataFrame:
        """Return the child count, subtree size and subtree height of each node that has a root.

        Only fragments that have child fragments are recomputed.
        """
        cyclic = self._climbed.where("NOT settled").select("fragment")
        rooted_nodes = self._placed.join(cyclic, "fragment", "left_anti")
        totals = self._sum_upwards(self._links.join(cyclic, "fragment", "left_anti"))
        external_stats = totals.groupBy(F.col("parent").alias("id")).agg(
            F.count("*").alias("children"),
            F.sum("size").alias("size"),
            (F.max("height") + 1).alias("height"),
        )
        parent_fragments = self._links.select(F.col("above").alias("fragment"))
        updated = (
            rooted_nodes.join(parent_fragments, "fragment", "left_semi")
            .select("id", "parent", "block")
            .join(external_stats, "id", "left")
            .fillna(0)
            .groupBy("block")
            .applyInArrow(_add_external_subtrees, f"id string, {_SUBTREE_COLUMNS}")
        )
        unchanged = rooted_nodes.join(parent_fragments, "fragment", "left_anti").select(
            *updated.columns
        )
        return unchanged.union(updated)

    def _climb(self) -> tuple[DataFrame, int]:
        """Resolve each linked fragment's root, returning the links and the number of doublings.

        Each pointer-doubling step resolves at least the topmost unresolved fragment. If a step
        makes no progress, the remaining fragments are in a cycle or descend from one.
        """
        state = self._links.withColumn("settled", F.lit(False))
        n_unresolved = None
        n_doublings = 0
        while n_unresolved != 0:
            state = self._scratch.table(
                _with_next_link(state, "tag", "settled").selectExpr(
                    "fragment",
                    "coalesce(next.above, above) AS above",
                    "coalesce(next.distance, 0) + distance AS distance",
                    "IF(next IS NULL, tag, next.tag) AS tag",
                    "coalesce(next.settled, true) AS settled",
                )
            )
            prev_unresolved = n_unresolved
            n_unresolved = state.where("NOT settled").count()
            if n_unresolved == prev_unresolved:
                break
            n_doublings += 1
        return state, n_doublings

    def _sum_upwards(self, links: DataFrame) -> DataFrame:
        """Roll up the size and height of all descendant fragments into each fragment.

        After k steps, a fragment includes descendants fewer than 2**k links away and points to the
        ancestor 2**k links up. If one doubling resolved everything, no linked fragment has a child
        fragment, so there is nothing to aggregate.
        """
        for _ in range(self._doublings if self._doublings > 1 else 0):
            descendant_stats = links.groupBy(F.col("above").alias("fragment")).agg(
                F.sum("size").alias("more"),
                F.max(F.expr("height + distance")).alias("deepest"),
            )
            links = self._scratch.table(
                _with_next_link(links)
                .join(descendant_stats, "fragment", "left")
                .selectExpr(
                    "fragment",
                    "parent",
                    "next.above",
                    "next.distance + distance AS distance",
                    "size + coalesce(more, 0) AS size",
                    "greatest(height, deepest) AS height",
                )
            )
        return links


def _with_next_link(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Add a `next` struct with the target fragment's outgoing link, or null if it has none."""
    next_links = links.select(
        F.col("fragment").alias("above"),
        F.struct("above", "distance", *extra_cols).alias("next"),
    )
    return lookup_join(links, next_links, "above", "left")


def _parent_indices(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the row index of each node's parent, or -1 if the parent is not in the block."""
    indices = pc.index_in(block["parent"], value_set=block["id"])
    return indices.fill_null(-1).to_numpy().astype(np.int64)


def _find_roots(parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's root and distance to it. Rows that reach a cycle get a row of the cycle."""
    root = np.where(parent < 0, np.arange(len(parent)), parent)
    hops = (parent >= 0).astype(np.int64)
    for _ in range(len(parent).bit_length()):
        hops, root = hops + hops[root], root[root]
    return root, hops


def _compute_subtree_stats(
    parent: np.ndarray, children: np.ndarray, size: np.ndarray, height: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute subtree stats for an acyclic block, given those of each row's external subtrees."""
    children = children + np.bincount(parent[parent >= 0], minlength=len(parent))
    size = size + 1
    height = height.copy()
    ancestor = parent.copy()
    stride = 1
    while (sources := np.flatnonzero(ancestor >= 0)).size:
        targets = ancestor[sources]
        np.add.at(size, targets, size[sources])
        np.maximum.at(height, targets, height[sources] + stride)
        ancestor[sources] = ancestor[targets]
        stride *= 2
    return {"children": children, "size": size, "height": height}


def _split_into_fragments(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each Arrow batch into fragments. Nodes that reach a cycle become singletons."""
    for block in filter(len, blocks):
        parent = _parent_indices(block)
        root, hops = _find_roots(parent)
        if (reaches_cycle := parent[root] >= 0).any():
            parent[reaches_cycle] = -1
            root, hops = _find_roots(parent)
        zeros = np.zeros(len(block), np.int64)
        yield pa.record_batch(
            {
                "id": block["id"],
                "parent": block["parent"],
                "block": pa.repeat(block["id"][0], len(block)),
                "fragment": block["id"].take(root),
                "hops": hops,
                "tag": block["tag"].take(root),
                **_compute_subtree_stats(parent, zeros, zeros, zeros),
            }
        )


def _add_external_subtrees(block: pa.Table) -> pa.Table:
    external_stats = (block[name].to_numpy() for name in ("children", "size", "height"))
    return pa.table(
        {
            "id": block["id"],
            **_compute_subtree_stats(_parent_indices(block), *external_stats),
        }
    )
