"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its `component`, given undirected edges (`a`, `b`).

    Isolated nodes and the smallest node of each component are omitted. Edges are always directed
    from the larger to the smaller endpoint, and are rewired until each component is a star.
    This takes a logarithmic number of iterations and never increases the edge count.
    """
    scratch = Scratch(edges.sparkSession, "components")
    graph = edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        # Materialise before shuffling, because a retried task may batch its edges differently.
        graph = scratch.table(graph.mapInArrow(_contract_batches, graph.schema))
        adjacency = graph.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        nodes = scratch.table(
            adjacency.groupBy("node").agg(
                F.least("node", F.min("other")).alias("least"),
                F.expr("min(other) < least(node, max(other))").alias("is_bridge"),
            )
        )
        if nodes.where("is_bridge").isEmpty():
            return scratch.table(graph.toDF("node", "component").distinct())

        # Connect each node's larger neighbours (large-star), then its smaller ones (small-star),
        # to the minimum of its neighbourhood.
        min_by_low = nodes.selectExpr("node AS low", "least")
        large_star = lookup_join(graph, min_by_low, "low").selectExpr(
            "high", "least AS low"
        )
        graph = scratch.table(large_star.distinct())
        min_by_high = scratch.table(
            graph.groupBy("high").agg(F.min("low").alias("least"))
        )
        graph = lookup_join(graph, min_by_high, "high").selectExpr(
            "IF(low = least, high, low) AS high", "least AS low"
        )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the connected components within each Arrow batch into stars before the shuffle."""
    for batch in batches:
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        high, low = (
            pc.index_in(column, value_set=nodes).to_numpy() for column in batch.columns
        )
        labels = local_connected_components(high, low, len(nodes))
        leaves = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(leaves), "low": nodes.take(labels[leaves])}
        )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, for in-memory edges with 0-based IDs."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
