"""Weighted PageRank with a guaranteed error bound.

Rank from dangling nodes is distributed uniformly, like the random jump. The ranks are therefore
proportional to the solution of `y = 1 + A y`, where `A` is the damped transition matrix.
If no node's residual `1 + A y - y` exceeds e, the relative error of each node's y is at most e.

Each multiplication by `A` costs one shuffle, and power iteration needs about 70 of them. Here each
pass multiplies 12 times in one Spark job, then takes the linear combination of those vectors that
minimizes the residual (restarted GMRES, Saad and Schultz 1986), which needs a third as many.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.session import cached, create_isolated_session
from footfall.sources.scratch import Scratch, materialize

DAMPING = 0.85
STEPS_PER_PASS = 12
EDGES_PER_TASK = 1_000_000

_TERMS = [f"term_{power}" for power in range(STEPS_PER_PASS + 1)]


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 0.001,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the `rank` of each `node` from materialized edges with src, dst and positive weight.

    Ranks sum to 1, and each is within a relative error of `tolerance` of the fixed point.
    """
    spark = edges.sparkSession
    with Scratch(spark, "pagerank") as scratch:
        nodes = scratch.table(_index_nodes(edges, edges_per_task))
        edge_count, max_shards = nodes.agg(F.sum("degree"), F.max("shards")).first()
        if not edge_count:
            return materialize(nodes.selectExpr("name AS node", "0D AS rank"))

        # Preserve the partitioning of the cached links so that each step shuffles only the ranks.
        cores = spark.sparkContext.defaultParallelism
        task_estimate = edge_count / edges_per_task
        num_partitions = max(
            math.ceil(task_estimate), min(cores, math.ceil(20 * task_estimate) + 1)
        )
        solver_conf = {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": num_partitions,
        }
        join_keys = ["node", "shard"] if max_shards > 1 else ["node"]
        solver_session = create_isolated_session(spark, solver_conf)
        stored_links = scratch.table(_links(edges, nodes, damping), solver_session)
        initial_state = nodes.selectExpr("node", "shards", "0D AS y", "1D AS residual")
        state = scratch.table(initial_state, solver_session)
        with cached(stored_links.repartition(*join_keys)) as links:
            max_residual, total, use_gmres = 1.0, None, True
            while max_residual > tolerance / (2 + tolerance):
                terms = _with_krylov_terms(state, links, join_keys, scratch)
                coeffs = _best_mix(terms) if use_gmres else None
                # If GMRES stalls, fall back permanently to power iteration, which always converges.
                use_gmres = coeffs is not None
                state = _update_state(
                    terms, coeffs if use_gmres else np.ones(STEPS_PER_PASS)
                )
                max_residual, total = state.agg(
                    F.max(F.abs("residual")), F.sum("y")
                ).first()
        ranks = scratch.table(
            state.select("node", (F.col("y") / total).alias("rank")), spark
        )
        return materialize(ranks.join(nodes, "node").selectExpr("name AS node", "rank"))


def _index_nodes(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Assign node IDs and compute each node's outgoing weight, out-degree and edge shard count."""
    return (
        edges.selectExpr("stack(2, src, weight, dst, NULL) AS (name, weight)")
        .groupBy("name")
        .agg(F.sum("weight").alias("outgoing"), F.count("weight").alias("degree"))
        .withColumn("shards", F.expr(f"degree div {edges_per_task} + 1"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _links(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the entries of `A`, each with its source shard and its destination's shard count."""
    src_nodes = nodes.selectExpr("name AS src", "node", "shards", "outgoing")
    dst_nodes = nodes.selectExpr(
        "name AS dst", "node AS receiver", "shards AS receiver_shards"
    )
    return lookup_join(lookup_join(edges, src_nodes, "src"), dst_nodes, "dst").select(
        "node",
        F.pmod(F.xxhash64("receiver"), F.col("shards")).alias("shard"),
        "receiver",
        "receiver_shards",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )


def _with_krylov_terms(
    state: DataFrame, links: DataFrame, key: list[str], scratch: Scratch
) -> DataFrame:
    """Materialize the state with one pass of Krylov terms: term k is `A^k` times the residual."""
    vector = state.selectExpr("node", "shards", "residual AS value")
    vectors = {"y": state.selectExpr("node", "shards", "y AS value"), _TERMS[0]: vector}
    with ExitStack() as stack:
        for term in _TERMS[1:]:
            if "shard" in key:
                vector = vector.selectExpr(
                    "*", "explode(sequence(0, shards - 1)) AS shard"
                )
            next_vector = (
                links.join(vector.hint("shuffle_hash"), key)
                .groupBy(F.col("receiver").alias("node"))
                .agg(
                    F.expr("max(receiver_shards) shards"),
                    F.expr("sum(share * value) value"),
                )
            )
            vector = vectors[term] = stack.enter_context(cached(next_vector))
        labelled_dfs = (
            df.withColumn("name", F.lit(name)) for name, df in vectors.items()
        )
        agg_exprs = (
            F.expr(f"sum(IF(name = '{name}', value, 0D)) AS {name}") for name in vectors
        )
        per_node = reduce(DataFrame.union, labelled_dfs).groupBy("node", "shards")
        return scratch.table(per_node.agg(*agg_exprs))


def _best_mix(terms: DataFrame) -> np.ndarray | None:
    """Return the coefficients that minimize the residual norm, or None if they do not halve it."""
    rows, columns = np.triu_indices(len(_TERMS))
    gram = np.zeros((len(_TERMS), len(_TERMS)))
    gram[rows, columns] = gram[columns, rows] = terms.selectExpr(
        *(
            f"sum({_TERMS[row]} * {_TERMS[column]})"
            for row, column in zip(rows, columns)
        )
    ).first()
    diff_matrix = -np.diff(np.eye(len(_TERMS)), axis=0)
    coeffs = (
        1
        + np.linalg.lstsq(
            diff_matrix @ gram @ diff_matrix.T, diff_matrix @ gram[:, -1], rcond=1e-14
        )[0]
    )
    residual_weights = _residual_weights(coeffs)
    return (
        coeffs if residual_weights @ gram @ residual_weights <= gram[0, 0] / 4 else None
    )


def _residual_weights(coeffs: np.ndarray) -> np.ndarray:
    """Return the weight of each Krylov term in the updated residual.

    Adding term k to y subtracts term k from the residual and adds term k + 1.
    """
    return np.append(1, coeffs) - np.append(coeffs, 0)


def _update_state(terms: DataFrame, coeffs: np.ndarray) -> DataFrame:
    def weighted_sum(weights: Sequence[float]) -> Column:
        products = (f"{weight:.17e}D * {term}" for weight, term in zip(weights, _TERMS))
        return F.expr(" + ".join(products))

    y = F.col("y") + weighted_sum(coeffs)
    residual = weighted_sum(_residual_weights(coeffs))
    return terms.select("node", "shards", y.alias("y"), residual.alias("residual"))
