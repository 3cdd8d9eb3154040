"""Tests of graph operators against brute-force results. Small batches force work across tasks."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from footfall.operators import pagerank as pagerank_module
from footfall.operators.components import connected_components
from footfall.operators.forest import Forest
from footfall.operators.overlap import find_overlapping_groups
from footfall.operators.pagerank import pagerank
from footfall.plans.community import queries, sql
from footfall.session import overridden
from footfall.sources.scratch import materialize
from tests.support import assert_same_rows, fetch_rows


def arrow_batch_config(max_records: int) -> dict:
    return {"spark.sql.execution.arrow.maxRecordsPerBatch": max_records}


@pytest.mark.parametrize(
    "block_rows, scattered", [(7, True), (40, False), (10_000, False)]
)
def test_forest(spark, block_rows, scattered):
    rng = random.Random(4)
    parent = {f"chain{n:03}": f"chain{n - 1:03}" for n in range(150)}
    parent |= {f"star{n}": "chain070" for n in range(100)}
    parent |= {f"ring{n}": f"ring{(n + 1) % 20}" for n in range(20)}
    parent |= {"loop": "loop", "alone": None}
    for n in range(200):
        parent[f"twig{n}"] = rng.choice([None, *parent])
    tag = {node: rng.choice([True, False, None]) for node in parent}

    expected_roots = []
    size = Counter()
    height = Counter()
    for node in parent:
        path = [node]
        while parent[path[-1]] in parent and len(path) <= len(parent):
            path.append(parent[path[-1]])
        if len(path) > len(parent):
            expected_roots.append((node, None, None, None))
            continue
        expected_roots.append((node, path[-1], len(path) - 1, tag[path[-1]]))
        for distance, ancestor in enumerate(path):
            size[ancestor] += 1
            height[ancestor] = max(height[ancestor], distance)
    child_counts = Counter(parent.values())

    nodes = [
        (node, parent[node], rng.random() * scattered, tag[node]) for node in parent
    ]
    with overridden(spark, arrow_batch_config(block_rows)):
        schema = "id string, parent string, locality double, tag boolean"
        forest = Forest(spark.createDataFrame(nodes, schema))
        assert_same_rows(forest.roots().collect(), expected_roots)
        expected_subtrees = [
            (node, child_counts[node], size[node], height[node]) for node in size
        ]
        assert_same_rows(forest.subtrees().collect(), expected_subtrees)


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_connected_components(spark, batch_rows):
    rng = random.Random(5)
    nodes = [f"n{n}" for n in rng.sample(range(1000), 200)]
    path = nodes[:80]
    star = nodes[80:140]
    rest = nodes[140:]
    edges = [*zip(path, path[1:]), *((leaf, star[0]) for leaf in star)]
    edges += [tuple(rng.choices(rest, k=2)) for _ in range(30)]

    label = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])

    with overridden(spark, arrow_batch_config(batch_rows)):
        components_df = connected_components(
            spark.createDataFrame(edges * 2, "a string, b string")
        )
    assert_same_rows(
        components_df.collect(), [pair for pair in label.items() if pair[0] != pair[1]]
    )


@pytest.mark.parametrize("min_shared, one_in", [(1, None), (3, None), (2, 4)])
def test_find_overlapping_groups(spark, min_shared, one_in):
    rng = random.Random(6)
    groups = defaultdict(set)
    for member, group_count in enumerate(
        [60, 55, 30, 20, *rng.choices([1, 2, 3, 8], k=150)]
    ):
        for group in rng.sample(range(60), group_count):
            groups[f"g{group}"].add(f"m{member}")
    rows = [(group, member) for group, members in groups.items() for member in members]
    expected = [
        (a, b, len(groups[a] & groups[b]), len(groups[a] | groups[b]))
        for a, b in combinations(sorted(groups), 2)
        if len(groups[a] & groups[b]) >= min_shared
        and (
            not one_in
            or one_in * len(groups[a] & groups[b]) >= len(groups[a] | groups[b])
        )
    ]
    memberships_df = materialize(
        spark.createDataFrame(rows, "group string, member string")
    )
    overlaps_df = find_overlapping_groups(
        memberships_df, min_shared, one_in, tile_groups=5
    )
    assert_same_rows(overlaps_df.collect(), expected)


def test_overlap_avoids_pair_explosion_on_skewed_members(spark):
    """Two members belong to every group, so a naive self-join would produce 40 billion rows."""
    skewed_df = spark.range(200_000).selectExpr(
        "id AS group", "explode(array(1, 2)) AS member"
    )
    memberships_df = materialize(
        skewed_df.union(spark.createDataFrame([(5, 3), (9, 3)]))
    )
    assert find_overlapping_groups(memberships_df, 3).collect() == [(5, 9, 3, 3)]


def test_overlap_with_jaccard_threshold_avoids_pair_explosion_on_skewed_members(spark):
    """Three members link every group pair, so a naive self-join would produce 5 billion rows."""
    members_expr = (
        "explode(concat(sequence(-3L, -1L), sequence(id * 30, id * 30 + 29))) AS member"
    )
    memberships_df = spark.range(60_000).selectExpr("id AS group", members_expr)
    shared_members_df = spark.range(4).selectExpr("7L AS group", "id AS member")
    assert find_overlapping_groups(
        materialize(memberships_df.union(shared_members_df)), 3, 10
    ).collect() == [(0, 7, 7, 63)]


def compute_exact_pagerank(edges: list[tuple]) -> dict:
    nodes = {
        node: n
        for n, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[nodes[dst], nodes[src]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_pagerank_with_hub_long_chain_and_rank_sink(spark):
    edges = [(0, n, 1 + n % 3) for n in range(1, 200)] + [
        (n, 0, 1) for n in range(100, 200)
    ]
    edges += [(n, n + 1, 5) for n in range(199, 260)] + [(260, 259, 1)]
    edges_df = materialize(
        spark.createDataFrame(edges, "src long, dst long, weight long")
    )
    ranks = dict(pagerank(edges_df, edges_per_task=50).collect())
    assert ranks == pytest.approx(compute_exact_pagerank(edges), rel=0.001)


def test_pagerank_converges_without_acceleration_and_preserves_session_config(
    spark, monkeypatch
):
    def stub_best_mix(terms):
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"

    monkeypatch.setattr(pagerank_module, "_best_mix", stub_best_mix)
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 4), (3, 4, 1)]
    edges_df = materialize(
        spark.createDataFrame(edges, "src long, dst long, weight long")
    )
    ranks = dict(pagerank(edges_df, tolerance=0.1).collect())
    assert ranks == pytest.approx(compute_exact_pagerank(edges), rel=0.1)


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_author_influence(spark, request, snapshot):
    folder = request.getfixturevalue(snapshot)
    edges = fetch_rows(
        folder,
        f"""{sql.STEPS}
        SELECT reply.author, parent.author, 1
        FROM latest reply JOIN latest parent ON reply.parent_id = 't1_' || parent.id
        WHERE reply.author != parent.author AND '[deleted]' NOT IN (reply.author, parent.author)
        """,
    )
    replies_received = Counter(dst for _, dst, _ in edges)
    expected_ranks = compute_exact_pagerank(edges)
    rows = queries.author_influence_rank(spark, folder).collect()
    assert {row.author: row.influence for row in rows} == pytest.approx(
        expected_ranks, rel=0.001
    )
    assert all(row.replies_received == replies_received[row.author] for row in rows)
    assert sum(row.influence for row in rows) == pytest.approx(1, abs=1e-9)
