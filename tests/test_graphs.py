"""Test graph algorithms against brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from civiclake.operators.common import graphs
from civiclake.plans import legal, legal_sql
from tests.support import make_df, read_input, run_sql, collect_sorted

EDGE_SCHEMA = "source long, target long"


def make_graph(spark, num_nodes: int, edges, **options) -> graphs.Graph:
    return graphs.Graph(
        spark.range(num_nodes).toDF("node"),
        make_df(spark, EDGE_SCHEMA, edges),
        **options,
    )


def depths_from(start_nodes, edges, max_depth=None) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    depths, frontier, depth = {}, set(start_nodes), 0
    while frontier and (max_depth is None or depth <= max_depth):
        depths |= dict.fromkeys(frontier, depth)
        frontier = {target for node in frontier for target in adjacency[node]} - set(
            depths
        )
        depth += 1
    return depths


def reference_page_rank(nodes, edges) -> dict:
    node_index = {node: index for index, node in enumerate(nodes)}
    transition = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transition[node_index[target], node_index[source]] = 1
    transition[:, transition.sum(axis=0) == 0] = 1
    transition /= transition.sum(axis=0)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition, teleport))
    )


@pytest.fixture(scope="module")
def tangle() -> list[tuple[int, int]]:
    """Edges of a 100-node graph: a hub, random edges, a cycle, a long chain and isolated nodes."""
    rng = random.Random(2)
    edges = {(0, target) for target in range(1, 40)}
    edges |= {tuple(rng.sample(range(50), 2)) for _ in range(60)}
    edges |= {(3, 50), (50, 51), (51, 52), (52, 50), (5, 60)}
    return sorted(edges | {(node, node + 1) for node in range(60, 90)})


def test_page_rank_matches_reference_with_chunked_hub(spark, tangle):
    scores_df = make_graph(spark, 100, tangle, chunk_size=10).page_rank()
    assert dict(collect_sorted(scores_df)) == pytest.approx(
        reference_page_rank(range(100), tangle), rel=1e-8
    )


def test_depths_match_bfs_with_long_chains_and_cycles(spark, tangle):
    start_nodes_df = make_df(spark, "node long", [(0,), (99,)])
    depths_df = make_graph(spark, 100, tangle, chunk_size=10).depths_from(
        start_nodes_df
    )
    assert dict(collect_sorted(depths_df)) == depths_from([0, 99], tangle)


def test_depths_use_shortest_paths_on_long_chain_with_shortcuts(spark):
    chain = random.Random(10).sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), (chain[599], chain[30]), (chain[570], chain[590])]
    depths_df = make_graph(spark, 600, edges).depths_from(
        make_df(spark, "node long", [(chain[0],)])
    )
    assert dict(collect_sorted(depths_df)) == depths_from(chain[:1], edges)


def test_connected_components_of_shuffled_chain_star_and_pairs(spark):
    nodes = random.Random(3).sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    pairs = nodes[600:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(pairs[::2], pairs[1::2]), *zip(pairs[1::2], pairs[::2])]
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    expected = {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }
    assert (
        dict(
            collect_sorted(
                graphs.connected_components(make_df(spark, EDGE_SCHEMA, edges))
            )
        )
        == expected
    )


def test_reach_estimates_are_within_tolerance_at_high_cardinality(spark):
    edges = [(node // 20, node) for node in range(1, 12_000)]
    reach_df = make_graph(spark, 12_000, edges).estimate_reach(3)
    for node, estimate in collect_sorted(reach_df.where("node < 25")):
        assert estimate == pytest.approx(len(depths_from([node], edges, 3)), rel=0.1)


def test_graphs_without_edges_or_nodes(spark):
    assert collect_sorted(make_graph(spark, 2, []).page_rank()) == [(0, 0.5), (1, 0.5)]
    assert make_graph(spark, 0, []).page_rank().count() == 0
    assert graphs.connected_components(make_df(spark, EDGE_SCHEMA, [])).count() == 0


@pytest.fixture(scope="module")
def citations(sample_dir) -> tuple[list[str], list[tuple[str, str]]]:
    act_ids = sorted({act["act_id"] for act in read_input(sample_dir, "legal_acts")})
    return act_ids, collect_sorted(run_sql(sample_dir, legal_sql.CITATION_LINKS))


def test_citation_rank_matches_exact_page_rank(spark, sample_dir, citations):
    act_ids, edges = citations
    expected_scores = reference_page_rank(act_ids, edges)
    ranked_rows = collect_sorted(legal.act_citation_rank(spark, sample_dir))
    assert [row[0] for row in ranked_rows] == act_ids
    for act_id, out_degree, in_degree, score in ranked_rows:
        assert (out_degree, in_degree) == tuple(
            endpoints.count(act_id) for endpoints in zip(*edges)
        )
        assert score == pytest.approx(expected_scores[act_id], rel=1e-8)


def test_approx_act_reach_is_within_tolerance(spark, sample_dir, citations):
    act_ids, edges = citations
    estimates = collect_sorted(legal.approx_act_reach(spark, sample_dir))
    assert [row[0] for row in estimates] == act_ids
    for act_id, out_degree, estimate in estimates:
        assert out_degree == sum(source == act_id for source, _ in edges)
        assert estimate == pytest.approx(len(depths_from([act_id], edges, 3)), rel=0.1)
