import random
from collections import Counter, defaultdict

import pytest

from daybook.analytics.queries import product_browse_rank
from daybook.operators.frames import local_frame
from daybook.operators.graphs import connected_components, page_rank
from daybook.sql_checks import load_statement
from tests.brute_force import exact_page_rank
from tests.support import run_sql
from tests.traffic import PAYLOAD_BYTES, generate_payload, measure_shuffle_bytes

EDGES_SCHEMA = "source bigint, target bigint"


def assert_ranks_match_reference(ranks, edges):
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    assert {node: tuple(metrics) for node, *metrics in ranks.collect()} == {
        node: (in_degree[node], out_degree[node], pytest.approx(score, rel=0.008))
        for node, score in exact_page_rank(edges).items()
    }


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = [(node, node + 1) for node in range(100)]
    star = [(200, leaf) for leaf in range(201, 260)]
    edge_cases = [(300, 301), (301, 300), (300, 301), (400, 400), (None, 500)]
    groups = defaultdict(set)
    labels = connected_components(
        local_frame(spark, chain + star + edge_cases, EDGES_SCHEMA)
    )
    for node, component in labels.collect():
        groups[component].add(node)
    assert sorted(groups.values(), key=min) == [
        set(range(101)),
        set(range(200, 260)),
        {300, 301},
    ]


def test_page_rank_is_within_tolerance_with_rank_sinks_and_dangling_nodes(spark):
    randrange = random.Random(3).randrange
    edges = [(randrange(30), randrange(3) and randrange(40)) for _ in range(150)]
    edges += [(0, 50), (50, 51), (51, 50), (60, 61), (61, 62), (62, 60), (63, 60)]
    assert_ranks_match_reference(
        page_rank(local_frame(spark, edges, EDGES_SCHEMA)), edges
    )


def test_browse_rank_matches_page_rank_of_product_transitions(spark, awkward_folder):
    _, transitions = run_sql(awkward_folder, load_statement("product_moves"))
    assert_ranks_match_reference(
        product_browse_rank(spark, awkward_folder), transitions
    )


def test_empty_graph_returns_empty_results(spark):
    edges = local_frame(spark, [], EDGES_SCHEMA)
    assert connected_components(edges).isEmpty() and page_rank(edges).isEmpty()


def test_page_rank_does_not_shuffle_long_node_ids_every_iteration(spark, stage):
    endpoints = generate_payload("id % 500").alias("source"), generate_payload(
        "pmod(hash(id), 500)"
    ).alias("target")
    edges = stage.keep(spark.range(0, 2000, 1, 1).select(*endpoints))
    ranks = []
    shuffle_bytes = measure_shuffle_bytes(spark, lambda: ranks.append(page_rank(edges)))
    assert_ranks_match_reference(ranks[0], [tuple(edge) for edge in edges.collect()])
    assert shuffle_bytes < 9 * 2000 * PAYLOAD_BYTES
