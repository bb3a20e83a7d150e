import random

from daybook.llm.components import connected_components
from daybook.operators.frames import local_frame
from daybook.storage import Stage
from tests.llm.corpus import brute_force_components
from tests.support import bag


def test_labels_chains_stars_and_random_graphs_with_min_node_id(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [(node, node + 1) for node in range(300, 340)]
    edges += [(999, leaf) for leaf in range(500, 600)]
    nodes = {node: node for edge in edges for node in edge}
    edge_set = set(edges)
    expected = brute_force_components(
        nodes, lambda a, b: (a, b) in edge_set or (b, a) in edge_set
    )

    edges_df = local_frame(
        spark, [*edges, *edges[:9], (1, None), (777, 777)], "source int, target int"
    )
    with Stage.temporary(spark) as stage:
        actual = bag(connected_components(edges_df, stage))
        assert actual == bag(
            (node, min_id) for node, degree, min_id, _ in expected if degree
        )
        assert connected_components(edges_df.limit(0), stage).isEmpty()
