"""Graph algorithms on an edge list with `source` and `target` columns.

Every step is a join or supports partial aggregation, so a high-degree node is spread across tasks.
Each iteration is checkpointed to a temporary stage to keep query plans short.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, total
from daybook.operators.codes import OrdinalEncoder
from daybook.operators.frames import union_all
from daybook.operators.joins import join, lookup
from daybook.storage import Stage, materialize

_STEPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` that has an edge to another node.

    Each iteration contracts every node into the member of its neighbourhood with the smallest hash.
    Unlike using the smallest id, rehashing also shortens long chains by a constant factor, so the
    iteration count is logarithmic and the graph keeps shrinking (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    with Stage.temporary(edges.sparkSession) as stage:
        contractions = []
        while True:
            edges, remaining = stage.keep_and_measure(
                _simplify_edges(edges), edges=F.count("*")
            )
            if not remaining["edges"]:
                break
            contraction = stage.keep(_find_min_neighbour(edges, seed=len(contractions)))
            contractions.append(contraction)
            for endpoint in ("source", "target"):
                edges = join(
                    edges, contraction.withColumnRenamed("node", endpoint), endpoint
                )
                edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)

        labels = edges.toDF("node", "component")
        for contraction in reversed(contractions):
            resolved = lookup(
                contraction, labels.toDF("component", "final"), "component"
            )
            labels = resolved.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = alias_columns(
        source=F.least("source", "target"), target=F.greatest("source", "target")
    )
    return (
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _find_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return F.struct(
            *alias_columns(rank=F.xxhash64(F.lit(seed), endpoint), node=endpoint)
        )

    endpoints = edges.select(
        F.least(build_sort_key("source"), build_sort_key("target")).alias("lesser"),
        F.explode(F.array("source", "target")).alias("node"),
    )
    return endpoints.groupBy("node").agg(F.min("lesser")["node"].alias("component"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute `edges_in`, `edges_out` and PageRank `score` per `node`, counting duplicate edges.

    Scores are the stationary distribution of a random walk that follows an edge with probability
    `damping` and otherwise, or from a dangling node, teleports to a random node. The convergence
    check guarantees that each score's relative error is at most `tolerance`.

    Up to scale, the limit solves x = 1 + Ax, where A propagates mass along the edges with damping.
    A pass of k steps yields `propagated` = A^k x and `teleport` = (I + A + ... + A^(k-1)) 1. If their
    sum differs from x by at most e * `teleport` at every node, its relative error is at most e.

    `teleport` (the `fresh` column) is constant across passes and is computed once. Each step then
    shuffles only an integer code and one number per row.
    """
    with Stage.temporary(edges.sparkSession) as stage:
        edge_counts = stage.keep(edges.groupBy("source", "target").count())
        endpoints = [
            edge_counts.select(*alias_columns(node="target", edges_in="count")),
            edge_counts.select(*alias_columns(node="source", edges_out="count")),
        ]
        degrees = alias_columns(
            edges_in=total("edges_in"), edges_out=total("edges_out")
        )
        nodes = stage.keep(union_all(endpoints).groupBy("node").agg(*degrees))
        encoder = OrdinalEncoder(nodes.select("node"), stage.keep)
        nodes = stage.keep(encoder.encode(nodes, "node"))
        edge_counts = encoder.encode(encoder.encode(edge_counts, "target"), "source")
        weight = damping * F.col("count") / F.col("edges_out")
        transitions = join(
            edge_counts.withColumnRenamed("source", "node"), nodes, "node"
        )
        transitions = stage.keep(
            transitions.select("node", "target", weight.alias("share"))
        )

        mass = unit_mass = nodes.select("node", F.lit(1.0).alias("mass"))
        for _ in range(_STEPS_PER_PASS - 1):
            mass = _propagate_mass(mass, transitions, unit_mass)
        constants = stage.keep(join(nodes, mass.toDF("node", "fresh"), "node"))

        propagated = F.zeroifnull("mass")
        teleport = F.col("fresh")
        state = constants.withColumn("start", F.lit(1 / (1 - damping)))
        while True:
            mass = state.select("node", *alias_columns(mass="start"))
            for _ in range(_STEPS_PER_PASS):
                mass = _propagate_mass(mass, transitions)
            state, metrics = stage.keep_and_measure(
                lookup(state.select(*constants.columns, "start"), mass, "node"),
                start=total("start"),
                carried=total(propagated),
                fresh=total(teleport),
                error=F.zeroifnull(
                    F.max(F.abs(propagated + teleport - F.col("start")) / teleport)
                ),
            )
            # Normalizing by the sum can double the relative error.
            if 2 * metrics["error"] <= tolerance * (1 - metrics["error"]):
                score = F.try_divide(
                    propagated + teleport, F.lit(metrics["carried"] + metrics["fresh"])
                )
                ranks = state.select(*nodes.columns, score.alias("score"))
                return materialize(encoder.decode(ranks, "node"))
            # Rescale so that the mass lost in a pass equals the mass gained, as at convergence.
            scale_factor = metrics["fresh"] / (metrics["start"] - metrics["carried"])
            state = state.withColumn("start", scale_factor * propagated + teleport)


def _propagate_mass(
    mass: DataFrame, transitions: DataFrame, *extra_mass: DataFrame
) -> DataFrame:
    contributions = join(transitions, mass, "node").selectExpr(
        "target AS node", "share * mass AS mass"
    )
    return (
        union_all([contributions, *extra_mass])
        .groupBy("node")
        .agg(F.sum("mass").alias("mass"))
    )
