"""Connected components, each labelled by its smallest node.

Large-star and small-star steps alternate until every component is a star centred on its smallest
node (Kiveris et al., "Connected components in MapReduce and beyond", 2014). The edge count never
grows, each iteration halves the length of a chain, and input that already consists of stars needs
no rewiring. The steps use joins and aggregates that support partial aggregation, so the work for a
high-degree node is distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.operators.joins import join
from daybook.storage import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return each non-isolated `node` with the smallest node in its component as `component`.

    `edges` has `source` and `target` columns of any orderable type. Edge direction, self-loops,
    duplicate edges and edges with a null endpoint are ignored. The result is backed by `stage`.
    """
    while True:
        edges = stage.keep(_canonicalize_edges(edges))
        nodes, stats = stage.keep_and_measure(
            _neighbourhood_minima(edges), open=F.count_if("open")
        )
        nodes = nodes.drop("open")
        if not stats["open"]:
            return nodes
        edges = _small_star(_large_star(edges, nodes))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = alias_columns(
        source=F.greatest("source", "target"), target=F.least("source", "target")
    )
    return (
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _neighbourhood_minima(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours.

    `open` flags nodes that have not converged, meaning they are neither a star's centre nor a leaf.
    """
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"), "target"
    )
    min_node = F.min("target")
    return endpoints.groupBy("node").agg(
        *alias_columns(
            component=min_node, open=(min_node < F.col("node")) & (F.count("*") > 1)
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = join(edges, nodes.withColumnRenamed("node", "target"), "target")
    return joined.select(*alias_columns(source="source", target="component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_targets = edges.groupBy("source").agg(F.min("target").alias("least"))
    source = F.when(F.col("target") == F.col("least"), F.col("source")).otherwise(
        F.col("target")
    )
    return join(edges, min_targets, "source").select(
        *alias_columns(source=source, target="least")
    )
