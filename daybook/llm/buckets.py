"""Build verified similarity groups from LSH buckets without shuffling candidate pairs.

1. Exact duplicates are removed by fingerprint, keeping the smallest id.
2. Ids are shuffled by bucket without their content. Most buckets hold one id and are discarded.
3. Each remaining bucket is verified under its *anchor*, the smallest id in it. Similar items share
   many buckets but few anchors, so content is shuffled once per anchor instead of once per bucket.
4. An anchor's candidates are partitioned into blocks of bounded size. Each pair of blocks forms a
   *tile*, verified by one call to the similarity function. A pair of items that shares several
   anchors is counted only under the smallest.
5. Each tile emits one row per linked item, with its link count and one edge of a spanning forest.

Exact link counting is quadratic in the number of distinct items per anchor. The work is distributed
across tiles, whose memory use and output are bounded by the block size. When only the groups are
needed, pairs already known to be connected are skipped: a first pass compares each block with
itself and block 0, and a second pass compares only the items outside the anchor's largest component
with the rest. A large cluster of near-duplicates then takes linear time.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, as_column, alias_columns, total
from daybook.llm.arrays import RaggedArray, intersection_sizes
from daybook.llm.components import connected_components
from daybook.llm.ids import deduplicate_by_id
from daybook.operators.frames import union_all
from daybook.operators.joins import join, lookup
from daybook.storage import Stage, materialize

# Takes the contents and left and right index arrays; returns a boolean matrix of pairwise matches.
SimilarityPredicate = Callable[[pa.ChunkedArray, np.ndarray, np.ndarray], np.ndarray]


def find_similarity_groups(
    items: DataFrame,
    is_similar: SimilarityPredicate,
    block_items: int,
    count_links: bool = True,
) -> DataFrame:
    """Group similar items into connected components.

    Returns one row per `id` with `n_links`, `component_id` (the smallest id in the component) and
    `kept`. `items` must have these columns:

    * `id`, a long, and `content`, the value that `is_similar` compares;
    * `fingerprint`, equal for exact duplicates and null for items excluded from matching;
    * `buckets`, the keys the item is indexed under, and `probes`, additional keys to search;
    * `load`, the fraction of a block's memory budget that the item uses.

    Each block is limited to roughly `block_items` items and a total load of about 1. If
    `count_links` is false, the groups are the same but `n_links` is omitted.
    """

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, is_similar)

    content_hash = F.xxhash64("content").alias("version")
    contents = deduplicate_by_id(items.select("id", "content"), "id", content_hash)
    sketches = items.select(
        "id", "fingerprint", "buckets", "probes", "load", content_hash
    )
    with Stage.temporary(items.sparkSession) as stage:
        sketches = stage.keep(
            deduplicate_by_id(sketches, "id", "version").drop("version")
        )
        distinct_items = stage.keep(_deduplicate_by_fingerprint(sketches))
        assignments = _assign_blocks(
            stage.keep(_find_candidates(distinct_items)), block_items
        )

        def compare_blocks(blocks_df: DataFrame) -> DataFrame:
            tiles = _build_tiles(blocks_df, contents).groupBy(
                "anchor", "left_block", "right_block"
            )
            return stage.keep(
                tiles.applyInArrow(verify, "source long, target long, links long")
            )

        compare_all = F.lit(count_links) | (F.col("block") == 0)
        targets = F.when(compare_all, _block_ids("blocks")).otherwise(
            F.array(F.lit(0), "block")
        )
        edges = compare_blocks(assignments.withColumn("meets", targets))
        components = connected_components(edges, stage)
        if (
            not count_links
            and not (pending := assignments.filter("blocks > 2")).isEmpty()
        ):
            new_edges = compare_blocks(
                _reblock_by_component(pending, components, stage)
            )
            edges, star_edges = edges.union(new_edges), components.toDF(
                "source", "target"
            )
            components = connected_components(union_all([star_edges, new_edges]), stage)

        groups = _summarize_groups(distinct_items, edges, components)
        component = F.coalesce("component", "id")
        return materialize(
            lookup(sketches.select("id", "fingerprint"), groups, "fingerprint").select(
                "id",
                *(alias_columns(n_links=F.zeroifnull("links")) if count_links else []),
                *alias_columns(component_id=component, kept=component == F.col("id")),
            )
        )


def _deduplicate_by_fingerprint(sketches: DataFrame) -> DataFrame:
    first_values = [F.first(name).alias(name) for name in ("buckets", "probes", "load")]
    return (
        sketches.dropna(subset=["fingerprint"])
        .groupBy("fingerprint")
        .agg(*alias_columns(id=F.min("id"), copies=F.count("*")), *first_values)
    )


def _find_candidates(distinct_items: DataFrame) -> DataFrame:
    """Return the items that share a bucket, with their sorted `anchors` (at most one per key)."""
    keys = F.posexplode(F.concat("buckets", "probes")).alias("place", "bucket")
    entries = distinct_items.select("id", F.size("buckets").alias("filed"), keys)
    anchor = F.min(F.when(F.col("place") < F.col("filed"), F.col("id")))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(*alias_columns(anchor=anchor, entries=F.count("*")))
        .filter("entries > 1 AND anchor IS NOT NULL")
    )
    anchors = (
        join(entries.select("id", "bucket"), shared_buckets, "bucket")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
    )
    return anchors.join(distinct_items.select("id", "copies", "load"), "id")


def _assign_blocks(candidates: DataFrame, block_items: int) -> DataFrame:
    """Assign each candidate to a `block` under each of its anchors.

    `earlier` lists the candidate's smaller anchors, and `blocks` is the anchor's block count.
    """
    exploded = candidates.select(
        *("id", "copies", "anchors"),
        F.greatest("load", F.lit(1 / block_items)).cast("decimal(18, 9)").alias("load"),
        F.posexplode("anchors").alias("place", "anchor"),
    )
    block_counts = exploded.groupBy("anchor").agg(
        _block_count(F.lit(True)).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return lookup(exploded, block_counts.filter("blocks > 1"), "anchor").select(
        *("id", "copies", "load", "anchor"),
        F.slice("anchors", 1, F.col("place")).alias("earlier"),
        *alias_columns(blocks=num_blocks, block=_hash_block_id(num_blocks)),
    )


def _reblock_by_component(
    df: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Reassign blocks to skip comparisons within each anchor's largest component."""
    df = stage.keep(lookup(df, components.withColumnRenamed("node", "id"), "id"))
    sizes = df.dropna(subset=["component"]).groupBy("anchor", "component").count()
    largest = F.max(F.struct("count", "component"))["component"]
    df = lookup(df, sizes.groupBy("anchor").agg(largest.alias("largest")), "anchor")

    in_largest = (F.col("component") == F.col("largest")).eqNullSafe(True)
    block_counts = df.groupBy("anchor").agg(
        *alias_columns(outer=_block_count(~in_largest), inner=_block_count(in_largest))
    )
    outer, inner = F.col("outer"), F.col("inner")
    return join(df, block_counts.filter(outer > 0), "anchor").withColumns(
        {
            "block": F.when(in_largest, outer + _hash_block_id(inner)).otherwise(
                _hash_block_id(outer)
            ),
            "meets": _block_ids(F.when(in_largest, outer).otherwise(outer + inner)),
        }
    )


def _block_count(condition: Column) -> Column:
    return F.ceil(total("load", condition)).cast("long")


def _hash_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _block_ids(num_blocks: ColumnOrName) -> Column:
    return F.sequence(F.lit(0), as_column(num_blocks) - 1)


def _build_tiles(assignments: DataFrame, contents: DataFrame) -> DataFrame:
    """Join each candidate to its content and replicate it for every block listed in `meets`."""
    return (
        assignments.join(contents, "id")
        .withColumn("other", F.explode("meets"))
        .select(
            *("anchor", "id", "copies", "earlier", "block", "content"),
            *alias_columns(
                left_block=F.least("block", "other"),
                right_block=F.greatest("block", "other"),
            ),
        )
    )


def _verify_tile(tile: pa.Table, is_similar: SimilarityPredicate) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copy_counts, block_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "block")
    )
    left_block = tile["left_block"][0].as_py()
    right_block = tile["right_block"][0].as_py()
    left = np.flatnonzero(block_ids == left_block)
    right = np.flatnonzero(block_ids == right_block)

    adjacency = (
        intersection_sizes(RaggedArray.from_arrow(tile["earlier"]), left, right) == 0
    )
    if left_block == right_block:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        adjacency &= is_similar(tile["content"], left, right)

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left] += adjacency @ copy_counts[right]
    link_counts[right] += copy_counts[left] @ adjacency
    rows, columns = np.nonzero(adjacency)
    roots = ids[_component_roots(len(ids), left[rows], right[columns])]
    return pa.table({"source": ids, "target": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between `src` and `dst`."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _summarize_groups(
    items: DataFrame, edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the `links` count and `component` shared by all items with each `fingerprint`."""
    partials = [
        items.select(
            "id",
            "fingerprint",
            *alias_columns(links=F.col("copies") - 1, component="id"),
        ),
        edges.select(F.col("source").alias("id"), "links"),
        components.withColumnRenamed("node", "id"),
    ]
    aggregates = alias_columns(
        fingerprint=F.max("fingerprint"),
        links=F.sum("links"),
        component=F.min("component"),
    )
    return (
        union_all(partials)
        .groupBy("id")
        .agg(*aggregates)
        .filter("links > 0")
        .drop("id")
    )
