"""Skew-tolerant equi-joins that spread a hot key across many tasks.

Only `find_skewed_keys` forces a broadcast; otherwise Spark broadcasts a side that is under its
threshold, or shuffles. In a shuffle join, adaptive query execution splits a skewed partition only

* if both sides come directly from a shuffle, which fails when one was just grouped by the key;
* if the next operator does not rely on the join's partitioning;
* on the left side, unless the join is an inner join.

`join` ensures the first two conditions and `expand` handles the third.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns, quoted
from daybook.operators.frames import union_all

Keys = str | Sequence[str]

# A key with more rows than this is considered skewed and is salted into blocks of about this size.
CROWDED_ROWS = 100_000
BLOCK, BLOCKS = "_block", "_blocks"


def join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on keys with matching names and types, keeping the left side's key columns.

    A hash of the key is added as an extra join key, seeded by the column names so that it differs
    between chained joins. No other operator partitions by it, so the join gets its own shuffles.
    """
    keys = _as_list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(f"join keys differ in type: {mismatched_keys}")

    right_keys = [f"_partner_{key}" for key in keys]
    left_quoted, right_quoted = (
        [quoted(name) for name in names] for names in (keys, right_keys)
    )
    seed = zlib.crc32(repr([*left_types, *right_types]).encode())
    conditions = [
        f"xxhash64({seed}, {', '.join(left_quoted)}) = xxhash64({seed}, {', '.join(right_quoted)})"
    ]
    conditions += [
        f"{a} {'<=>' if nulls_match else '='} {b}"
        for a, b in zip(left_quoted, right_quoted)
    ]
    renamed = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(renamed, F.expr(" AND ".join(conditions)), how).drop(*right_keys)


def lookup(
    rows: DataFrame, details: DataFrame, on: Keys, *, nulls_match: bool = False
) -> DataFrame:
    """Left join to a lookup table with few rows per key; unmatched rows get nulls."""
    return join(rows, details, on, "left", nulls_match=nulls_match)


def expand(
    parents: DataFrame, children: DataFrame, on: Keys, *, distinct: bool = False
) -> DataFrame:
    """Left join to a table whose keys may be heavily skewed.

    Matched and unmatched parents come from two joins. Both read the same rows and columns, so Spark
    reuses their shuffle exchanges and a deduplicated input is scanned only once.

    With `distinct`, both sides are deduplicated. One shuffle per side then serves both the
    deduplication and the join, and hot keys are salted by `salted_distinct`.
    """
    keys = _as_list(on)
    children = children.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    )
    if distinct:
        return _left_join_distinct(parents, children, keys)
    # Unlike `distinct`, a count prevents the optimizer from planning a separate scan for the keys.
    child_keys = (
        children.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 0")
    )
    # Matching column names give both joins the same seed, so the parents are shuffled only once.
    child_keys = child_keys.to(children.schema.toNullable())
    unmatched_parents = join(parents, child_keys, keys, "left_anti", nulls_match=True)
    return union_all(
        [join(parents, children, keys, nulls_match=True), unmatched_parents]
    )


def _left_join_distinct(
    parents: DataFrame, children: DataFrame, keys: list[str]
) -> DataFrame:
    skewed_keys = find_skewed_keys(children, keys)
    right = salted_distinct(children, skewed_keys, keys, children.columns).drop(BLOCKS)
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(BLOCKS, F.lit(1)) - 1))
    left = lookup(parents, skewed_keys, keys, nulls_match=True).withColumn(
        BLOCK, all_salts
    )
    left = left.repartition(*keys, BLOCK).distinct()
    joined = left.join(right.withColumn("_found", F.lit(True)), [*keys, BLOCK], "left")
    columns = [*parents.columns, *children.drop(*keys).columns]
    return joined.filter(f"_found OR {BLOCKS} IS NULL").select(*map(quoted, columns))


def find_skewed_keys(rows: DataFrame, on: Keys, **aggregates: Column) -> DataFrame:
    """Return keys with over `CROWDED_ROWS` rows, with their `BLOCKS` count and extra aggregates.

    The result is at least `CROWDED_ROWS` times smaller than the input, so it is broadcast.
    """
    num_blocks = F.ceil(F.count("*") / CROWDED_ROWS).alias(BLOCKS)
    key_stats = rows.groupBy(*_as_list(on)).agg(
        num_blocks, *alias_columns(**aggregates)
    )
    return F.broadcast(key_stats.filter(F.col(BLOCKS) > 1))


def salted_distinct(
    rows: DataFrame, skewed_keys: DataFrame, on: Keys, by: Keys
) -> DataFrame:
    """Deduplicate rows and partition by key and `BLOCK`, so downstream steps need no shuffle.

    Rows that match `skewed_keys` gain its columns, are deduplicated first and are then salted into
    blocks by a hash of the `by` columns. Every other key forms a single block.
    """
    salt = F.pmod(F.xxhash64(*map(quoted, _as_list(by))), F.col(BLOCKS))
    skewed_df = (
        join(rows, skewed_keys, on, nulls_match=True).distinct().withColumn(BLOCK, salt)
    )
    unskewed_df = join(rows, skewed_keys, on, "left_anti", nulls_match=True).withColumn(
        BLOCK, F.lit(0)
    )
    return (
        union_all([skewed_df, unskewed_df]).repartition(*_as_list(on), BLOCK).distinct()
    )


def pair_up(
    left: DataFrame, right: DataFrame, on: Keys, block_rows: int = 1000
) -> DataFrame:
    """Perform a salted left join for keys that may have many rows on both sides.

    Adaptive query execution sees such a key's small input size, not its large output. So its right
    rows are salted into blocks of about `block_rows`, and its left rows are replicated to join each
    block in a separate task.
    """
    keys = _as_list(on)
    key_stats = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    skewed_keys = key_stats.filter("_blocks > 1")
    num_blocks = F.coalesce("_blocks", F.lit(1))
    salt = F.pmod(F.xxhash64(*map(quoted, right.columns)), num_blocks)
    right = lookup(right, skewed_keys, keys).withColumns(
        {"_block": salt, "_found": F.lit(True)}
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    left = lookup(left, skewed_keys, keys).withColumn("_block", all_salts)
    joined = lookup(left, right.drop("_blocks"), [*keys, "_block"])
    return joined.filter("_found OR _blocks IS NULL").drop(
        "_blocks", "_block", "_found"
    )


def semi_join(
    rows: DataFrame, other: DataFrame, on: Keys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    keys = other.select(*_as_list(on)).distinct()
    return join(rows, keys, on, "left_semi", nulls_match=nulls_match)


def anti_join(
    rows: DataFrame, other: DataFrame, on: Keys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in `other`."""
    keys = other.select(*_as_list(on)).distinct()
    return join(rows, keys, on, "left_anti", nulls_match=nulls_match)


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
