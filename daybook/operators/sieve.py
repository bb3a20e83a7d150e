"""Bloom filtering to isolate a small set of keys in a large table without shuffling the table.

Key hashes are aggregated into a Bloom filter of bounded size, which is broadcast. It has false
positives but no false negatives, so it only selects candidates for an exact check. Too many keys
saturate the filter; every row then becomes a candidate, and the result is still correct.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import quoted
from daybook.operators.joins import semi_join

# Number of 64-bit words in the filter. Each key sets three bits in one word.
_WORDS = 2**18


class BloomSplit(NamedTuple):
    """Bloom filter matches and non-matches. Equal keys stay together, and nulls compare equal."""

    caught: DataFrame
    others: DataFrame


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, keys))


def bloom_split(df: DataFrame, hashes: DataFrame, keys: Sequence[str]) -> BloomSplit:
    """Split out a superset of the rows whose `key_hash` is in the single column of `hashes`."""
    word, mask = _bloom_word_and_mask(F.col("_hash"))
    bloom = (
        hashes.toDF("_hash")
        .groupBy(word.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    word, mask = _bloom_word_and_mask(key_hash(keys))
    hit = (F.col("_word") == word) & (F.col("_bits").bitwiseAND(mask) == mask)
    return BloomSplit(
        *(df.join(F.broadcast(bloom), hit, how) for how in ("left_semi", "left_anti"))
    )


def split_candidate_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> BloomSplit:
    """Split out a superset of the rows with duplicate keys. `df` is read three times."""
    counts = df.groupBy(key_hash(keys).alias("_hash")).count()
    return bloom_split(df, counts.filter("count > 1").select("_hash"), keys)


def split_candidate_duplicate_rows(df: DataFrame) -> BloomSplit:
    """Split out a superset of the duplicate rows, keyed on `id` if present, else on all columns."""
    return split_candidate_duplicate_keys(
        df, ["id"] if "id" in df.columns else df.columns
    )


def bloom_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Run `semi_join` with a Bloom prefilter to reduce the shuffle. `other` is read twice."""
    candidates = bloom_split(df, other.select(key_hash(keys)), keys).caught
    return semi_join(candidates, other, keys, nulls_match=nulls_match)


def _bloom_word_and_mask(hash_value: Column) -> tuple[Column, Column]:
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), shifted.bitwiseAND(63).cast("int")
        )
        for shifted in (F.shiftright(hash_value, shift) for shift in (40, 46, 52))
    )
    return hash_value.bitwiseAND(_WORDS - 1), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )
