"""Upserts expressed as row-level deletes and inserts. A change is a full row, including nulls.

Target rows contribute only their key, version and `ROW_LOCATION`. An output row with a location
deletes that target row, and one without is an insert. This avoids reading or shuffling the table's
full rows to determine what changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.frames import union_all
from daybook.operators.joins import join, lookup, semi_join, anti_join
from daybook.operators.sieve import bloom_semi_join
from daybook.storage import Stage

ROW_LOCATION = "_place"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Nulls compare equal and sort first."""
    latest_row = F.max_by(F.struct("*"), F.struct(*version_columns))
    return df.groupBy(*keys).agg(latest_row.alias("_row")).select("_row.*")


def merge_latest(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the deletes and inserts that upsert the latest version of each changed key.

    Null keys match each other. The merge is idempotent and independent of ordering and batching.
    """
    matched_target = bloom_semi_join(
        target.select(*keys, *version_columns, ROW_LOCATION),
        changes,
        keys,
        nulls_match=True,
    )
    latest_first = Window.partitionBy(*keys).orderBy(
        *map(F.desc, (*version_columns, ROW_LOCATION))
    )
    return (
        union_all([get_latest_records(changes, keys, version_columns), matched_target])
        .withColumn("_wins", F.row_number().over(latest_first) == 1)
        .filter(F.col("_wins") == F.col(ROW_LOCATION).isNull())
        .drop("_wins")
    )


def merge_in_order(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    batch_columns: Sequence[str],
) -> DataFrame:
    """Return the deletes and inserts of one SQL `MERGE` per batch, in `batch_columns` order.

    Null keys never match, and all unmatched changes are inserted, including duplicates. A key
    therefore keeps the row count it first appeared with, and each of its rows holds the latest
    change. This takes one pass regardless of the number of batches. Batches returned by
    `find_ambiguous_batches` must be excluded from `changes`.
    """
    row = F.struct(*changes.columns)
    batch = F.struct(*batch_columns)
    first_batch = F.col("_first")
    last_batch = F.col("_last")
    latest_row = F.col("_newest")
    history = changes.groupBy(*keys).agg(
        F.min(batch).alias("_first"),
        F.max(batch).alias("_last"),
        F.max_by(row, batch).alias("_newest"),
    )
    # An updated target row produces a delete (with its location) and an insert (without).
    edit_locations = F.explode(F.array(F.col(ROW_LOCATION), F.lit(None))).alias(
        ROW_LOCATION
    )
    updates = join(target.select(*keys, ROW_LOCATION), history, keys).select(
        "_newest.*", edit_locations
    )
    inserts = (
        lookup(anti_join(changes, target, keys), history, keys)
        .filter(first_batch.isNull() | (batch == first_batch))
        .select(F.when(batch < last_batch, latest_row).otherwise(row).alias("_row"))
    )
    return union_all([updates, inserts.select("_row.*")])


def find_ambiguous_batches(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    batch_columns: Sequence[str],
    stage: Stage,
) -> DataFrame:
    """Return the batches that `MERGE` would reject because multiple changes match one target row.

    A batch is ambiguous if it has duplicates of a key that is already in the target or was inserted
    by an earlier batch. A rejected batch inserts nothing, which can make a later batch valid, so the
    check iterates to a fixed point. Each iteration resolves at least the earliest unresolved batch.
    """
    keyed_changes = changes.dropna(subset=list(keys))
    key_counts = keyed_changes.groupBy(
        *keys, F.struct(*batch_columns).alias("_batch")
    ).count()
    duplicate_keys, metrics = stage.keep_and_measure(
        key_counts.filter("count > 1"), keys=F.count("*")
    )
    if not metrics["keys"]:
        return changes.select(*batch_columns).limit(0)

    occurrences = semi_join(
        union_all([target.select(*keys), key_counts]), duplicate_keys, keys
    )
    occurrences = stage.keep(occurrences.distinct())

    def recompute_rejected(rejected: DataFrame) -> tuple[DataFrame, dict]:
        batch_flags, metrics = stage.keep_and_measure(
            _flag_rejected_batches(occurrences, keys, rejected),
            doubtful=F.count_if(F.col("_refused") & ~F.col("_repeats_stored_key")),
            revised=F.count_if(F.col("_refused") != F.col("_was_refused")),
        )
        return batch_flags.filter("_refused").select("_batch"), metrics

    rejected, metrics = recompute_rejected(duplicate_keys.select("_batch").limit(0))
    unresolved_count = metrics["doubtful"]
    while unresolved_count:
        rejected, metrics = recompute_rejected(rejected)
        unresolved_count = metrics["revised"]
    return rejected.select("_batch.*")


def _flag_rejected_batches(
    occurrences: DataFrame, keys: Sequence[str], rejected: DataFrame
) -> DataFrame:
    """Flag which batches with duplicate keys to reject, assuming `rejected` batches insert nothing.

    `occurrences` has one row per key and batch, plus one with a null batch if the key exists in the
    target. Each window partition is therefore bounded by the number of batches.
    """
    batch = F.col("_batch")
    key_window = Window.partitionBy(*keys)
    first_applied_batch = F.min(F.when(~F.col("_was_refused"), batch)).over(key_window)
    return (
        lookup(occurrences, rejected.withColumn("_was_refused", F.lit(True)), "_batch")
        .fillna({"_was_refused": False})
        .withColumn("_stored", F.some(batch.isNull()).over(key_window))
        .withColumn("_exists", F.col("_stored") | (first_applied_batch < batch))
        .filter("count > 1")
        .groupBy("_batch", "_was_refused")
        .agg(
            F.some("_stored").alias("_repeats_stored_key"),
            (F.count_if("_exists") > 0).alias("_refused"),
        )
    )
