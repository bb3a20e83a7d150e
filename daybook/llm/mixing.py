"""Mixing sources by weights that change over the course of training.

A source's weight is a function of training time, which runs from 0 to 1. Its integral decides how
many words the source supplies in all, and its running integral how many of them are due by each
time. The source's documents queue in a fixed random order, epoch after epoch, and each is placed at
the time when the demand reaches its middle word. Sorting by that position interleaves the sources.

Everything here is a built-in function, and a source of any size is summed in chunks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import ColumnOrName, alias_columns, quoted, total
from daybook.llm.ids import deduplicate_by_id, unused_column_name
from daybook.operators.joins import lookup
from daybook.operators.ordered import with_running_aggregates
from daybook.storage import Stage, materialize

_MIN_CHUNK_BITS = 8
_CHUNK_DOCUMENTS = 1 << 18


@dataclass(frozen=True)
class Curriculum:
    """How much to take of each source, and when.

    `schedules` has one row per `source`, which may be null, with an array of `weights`. They hold
    at evenly spaced times and change linearly in between; a single one is constant. Null and
    negative weights count as 0, and a source without a schedule supplies nothing.

    The mix holds `share` times the words of all documents. No source supplies more than
    `max_epochs` times its own, and what it cannot supply is shared among the others by weight.
    """

    schedules: DataFrame
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def word_count(text: ColumnOrName) -> Column:
    """The number of stretches without ASCII white space; 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per id: `source`, `size`, `source_size`, `target`, `taken` and `positions`.

    Sizes are in words. `target` is what the source should supply, `positions` are the times at
    which the document is read, and `taken` is its size times their number. Documents stay whole, so
    a source misses its target by at most half a document. The plan depends only on the rows and the
    seed, not on their order or partitioning.

    A null or empty text has size 0 and no position. A null source is a source like any other.
    Repeated ids count once, rows without an id are left out, other columns are ignored, and no rows
    give no rows.
    """
    sized = docs.select(
        *alias_columns(
            id=id_column, source=source, size=word_count(text), version=F.xxhash64(text)
        )
    )
    sized = deduplicate_by_id(sized, "id", "source", "version").drop("version")
    with Stage.temporary(docs.sparkSession) as stage:
        sized, whole = stage.keep_and_measure(
            sized, documents=F.count("*"), words=total("size")
        )
        sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        schedules = _integrate_schedules(curriculum.schedules)
        sources = stage.keep(lookup(sources, schedules, "source", nulls_match=True))
        sources = _with_targets(
            sources, curriculum.share * whole["words"], curriculum.max_epochs
        )
        queued = _with_epoch_offsets(sized, whole["documents"], curriculum.seed)
        planned = lookup(queued, sources, "source", nulls_match=True)
        return materialize(
            planned.withColumn("positions", _positions()).select(
                F.col("id").alias(id_column),
                *("source", "size", "source_size", "target"),
                (F.col("size") * F.size("positions")).alias("taken"),
                "positions",
            )
        )


def mix_sources(
    docs: DataFrame,
    curriculum: Curriculum,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    position: str | None = "position",
) -> DataFrame:
    """The rows that `plan_mix` takes, once per reading, range-sorted by position and then by id.

    Written out, the part files are in training order. `position` names an added column, if any.
    """
    plan = plan_mix(docs, curriculum, id_column=id_column, text=text, source=source)
    positions = unused_column_name(docs)
    taken = plan.filter("taken > 0").select(
        id_column, F.col("positions").alias(positions)
    )
    mixed = (
        deduplicate_by_id(docs, id_column, source, F.xxhash64(text))
        .join(taken, id_column)
        .select(*map(quoted, docs.columns), F.explode(positions).alias(positions))
        .orderBy(positions, id_column)
    )
    return (mixed.withColumn(position, F.col(positions)) if position else mixed).drop(
        positions
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """At least two `weights` per source, their running integral `demand`, and their `mean`."""
    given = F.transform("weights", lambda x: F.greatest(x.cast("double"), F.lit(0.0)))
    weights = F.when(F.size(given) == 1, F.concat(given, given)).otherwise(given)
    schedules = schedules.filter(F.size("weights") > 0).groupBy("source")
    schedules = schedules.agg(F.max(weights).alias("weights"))

    def extended(sums: Column, step: Column) -> Column:
        trapezoid = (F.get("weights", step - 1) + F.get("weights", step)) / 2
        return F.array_append(sums, F.element_at(sums, -1) + trapezoid)

    steps = F.size("weights") - 1
    nothing = F.array(F.lit(0.0)).cast("array<double>")
    demand = F.aggregate(F.sequence(F.lit(1), steps), nothing, extended)
    return schedules.withColumns(
        {"demand": demand, "mean": F.element_at(demand, -1) / steps}
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Raise the words per unit of weight until the budget is spent or every source is full."""
    weight = F.zeroifnull("mean")
    limit = F.col("source_size") * float(max_epochs)
    level, known_full = 0.0, -1
    while True:
        full = limit <= weight * level
        sums = sources.agg(F.count_if(full), total(limit, full), total(weight, ~full))
        now_full, supplied, open_weight = sums.first()
        if now_full <= known_full or not open_weight:
            return sources.withColumn("target", F.least(limit, weight * level))
        level = max(level, (budget - supplied) / open_weight)
        known_full = now_full


def _with_epoch_offsets(sized: DataFrame, documents: int, seed: int) -> DataFrame:
    """Add `before`: the words of the source's documents that come earlier in an epoch."""
    bits = max(_MIN_CHUNK_BITS, (documents // _CHUNK_DOCUMENTS).bit_length())
    drawn = sized.withColumns(
        {"lot": F.xxhash64(F.lit(seed), "id"), "before": F.col("size")}
    )
    chunk = F.shiftright("lot", 64 - bits)
    summed = with_running_aggregates(
        drawn, {"before": F.sum}, ["source"], ["lot", "id"], chunk
    )
    return summed.withColumn("before", F.col("before") - F.col("size"))


def _positions() -> Column:
    middle = F.col("before") + F.col("size") / 2
    target = F.col("target")
    epochs = F.sequence(F.lit(0), F.ceil((target - middle) / F.col("source_size")) - 1)
    times = F.transform(
        epochs,
        lambda epoch: _time_at_share((epoch * F.col("source_size") + middle) / target),
    )
    return F.when((F.col("size") > 0) & (middle < target), times).otherwise(F.array())


def _time_at_share(share: Column) -> Column:
    """When a source has supplied this share of its target: the inverse of its running integral."""
    steps = F.size("weights") - 1
    due = share * F.element_at("demand", -1)
    step = (
        F.size(F.filter(F.slice("demand", 1, steps), lambda reached: reached <= due))
        - 1
    )
    rest = due - F.get("demand", step)
    first = F.get("weights", step)
    last = F.get("weights", step + 1)
    # The root of first * x + (last - first) * x^2 / 2 = rest, in a form that allows equal weights.
    then = F.sqrt(F.greatest(first * first + 2 * (last - first) * rest, F.lit(0.0)))
    return (step + F.zeroifnull(F.try_divide(2 * rest, first + then))) / steps
