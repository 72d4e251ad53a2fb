"""Mixing sources into one training order, by weights that change as training goes on.

A schedule lists a source's weight at evenly spaced points from the start of training to its
end, with straight lines between them. Its integral is the source's overall weight, which sets
its target, and the integral up to a point tells how much of the target is due by then. A
source's documents are laid end to end in a seeded order, once per epoch, and each is placed at
the point where the source's demand reaches its middle. Only built-in functions are used.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import materialise, pack_row, unpack_row
from tallyhouse.operators.ordering import add_surrogate_key
from tallyhouse.session import get_shuffle_partitions

# Gives the schedule for a source's name and its rank: from 0, by code point, with null last.
Schedules = Callable[[Column, Column], Column]


def schedules_by_name(
    schedules: Mapping[str | None, Sequence[float]], otherwise: Sequence[float] = (0,)
) -> Schedules:
    """A schedule for each named source, and one for all others."""

    def choose(source: Column, rank: Column) -> Column:
        named = (
            F.when(source.eqNullSafe(name), _schedule_array(s))
            for name, s in schedules.items()
        )
        return F.coalesce(*named, _schedule_array(otherwise))

    return choose


def schedules_round_robin(*schedules: Sequence[float]) -> Schedules:
    """Deal the schedules to the sources in order, starting over when they run out."""
    return lambda source, rank: F.array(*map(_schedule_array, schedules))[
        rank % len(schedules)
    ]


def word_count(text: Column | str) -> Column:
    """The runs of anything but ASCII white space in a text. Null has none."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("bigint")


def plan_mix(
    docs: DataFrame,
    size: Column,
    schedules: Schedules,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``positions`` to rows of ``doc_id, source``.

    The sources share ``budget`` times all sizes by overall weight. No target exceeds
    ``max_epochs`` times its source, and the excess is shared anew. ``positions`` has a point of
    training, from 0 to 1, for each time that the document is taken. Documents are taken whole,
    however long, so a source misses its target by half a document at most.

    Null is a source like any other. A document whose size is 0 or null is not taken. Repeated
    rows and rows without an id each count as a document. Reruns agree however the data is
    partitioned, except that rows which tie in id, source and size may swap places.

    An empty table gives no rows. Other columns stay, unless an added one has their name.
    """
    size = F.greatest(size.cast("bigint"), F.lit(0))
    # A hot source is summed in many slices, each a range of the seeded order.
    slice_bits = math.ceil(math.log2(4 * get_shuffle_partitions(docs.sparkSession)))
    rows = (
        pack_row(docs, origin=F.struct("source"), size=size)
        .withColumn("turn", F.xxhash64(F.lit(seed), "row.doc_id", "size"))
        .withColumn("slice", F.shiftright("turn", 64 - slice_bits))
    )
    slices = materialise(
        rows.groupBy("origin", "slice").agg(F.sum("size").alias("size"))
    )
    sources = _with_targets(_summarise_sources(slices, schedules), budget, max_epochs)
    slices = slices.select(
        "origin", "slice", _cumulative_size_before(["origin"], "slice").alias("start")
    )

    placed = rows.join(materialise(slices.join(sources, "origin")), ["origin", "slice"])
    start = F.col("start") + _cumulative_size_before(["origin", "slice"], "turn")
    placed = placed.withColumn("middle", start + F.col("size") / 2)
    middles = F.array(
        *(F.col("middle") + n * F.col("source_size") for n in range(max_epochs))
    )
    due = F.filter(
        middles, lambda middle: (middle < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        due, lambda middle: _training_progress_at_share(middle / F.col("target"))
    )
    kept = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row(placed, kept | {"positions": positions})


def training_order(plan: DataFrame) -> DataFrame:
    """One row for each time that a plan takes a document, range-sorted by its ``position``."""
    takes = plan.withColumn("position", F.explode("positions")).drop("positions")
    return takes.orderBy("position", "source", "doc_id")


def _schedule_array(weights: Sequence[float]) -> Column:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(f"a schedule needs finite weights of 0 or more, not {weights}")
    points = [*weights] * (2 if len(weights) == 1 else 1)
    return F.array(*(F.lit(float(weight)) for weight in points))


def _cumulative_size_before(keys: Sequence[str], order: str) -> Column:
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(so_far) - F.col("size")


def _summarise_sources(slices: DataFrame, schedules: Schedules) -> DataFrame:
    """Each source's size, its ``weights`` and their ``integrals`` up to each point."""
    sizes = slices.groupBy(F.col("origin.source")).agg(
        F.sum("size").alias("source_size")
    )
    ranked = add_surrogate_key(sizes, "rank", ["source"], start=0)
    weights = F.col("weights")
    steps = F.size(weights) - 1

    def extended(sums: Column, point: Column) -> Column:
        area = (weights[point - 1] + weights[point]) / 2 / steps
        return F.array_append(sums, sums[point - 1] + area)

    integrals = F.aggregate(F.sequence(F.lit(1), steps), F.array(F.lit(0.0)), extended)
    return ranked.withColumn(
        "weights", schedules(F.col("source"), F.col("rank"))
    ).select(
        F.struct("source").alias("origin"),
        "source_size",
        "weights",
        integrals.alias("integrals"),
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Raise the size given per unit of weight until it fills no further source."""
    weight = F.element_at("integrals", -1)
    limit = F.col("source_size") * float(max_epochs)
    per_weight = 0.0
    while True:
        is_full = limit <= weight * per_weight
        left = F.sum("source_size") * budget - F.sum(
            F.when(is_full, limit).otherwise(0)
        )
        raised = sources.agg(
            F.try_divide(left, F.sum(F.when(~is_full, weight)))
        ).first()[0]
        if raised is None or raised <= per_weight:
            return sources.withColumn("target", F.least(limit, weight * per_weight))
        per_weight = raised


def _training_progress_at_share(share: Column) -> Column:
    """The point of training by which a share of the source's target is due."""
    weights = F.col("weights")
    integrals = F.col("integrals")
    steps = F.size(weights) - 1
    area = share * integrals[steps]
    step = (
        F.least(F.size(F.filter(integrals, lambda integral: integral <= area)), steps)
        - 1
    )
    # Within a step the weight is a line, so the area under it is a quadratic to solve.
    rest = (area - integrals[step]) * steps
    low = weights[step]
    high = weights[step + 1]
    root = F.sqrt(F.greatest(low * low + 2 * (high - low) * rest, F.lit(0.0)))
    return (step + F.coalesce(F.try_divide(2 * rest, low + root), F.lit(0.0))) / steps
