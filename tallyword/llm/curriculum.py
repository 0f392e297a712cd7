"""Curriculum data mixing, with source weights that change over the course of training.

Training progress runs from 0 to 1. Each source's weight follows a schedule, whose integral
determines the source's share of all words. Its documents are queued in a fixed random order that
repeats every epoch. A document's position is the progress at which the source's cumulative demand
(the integral up to that point) reaches the document's midpoint in the queue. Sorting all documents
by position gives the training order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyword.llm.tasks import document_id, shuffle_partitions, text_or_empty
from tallyword.llm.words import WORD_PATTERN
from tallyword.operators.lookup import lookup_join
from tallyword.operators.ranking import with_global_position
from tallyword.session import create_small_df
from tallyword.sources.scratch import materialize, stage

# A piecewise linear function, given as (progress, weight) points from progress 0 to 1.
Schedule = Sequence[tuple[float, float]]

_SEGMENTS_SCHEMA = "array<struct<start: double, stop: double, weight: double, slope: double, area_before: double>>"


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules and the sampling budget.

    Sources not in `named` are assigned a schedule from `rotation` round-robin, by their rank among
    all sources in code point order, nulls last. They are excluded if `rotation` is empty. Source
    targets sum to `share` of the corpus. Each is capped at `max_epochs` times the source's size,
    and the excess is redistributed by weight.
    """

    rotation: Sequence[Schedule] = ()
    named: Mapping[str, Schedule] = field(default_factory=dict)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        for schedule in [*self.rotation, *self.named.values()]:
            breakpoints, weights = zip(*schedule, strict=True)
            if (breakpoints[0], breakpoints[-1]) != (0, 1) or list(
                breakpoints
            ) != sorted(breakpoints):
                raise ValueError("A schedule's points run from progress 0 to 1.")
            if min(weights) < 0:
                raise ValueError("A weight is never negative.")


def linear_schedule(start_weight: float, end_weight: float) -> Schedule:
    """Return a schedule that interpolates linearly from `start_weight` to `end_weight`."""
    return ((0.0, start_weight), (1.0, end_weight))


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the sampling plan for each document, ordered by its first position.

    The columns are `doc_id`, `size` in words, the source's `source_size` and `target`, the number
    of words `taken`, `source`, and `positions`, the training progress of each copy. Documents are
    never split, so each source ends up within half a document of its target.

    A null source is treated as a separate source. Null, empty or blank text has size 0 and is never
    sampled. Every row is returned and queued independently, including duplicates and null ids. The
    result is deterministic across reruns and partitionings. Other columns are ignored, and empty
    input returns no rows.
    """
    plan = _assign_positions(
        stage(docs.select(*_queue_columns(curriculum))), curriculum
    )
    words_taken = (F.col("size") * F.size("positions")).alias("taken")
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "draw").select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "positions"
    )


def mix_documents(
    docs: DataFrame, curriculum: Curriculum, column: str = "position"
) -> DataFrame:
    """Return the copies sampled by `plan_mix`, with all input columns, range-sorted by position.

    The position is written to `column`, overwriting it if present. Ties are broken by each
    document's seeded hash (`draw`).
    """
    queued = docs.select(*_queue_columns(curriculum), F.struct("*").alias("row"))
    position = F.explode_outer("positions").alias("position")
    copies = _assign_positions(queued, curriculum).select("row", "draw", position)
    ordered = copies.filter("position IS NOT NULL").orderBy("position", "draw")
    row = F.col("row").withField(column, F.col("position"))
    return ordered.select(row.alias("row")).select("row.*")


def _queue_columns(curriculum: Curriculum) -> list[Column]:
    return [
        document_id(),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        F.xxhash64(F.lit(curriculum.seed), document_id(), text_or_empty()).alias(
            "draw"
        ),
    ]


def _assign_positions(queued: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add the `source_size`, `target` and `positions` columns.

    Each source is split into buckets (`stretch`) by the high bits of `draw`. Cumulative sums are
    computed over the bucket totals and then within each bucket, so no single task has to process
    an entire source.
    """
    bucket = F.shiftright("draw", 62 - shuffle_partitions(queued).bit_length())
    queued = queued.withColumn("stretch", bucket)
    aggregates = [F.sum("size").alias("words"), F.count("*").alias("n_rows")]
    buckets = materialize(queued.groupBy("source", "stretch").agg(*aggregates))
    schedules = _build_schedule_table(queued, curriculum)
    sources = _compute_source_targets(buckets, schedules, curriculum).withColumnRenamed(
        "source", "name"
    )
    offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("words")
    buckets = (
        buckets.withColumn("earlier", offset)
        .join(sources, F.col("source").eqNullSafe(F.col("name")))
        .drop("name", "words")
    )

    bucket_window = Window.partitionBy("source", "stretch").orderBy("draw", "doc_id")
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    size = F.col("size")
    midpoint = F.col("middle")
    source_size = F.col("source_size")
    n_copies = F.when(
        size > 0, F.ceil((F.col("target") - midpoint) / source_size)
    ).otherwise(0)
    positions = F.transform(
        F.array_repeat(midpoint, n_copies.cast("int")),
        lambda mid, epoch: _invert_schedule_integral(
            (mid + epoch * source_size) / F.col("target") * F.col("area")
        ),
    )
    return (
        lookup_join(queued, buckets, ["source", "stretch"], demand="n_rows")
        .withColumn("middle", F.col("earlier") + running_total - size / 2)
        .join(F.broadcast(schedules), "schedule")
        .withColumn("positions", positions)
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Return the progress at which the integral of the row's schedule reaches a positive `area`."""
    segment = F.element_at(
        F.filter("segments", lambda seg: seg["area_before"] < area), -1
    )
    remaining = area - segment["area_before"]
    weight = segment["weight"]
    end_weight = F.sqrt(
        F.greatest(weight * weight + 2 * segment["slope"] * remaining, F.lit(0.0))
    )
    return F.least(
        segment["start"] + 2 * remaining / (weight + end_weight), segment["stop"]
    )


def _build_schedule_table(df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Build a lookup table of schedules and their integrals, indexed with named schedules first."""
    rows = []
    for schedule in [
        *curriculum.named.values(),
        *(curriculum.rotation or [linear_schedule(0, 0)]),
    ]:
        segments, area = [], 0.0
        for (start, w_start), (stop, w_stop) in pairwise(schedule):
            if start < stop and w_start + w_stop > 0:
                segments.append(
                    (start, stop, w_start, (w_stop - w_start) / (stop - start), area)
                )
                area += (stop - start) * (w_start + w_stop) / 2
        rows.append((len(rows), area, segments))
    schema = f"schedule bigint, area double, segments {_SEGMENTS_SCHEMA}"
    return create_small_df(df.sparkSession, rows, schema)


def _compute_source_targets(
    buckets: DataFrame, schedules: DataFrame, curriculum: Curriculum
) -> DataFrame:
    """Compute each source's size, schedule and target without collecting sources to the driver."""
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    names = F.lit(list(curriculum.named)).cast("array<string>")
    named_index = F.nullif(F.array_position(names, F.col("source")), F.lit(0)) - 1
    rotation_index = len(curriculum.named) + F.col("position") % max(
        len(curriculum.rotation), 1
    )
    sources = (
        with_global_position(sizes, [F.col("source").asc_nulls_last()])
        .withColumn("schedule", F.coalesce(named_index, rotation_index))
        .join(F.broadcast(schedules), "schedule")
    )
    area = F.col("area")
    cap = F.col("source_size") * float(curriculum.max_epochs)
    # Water-filling: the rate (words per unit of weight) only increases as sources hit their caps,
    # so iterate until no more sources are capped.
    rate = 0.0
    while True:
        is_capped = area * rate >= cap
        sum_columns = [
            F.col("source_size"),
            F.when(is_capped, cap),
            F.when(~is_capped, area),
        ]
        total_words, capped_words, uncapped_area = sources.agg(
            *(F.zeroifnull(F.sum(c)) for c in sum_columns)
        ).first()
        next_rate = (
            (curriculum.share * total_words - capped_words) / uncapped_area
            if uncapped_area
            else rate
        )
        if next_rate <= rate:
            target = F.least(area * rate, cap).alias("target")
            return sources.select("source", "source_size", "schedule", target)
        rate = next_rate
