"""Data mixing with source weights that vary over the course of training.

A source's schedule is piecewise linear, with weights given at evenly spaced knots from the start of training
to the end. Its total area determines the source's share of the word budget, and the area up to a given time
determines how many of its words should be consumed by then. Each source's documents form a shuffled
stream, and inverting the cumulative area gives the time at which each document is scheduled.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from postloom.functions.expressions import nested_literal, let
from postloom.llm.corpus import row_hash, unique_column_name
from postloom.llm.kernels.words import Words
from postloom.llm.ordering import bucket_count, hash_range_bucket, exclusive_running_sum
from postloom.llm.tasks import make_text_udf
from postloom.operators.frames import create_small_df
from postloom.storage.scratch import materialize

type Schedule = Sequence[float]
type Recipe = Callable[[DataFrame], DataFrame]

RESULT_COLUMNS = ("size", "source_size", "target", "positions")


def named_schedules(
    schedules: Mapping[str | None, Schedule], default_schedule: Schedule = (0,)
) -> Recipe:
    """Return a recipe that assigns schedules by source name, falling back to ``default_schedule``."""
    aligned_default, *aligned_schedules = _align_schedules(
        [default_schedule, *schedules.values()]
    )

    def assign_schedules(sources: DataFrame) -> DataFrame:
        lookup = create_small_df(
            sources.sparkSession,
            zip(schedules, aligned_schedules),
            "name string, schedule array<double>",
        )
        joined = sources.join(
            lookup, col("source").eqNullSafe(col("name")), "left"
        ).drop("name")
        return joined.withColumn(
            "schedule",
            coalesce("schedule", nested_literal(aligned_default, "array<double>")),
        )

    return assign_schedules


def round_robin_schedules(schedules: Sequence[Schedule]) -> Recipe:
    """Return a recipe that assigns schedules round-robin to sources sorted in code point order, nulls last."""
    aligned_schedules = _align_schedules(schedules)

    def assign_schedules(sources: DataFrame) -> DataFrame:
        sort_key = asc_nulls_last("source")
        partitioned = materialize(
            sources.repartitionByRange(sort_key).withColumn(
                "part", spark_partition_id()
            ),
            "sources",
        )
        partition_offsets = (
            partitioned.groupBy("part")
            .count()
            .withColumn("earlier", exclusive_running_sum(col("count"), [], ["part"]))
        )
        rank = col("earlier") + exclusive_running_sum(lit(1), ["part"], [sort_key])
        schedule = get(
            nested_literal(aligned_schedules, "array<array<double>>"),
            (rank % len(aligned_schedules)).cast("int"),
        )
        return partitioned.join(partition_offsets, "part").select(
            *sources.columns, schedule.alias("schedule")
        )

    return assign_schedules


def with_positions(
    documents: DataFrame,
    recipe: Recipe,
    budget_ratio: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its ``positions``.

    The total budget is ``budget_ratio`` times the corpus word count. Each target is capped at ``max_epochs``
    times the source size, and any excess is redistributed to the other sources by weight. A document is
    included in full once per epoch that reaches its midpoint, so a source deviates from its target by at most
    half a document. A position is the number of words scheduled before that midpoint across all sources.

    Null is treated as a separate source. Rows with no words and zero-weight sources get no positions.
    Duplicate rows and rows with a null id each count as a document. Documents are shuffled by a hash of id,
    text and ``seed``, so results are deterministic on any cluster. Existing columns are preserved unless
    they share a name with an output column. Empty input yields empty output.
    """
    # Leave the input columns untouched so that those unused downstream are pruned before the shuffle.
    source_key, bucket_col, hash_col, stream_col = (
        unique_column_name(documents, name)
        for name in ("origin", "bucket", "lot", "stream")
    )
    df = documents.drop(*RESULT_COLUMNS).withColumn(
        hash_col, xxhash64(row_hash(), lit(seed))
    )
    df = df.withColumns(
        {
            source_key: struct(col("source").cast("string").alias("source")),
            bucket_col: hash_range_bucket(col(hash_col), bucket_count(documents)),
            "size": make_text_udf(documents.sparkSession, _count_words, "bigint")(
                "text"
            ),
        }
    )
    buckets = materialize(
        df.groupBy(source_key, bucket_col).agg(F.sum("size").alias("words")),
        "source-buckets",
    )

    sources = recipe(
        buckets.groupBy(f"{source_key}.source").agg(F.sum("words").alias("source_size"))
    )
    sources = sources.withColumn(
        "areas", _cumulative_areas(col("schedule"))
    ).withColumn("weight", element_at("areas", -1))
    sources = _with_targets(materialize(sources, "schedules"), budget_ratio, max_epochs)

    buckets = buckets.withColumn(
        "earlier", exclusive_running_sum(col("words"), [source_key], [bucket_col])
    )
    stream_metadata = struct(
        "earlier", "source_size", "target", "weight", "schedule", "areas"
    ).alias(stream_col)
    buckets = buckets.join(
        sources.withColumn(source_key, struct("source")), source_key
    ).select(source_key, bucket_col, stream_metadata)
    midpoint = (
        col(stream_col)["earlier"]
        + exclusive_running_sum(col("size"), [source_key, bucket_col], [hash_col])
        + col("size") / 2
    )
    joined = df.join(buckets, [source_key, bucket_col]).withColumn(
        stream_col, col(stream_col).withField("middle", midpoint)
    )

    result_columns = {name: col(stream_col)[name] for name in ("source_size", "target")}
    result_columns["positions"] = _compute_positions(
        col("size"), col(stream_col), _combine_schedules(sources)
    )
    return joined.withColumns(result_columns).drop(
        source_key, bucket_col, hash_col, stream_col
    )


def explode_in_training_order(
    documents: DataFrame, keep_unused: bool = False
) -> DataFrame:
    """Explode ``positions`` into ``epoch`` and ``position`` rows, range-partitioned and sorted by position, then id.

    With ``keep_unused``, documents excluded from the mix are placed last, with null in both columns.
    """
    explode = posexplode_outer if keep_unused else posexplode
    exploded = documents.drop("epoch", "position").select(
        "*", explode("positions").alias("epoch", "position")
    )
    sort_keys = (asc_nulls_last("position"), "doc_id")
    return exploded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _count_words(texts: pa.Array) -> np.ndarray:
    return Words(texts).counts


def _compute_positions(
    size: Column, stream: Column, combined_schedule: list[float]
) -> Column:
    """Return the global word offset at which the document's midpoint (``middle``) is scheduled in each epoch."""

    def compute_position(epoch: Column) -> Column:
        area = (
            (stream["middle"] + epoch * stream["source_size"])
            / stream["target"]
            * stream["weight"]
        )
        return let(
            _invert_schedule_integral(area, stream["schedule"], stream["areas"]),
            lambda time: _integrate_schedule(time, combined_schedule),
        )

    num_epochs = ceil((stream["target"] - stream["middle"]) / stream["source_size"])
    is_selected = (size > 0) & (stream["middle"] < stream["target"])
    return when(
        is_selected, transform(sequence(lit(0), num_epochs - 1), compute_position)
    ).otherwise(array())


def _align_schedules(schedules: Sequence[Schedule]) -> list[list[float]]:
    """Interpolate the schedules onto a common set of knots. A single weight is treated as a constant schedule."""
    if not schedules or any(
        not weights or not all(0 <= w < math.inf for w in weights)
        for weights in schedules
    ):
        raise ValueError(
            "A schedule needs at least one weight, and weights must be finite and not negative."
        )
    knots = np.linspace(
        0, 1, math.lcm(*(max(len(weights) - 1, 1) for weights in schedules)) + 1
    )
    return [
        np.interp(knots, np.linspace(0, 1, len(weights)), weights).tolist()
        for weights in schedules
    ]


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by raising the words per unit weight until the budget is allocated or every source is capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = max(
            words_per_weight,
            (budget_ratio * total_words - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _combine_schedules(sources: DataFrame) -> list[float]:
    """Sum all schedules after scaling each so that its area equals its source's target."""
    scale = try_divide("target", "weight").alias("scale")
    weights = sources.select(scale, posexplode("schedule").alias("moment", "value"))
    totals = weights.groupBy("moment").agg(F.sum(col("value") * col("scale"))).collect()
    # Round for reproducibility: floating-point summation order varies between runs and affects the last digits.
    return [float(f"{total or 0:.10g}") for _, total in sorted(totals)] or [0.0, 0.0]


def _cumulative_areas(schedule: Column) -> Column:
    """Return the cumulative area under a schedule at each knot, using the trapezoidal rule with unit spacing."""

    def integrate_to_knot(weight: Column, index: Column) -> Column:
        return aggregate(
            F.slice(schedule, 1, index),
            (weight - schedule[0]) / 2,
            lambda acc, x: acc + x,
        )

    return transform(schedule, integrate_to_knot)


def _integrate_schedule(time: Column, schedule: list[float]) -> Column:
    weights = nested_literal(schedule, "array<double>")
    areas = nested_literal(
        [float(np.trapezoid(schedule[: end + 1])) for end in range(len(schedule))],
        "array<double>",
    )
    segment = least(floor(time), lit(len(schedule) - 2)).cast("int")
    elapsed = time - segment
    return areas[segment] + elapsed * (
        weights[segment] + (weights[segment + 1] - weights[segment]) * elapsed / 2
    )


def _invert_schedule_integral(area: Column, schedule: Column, areas: Column) -> Column:
    """Return the time at which the schedule's integral reaches a positive ``area``, solving a quadratic in one segment."""

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = area - areas[segment]
        start_weight = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        end_weight = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
        )
        return segment + coalesce(
            try_divide(2 * remaining_area, start_weight + end_weight), lit(0.0)
        )

    num_preceding_knots = F.size(F.filter(areas, lambda knot_area: knot_area < area))
    return let(least(num_preceding_knots, F.size(areas) - 1) - 1, solve_in_segment)
