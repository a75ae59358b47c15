"""Mix data sources according to weight schedules that vary over training.

Training time runs from 0 to 1. The integral of a source's weight schedule sets its share of the
budget, and the integral up to a given time is how much of that share should be consumed by then.
Each source's documents are taken in a seeded random order, repeated on every pass. Each copy is
positioned at the time when the source's cumulative demand reaches the copy's midpoint, so sorting
by position gives the scheduled mixture throughout training.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.config import SEED
from shelfcast.llm.columns import bind_once, prefix_sums, text_or_empty, word_count
from shelfcast.llm.lanes import compute_lane_offsets, with_amount_before, with_lanes
from shelfcast.operators.ranking import running_totals
from shelfcast.runtime import checkpoint


def plan_mix(
    docs_df: DataFrame,
    schedules_df: DataFrame,
    budget_fraction: float = 1.0,
    max_passes: int = 3,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compute the training positions of each document in the mix.

    Returns the input row as ``document``, plus ``size``, ``source_size``, ``target`` and
    ``positions``.

    ``schedules_df`` has one row per ``source``, whose ``weights`` are non-negative values at evenly
    spaced times, linearly interpolated; a single value is a constant schedule. The budget is
    ``budget_fraction`` of the total size, measured in words unless ``size`` gives another measure,
    such as token counts. Targets are capped at ``max_passes`` times the source size, and the excess
    is redistributed to the other sources by weight. Documents are never split, so a source misses
    its target by at most half a document.

    A null source is treated as its own source. Sources without a schedule get no budget. Null or
    empty texts have size 0 and no positions. Duplicate rows and rows with null ids are scheduled
    individually. Other columns are preserved in ``document`` regardless of name, and empty input
    produces empty output.
    """
    size = (
        word_count(text_or_empty()) if size is None else zeroifnull(size).cast("long")
    )
    row_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    keyed_df = docs_df.select(
        struct("*").alias("document"),
        _source_key().alias("source_key"),
        size.alias("size"),
        row_hash.alias("hash"),
    ).transform(with_lanes)

    lanes_df = checkpoint(compute_lane_offsets(keyed_df, "source_key", col("size")))
    sources_df = lanes_df.groupBy("source_key").agg(
        F.max("group_total").alias("source_size")
    )
    targets_df = _allocate_source_targets(
        sources_df, _integrate_schedules(schedules_df), budget_fraction, max_passes
    )
    lane_targets_df = lanes_df.join(targets_df, "source_key", "left").fillna(
        {"target": 0.0}
    )
    cumulative_df = with_amount_before(
        keyed_df, lane_targets_df, "source_key", col("size"), ["hash"]
    )

    midpoint = col("amount_before") + col("size") / 2
    pass_indices = sequence(lit(0), lit(max_passes - 1))
    midpoints = transform(pass_indices, lambda i: i * col("group_total") + midpoint)
    selected_midpoints = F.filter(
        midpoints, lambda x: (x < col("target")) & (col("size") > 0)
    )
    return cumulative_df.select(
        "document",
        "size",
        col("group_total").alias("source_size"),
        "target",
        transform(selected_midpoints, lambda x: _inverse_cdf(x / col("target"))).alias(
            "positions"
        ),
    )


def expand_in_training_order(plan_df: DataFrame) -> DataFrame:
    """Explode the plan into one row per ``copy`` (zero-based), range-sorted by ``position``."""
    copies_df = plan_df.select(
        "*", posexplode("positions").alias("copy", "position")
    ).drop("positions")
    return copies_df.repartitionByRange("position").sortWithinPartitions("position")


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that distinguishes null from the empty string."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _integrate_schedules(schedules_df: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative integral at each knot, and ``weight``, the total integral."""
    raw_weights = col("weights").cast("array<double>")
    weights = (
        when(
            exists(raw_weights, lambda weight: weight.isNull() | (weight < 0)),
            raise_error("Schedule weights must be zero or more."),
        )
        .when(F.size(raw_weights) == 1, concat(raw_weights, raw_weights))
        .otherwise(raw_weights)
    )
    knots = col("weights")
    trapezoids = transform(
        knots,
        lambda weight, i: zeroifnull(weight + get(knots, i - 1))
        / 2
        / (F.size(knots) - 1),
    )
    return (
        schedules_df.select(_source_key().alias("source_key"), weights.alias("weights"))
        .withColumn("areas", prefix_sums(trapezoids))
        .withColumn("weight", array_max("areas"))
    )


def _allocate_source_targets(
    sources_df: DataFrame,
    schedules_df: DataFrame,
    budget_fraction: float,
    max_passes: int,
) -> DataFrame:
    """Allocate the budget by water-filling: in proportion to weight, up to each source's limit.

    Sources saturate in order of limit / weight. Each source gives a candidate level (budget per
    unit of weight) by assuming that only the sources before it are saturated. No candidate exceeds
    the true level and one equals it, so the maximum is used.
    """
    budget = sources_df.agg(F.sum("source_size") * budget_fraction).scalar()
    limit = col("source_size") * max_passes
    weight = col("weight")
    weighted_df = checkpoint(sources_df.join(schedules_df, "source_key")).filter(
        weight > 0
    )
    cumulative_df = running_totals(
        weighted_df,
        [limit / weight, col("source_key")],
        {"limit": limit, "weight": weight},
    )
    remaining_budget = budget - (col("running_limit") - limit)
    remaining_weight = col("total_weight") - col("running_weight") + weight
    level = (
        cumulative_df.select((remaining_budget / remaining_weight).alias("level"))
        .agg(F.max("level"))
        .head()[0]
    )
    target = least(limit.cast("double"), weight * (level or 0.0))
    return weighted_df.select(
        "source_key", "weights", "areas", "weight", target.alias("target")
    )


def _inverse_cdf(fraction: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches ``fraction`` of its total."""
    areas, weights = col("areas"), col("weights")
    demand = fraction * col("weight")
    n_segments = F.size(weights) - 1

    def solve_for_time(segment: Column) -> Column:
        # The weight is linear within a segment, so cumulative demand is quadratic in time.
        intercept = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        residual = (demand - areas[segment]) * n_segments
        root = sqrt(greatest(intercept * intercept + 2 * slope * residual, lit(0.0)))
        return (
            segment + zeroifnull(try_divide(2 * residual, intercept + root))
        ) / n_segments

    knots_passed = F.size(F.filter(areas, lambda area: area <= demand))
    return bind_once(least(knots_passed, n_segments) - 1, solve_for_time)
