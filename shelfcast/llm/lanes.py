"""Skew-resistant running totals per group, ordered by a hash.

The top bits of the hash split each group into sub-partitions called lanes. Lane totals are
pre-aggregated before the shuffle, and the row-level window is partitioned by group and lane, so a
skewed group spreads over many tasks. Lane boundaries do not depend on sampling, so results are
deterministic across reruns and retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def with_lanes(rows: DataFrame) -> DataFrame:
    """Add a ``lane`` derived from the 64-bit ``hash``, with about one lane per shuffle partition.

    Lanes preserve hash order, so the lane count does not affect results.
    """
    lane_bits = int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    return rows.withColumn("lane", shiftright("hash", 64 - lane_bits).cast("int"))


def compute_lane_offsets(rows: DataFrame, group_col: str, amount: Column) -> DataFrame:
    """Return ``lane_start`` (the sum over earlier lanes) and ``group_total`` per group and lane."""
    group_window = Window.partitionBy(group_col)
    running_total = F.sum("amount").over(group_window.orderBy("lane"))
    return (
        rows.groupBy(group_col, "lane")
        .agg(F.sum(amount).alias("amount"))
        .select(
            group_col,
            "lane",
            (running_total - col("amount")).alias("lane_start"),
            F.sum("amount").over(group_window).alias("group_total"),
        )
    )


def with_amount_before(
    rows: DataFrame,
    offsets_df: DataFrame,
    group_col: str,
    amount: Column,
    order: Sequence[str],
) -> DataFrame:
    """Join the lane offsets and add ``amount_before``, the exclusive running total per group."""
    lane_window = Window.partitionBy(group_col, "lane").orderBy(*order)
    running_total = F.sum(amount).over(
        lane_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.join(offsets_df, [group_col, "lane"]).withColumn(
        "amount_before", col("lane_start") + running_total - amount
    )
