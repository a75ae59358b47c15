"""Rankings and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, row_number, spark_partition_id

from shelfcast.runtime import checkpoint

_SLICE = "_slice"


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` per measure, sorted by ``order`` within ``by``.

    Rows are split into range partitions of roughly equal size. A window sums within each partition,
    and the totals of preceding partitions are added as an offset. ``order`` must be unique within a
    group, which also lets a long run of tied values span partitions. ``by`` must not be null.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    checkpointed = checkpoint(partitioned)
    partition_key = [*by, _SLICE]

    # These two windows hold one row per range partition, regardless of table size.
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        checkpointed.groupBy(partition_key)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *partition_key,
            *(
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )

    running_window = (
        Window.partitionBy(partition_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_exprs = {
        f"running_{name}": coalesce(f"running_{name}", lit(0))
        + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        checkpointed.join(offsets, partition_key)
        .withColumns(running_exprs)
        .drop(_SLICE)
    )


def top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, with their rank as ``place``.

    The limit is applied first, so the unpartitioned window only processes those rows.
    """
    rank = row_number().over(Window.orderBy(*order)).alias("place")
    return df.orderBy(*order).limit(limit).select(rank, "*")
