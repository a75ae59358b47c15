"""Prediction log maintenance: backfill actuals and deduplicate replayed predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from shelfcast.operators.lookup import Lookup
from shelfcast.operators.reshape import null_non_finite
from shelfcast.schemas import SERIES_KEY


def backfill_actuals(log: DataFrame, month: Column, monthly: DataFrame) -> DataFrame:
    """Backfill missing actuals with the series' demand for predictions whose ``month`` is closed.

    The latest month in ``monthly`` is treated as open. All rows are kept, with ``month_start`` and
    ``filled`` added. Only rows with a null actual and a known month take part in the join.
    """
    join_key = [*SERIES_KEY, "month_start"]
    open_month = monthly.agg(F.max("month_start")).scalar()
    closed_months = (
        monthly.groupBy(join_key)
        .agg(
            F.sum(when(col("month_start") < open_month, col("demand"))).alias("demand")
        )
        .filter(isnotnull("demand"))
    )
    predictions = null_non_finite(log).withColumn("month_start", month)
    needs_backfill = isnull("actual") & isnotnull("month_start")
    joined = Lookup(closed_months, join_key).join(
        predictions.filter(needs_backfill), "left"
    )
    return (
        predictions.filter(~needs_backfill)
        .unionByName(joined, allowMissingColumns=True)
        .withColumns(
            {"actual": coalesce("actual", "demand"), "filled": isnotnull("demand")}
        )
        .drop("demand")
    )


def deduplicate_replayed(log: DataFrame) -> DataFrame:
    """Deduplicate rows with an actual that differ only in ``log_id``, keeping the lowest ID.

    ``copies`` holds the original row count. Rows without an actual come from live requests, which
    can legitimately be identical, so they are all kept.
    """
    predictions = null_non_finite(log)
    replayed = (
        predictions.filter(isnotnull("actual"))
        .groupBy([name for name in log.columns if name != "log_id"])
        .agg(F.min("log_id").alias("log_id"), count("*").alias("copies"))
    )
    live = predictions.filter(isnull("actual")).withColumn(
        "copies", lit(1).cast("long")
    )
    return live.unionByName(replayed)
