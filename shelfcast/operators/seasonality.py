"""Trend and seasonality of ordered units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    avg,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    lit,
    max_by,
    month,
    sort_array,
    struct,
)

from shelfcast.functions.dates import month_start
from shelfcast.operators.ranking import top_n
from shelfcast.operators.reshape import ALL, explode_dimensions

TREND_DIMENSIONS = (ALL, "warehouse", "product_category")


def compute_monthly_trend(
    lines: DataFrame, dimensions: tuple[str, ...] = TREND_DIMENSIONS
) -> DataFrame:
    """Sum units for each month that has order lines: overall, by warehouse and by category."""
    group_columns = [name for name in dimensions if name != ALL]
    preaggregated = (
        lines.filter(isnotnull("order_date"))
        .groupBy(*group_columns, month_start("order_date").alias("month_start"))
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        explode_dimensions(preaggregated, dimensions)
        .groupBy("dimension", "code", "month_start")
        .agg(F.sum("units").alias("units"))
    )


def compute_seasonality(trend: DataFrame) -> DataFrame:
    """Average units by month of year, over the years in which that month has order lines."""
    return trend.groupBy(
        "dimension", "code", month("month_start").alias("cal_month")
    ).agg(count("*").cast("int").alias("year_count"), avg("units").alias("mean_units"))


def get_top_categories(seasonality: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top categories by typical annual demand (the sum of their monthly means)."""
    # Sum in sorted order (at most 12 values) so floating-point rounding cannot break exact ties.
    monthly_means = sort_array(collect_list("mean_units"))
    annual_demand = (
        seasonality.filter(col("dimension") == "product_category")
        .groupBy(col("code").alias("product_category"))
        .agg(
            aggregate(monthly_means, lit(0.0), lambda acc, x: acc + x).alias(
                "typical_year_units"
            )
        )
    )
    return top_n(
        annual_demand, [desc("typical_year_units"), asc("product_category")], limit
    )


def peak_month(seasonality: DataFrame) -> DataFrame:
    """Return one row with the month of year that has the highest mean units (earliest on ties)."""
    peak = max_by("cal_month", struct("mean_units", -col("cal_month")))
    return seasonality.filter(col("dimension") == ALL).agg(peak.alias("peak_month"))
