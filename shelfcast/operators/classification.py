"""Classify demand series by order frequency and order size variability.

The average demand interval (ADI) is the table's span in months divided by the series' number of
months with demand. CV^2 is the squared coefficient of variation of demand in those months.

                        CV^2 <= threshold    CV^2 > threshold
    ADI < threshold     smooth               erratic
    ADI >= threshold    intermittent         lumpy

The input is monthly demand, with at most one row per series, month and category, so groups stay
small regardless of how many order lines a series has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from shelfcast.config import ADI_THRESHOLD, CV2_THRESHOLD, METHOD_BY_TYPE, TRAIN_CUTOFF
from shelfcast.functions.dates import is_before_cutoff, month_index, month_start
from shelfcast.operators.cleaning import filter_positive_months
from shelfcast.operators.reshape import with_share
from shelfcast.schemas import SERIES_KEY, TIME_ORDER_COLUMNS
from shelfcast.sources.sizing import LINE_BYTES_PER_TASK, repartition_by_size

# Prevents floating-point summation order from changing the class when CV^2 equals the threshold.
_CV2_TOLERANCE = 1e-12


def month_span(monthly: DataFrame, cutoff: date | None = None) -> Column:
    """Return the table's span in months (January to April is 3) as a scalar subquery.

    If the query already shuffles ``monthly``, the order lines are not aggregated a second time.
    """
    # Always true for rows with a month. References every column because Spark only reuses a shuffle
    # between readers of the same columns.
    has_values = greatest(*map(isnotnull, ["month_start", *monthly.columns]))
    month = when(is_before_cutoff(cutoff) & has_values, col("month_start"))
    return monthly.agg(month_index(F.max(month)) - month_index(F.min(month))).scalar()


def repartition_by_series(monthly: DataFrame) -> DataFrame:
    """Select the series key, month and demand, and repartition by series into fixed-size tasks."""
    demands = monthly.select(*SERIES_KEY, "month_start", "demand")
    return repartition_by_size(demands, *SERIES_KEY, bytes_per_task=LINE_BYTES_PER_TASK)


def aggregate_series_months(by_series: DataFrame) -> DataFrame:
    """Sum the output of ``repartition_by_series`` across categories, per series and month."""
    return by_series.groupBy(*SERIES_KEY, "month_start").agg(
        F.sum("demand").alias("demand")
    )


def classify(
    monthly: DataFrame,
    total_months: Column | None = None,
    adi_limit: float = ADI_THRESHOLD,
    cv2_limit: float = CV2_THRESHOLD,
) -> DataFrame:
    """Return one row per series with its demand statistics and ``demand_type``.

    Pass ``total_months`` to override the span of ``monthly`` when the observation period is known.
    """
    by_series = repartition_by_series(monthly)
    span = month_span(by_series) if total_months is None else total_months
    grouped = aggregate_series_months(by_series).groupBy(SERIES_KEY)
    stats = grouped.agg(_demand_stats_agg(col("demand")).alias("months"))
    flat_stats = stats.select(*SERIES_KEY, span.alias("total_months"), "months.*")
    return _with_classification(flat_stats, adi_limit, cv2_limit)


def classify_lines(lines: DataFrame, total_months: Column) -> DataFrame:
    """Compute a preliminary classification from cleaned order lines, ignoring categories."""
    monthly = (
        lines.dropna(subset=[*SERIES_KEY, "order_date"])
        .groupBy(*SERIES_KEY, month_start("order_date").alias("month_start"))
        .agg(F.sum("quantity").alias("demand"))
    )
    return classify(filter_positive_months(monthly), total_months)


def with_demand_type(
    monthly: DataFrame,
    adi_limit: float = ADI_THRESHOLD,
    cv2_limit: float = CV2_THRESHOLD,
) -> DataFrame:
    """Label every monthly row with the demand class of its series.

    Uses window functions instead of a join to ``classify``. The output stays partitioned by series
    and sorted by time, so features, Croston histories and stock policies need no further shuffle.
    """
    series_window = Window.partitionBy(SERIES_KEY)
    month_window = series_window.orderBy("month_start")
    # Set the total across categories only on each month's first row to avoid double counting.
    is_first_in_month = (
        ~lag("month_start").over(month_window).eqNullSafe(col("month_start"))
    )
    month_total = when(
        is_first_in_month, F.sum("demand").over(month_window.rangeBetween(0, 0))
    )
    by_series = monthly.repartition(*SERIES_KEY)
    with_stats = (
        by_series.sortWithinPartitions(*SERIES_KEY, *TIME_ORDER_COLUMNS)
        .withColumns(
            {"month_total": month_total, "total_months": month_span(by_series)}
        )
        .select(
            *monthly.columns,
            "total_months",
            count("month_total").over(series_window).alias("nonzero_months"),
            avg("month_total").over(series_window).alias("mean_demand"),
            coalesce(stddev_samp("month_total").over(series_window), lit(0.0)).alias(
                "std_demand"
            ),
        )
    )
    return _with_classification(with_stats, adi_limit, cv2_limit).select(
        *monthly.columns, "demand_type"
    )


def class_distribution(classes: DataFrame) -> DataFrame:
    """Return the count and share of series in each class."""
    return with_share(
        classes.groupBy("demand_type").agg(count("*").alias("series")), "series"
    )


def threshold_sensitivity(
    classes: DataFrame, adi_limits: Sequence[float], cv2_limits: Sequence[float]
) -> DataFrame:
    """For each threshold pair, count the series per class and those that change planning method."""
    demand_type = _demand_type_expr(col("adi_limit"), col("cv2_limit"))
    method_changed = method_for(col("demand_type")) != col("method")
    return (
        classes.select("adi", "cv2", method_for(col("demand_type")).alias("method"))
        .withColumn("adi_limit", explode(lit(list(adi_limits))))
        .withColumn("cv2_limit", explode(lit(list(cv2_limits))))
        .withColumn("demand_type", demand_type)
        .groupBy("adi_limit", "cv2_limit", "demand_type")
        .agg(
            count("*").alias("series"),
            count_if(method_changed).alias("rerouted_series"),
        )
    )


def class_migration(monthly: DataFrame, cutoff: date = TRAIN_CUTOFF) -> DataFrame:
    """Compare each series' class as of the cutoff with its class over the full history."""
    demand = col("demand")
    by_series = repartition_by_series(monthly)
    stats = (
        aggregate_series_months(by_series)
        .groupBy(SERIES_KEY)
        .agg(
            _demand_stats_agg(demand).alias("now"),
            _demand_stats_agg(when(is_before_cutoff(cutoff), demand)).alias("then"),
        )
    )
    current_stats = stats.select(
        *SERIES_KEY, "then", month_span(by_series).alias("total_months"), "now.*"
    )
    cutoff_stats = _with_classification(current_stats).select(
        *SERIES_KEY,
        col("demand_type").alias("current_type"),
        month_span(by_series, cutoff).alias("total_months"),
        "then.*",
    )
    return _with_classification(cutoff_stats).select(
        *SERIES_KEY,
        col("adi").alias("earlier_adi"),
        col("cv2").alias("earlier_cv2"),
        col("demand_type").alias("earlier_type"),
        "current_type",
        coalesce(col("demand_type") != col("current_type"), lit(False)).alias(
            "changed"
        ),
    )


def method_for(demand_type: Column) -> Column:
    """Map a demand class to its planning method: ``model``, ``croston`` or ``policy``."""
    method_map = create_map(
        *(lit(text) for pair in METHOD_BY_TYPE.items() for text in pair)
    )
    return try_element_at(method_map, demand_type)


def _demand_stats_agg(month_total: Column) -> Column:
    """Aggregate monthly totals into count, mean and sample standard deviation (0 for one month)."""
    return struct(
        count(month_total).cast("int").alias("nonzero_months"),
        avg(month_total).alias("mean_demand"),
        coalesce(stddev_samp(month_total), lit(0.0)).alias("std_demand"),
    )


def _with_classification(
    stats: DataFrame, adi_limit: float = ADI_THRESHOLD, cv2_limit: float = CV2_THRESHOLD
) -> DataFrame:
    """Add ``adi``, ``cv2`` and ``demand_type``, all null for a series with no months of demand."""
    metrics = {
        "adi": try_divide("total_months", "nonzero_months"),
        "cv2": F.pow(col("std_demand") / col("mean_demand"), 2),
    }
    return stats.withColumns(metrics).withColumn(
        "demand_type", _demand_type_expr(adi_limit, cv2_limit)
    )


def _demand_type_expr(adi_limit: Column | float, cv2_limit: Column | float) -> Column:
    is_frequent = col("adi") < adi_limit
    is_stable = col("cv2") <= cv2_limit + _CV2_TOLERANCE
    return when(is_frequent, when(is_stable, "smooth").otherwise("erratic")).when(
        ~is_frequent, when(is_stable, "intermittent").otherwise("lumpy")
    )
