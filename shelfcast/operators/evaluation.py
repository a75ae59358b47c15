"""Naive baseline forecasts, validation folds and forecast error metrics.

A scored DataFrame has ``demand`` and ``forecast`` columns, regardless of the forecasting method.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from shelfcast.config import BASELINES, FOLD_MONTHS, MAIN_BASELINE, MAX_MAE
from shelfcast.functions.dates import date_literal
from shelfcast.functions.numbers import (
    ERROR_METRICS,
    error_metric_aggs,
    mean_absolute_error,
)
from shelfcast.operators.reshape import ALL, unpivot
from shelfcast.schemas import LEVEL_FEATURES, MONTHLY_KEY


def assign_folds(df: DataFrame, folds: Sequence[date] = FOLD_MONTHS) -> DataFrame:
    """Filter to the validation months and add the month as a ``fold`` column."""
    month = col("month_start")
    return df.filter(month.isin(*map(date_literal, folds))).withColumn("fold", month)


def baseline_forecasts(
    features: DataFrame, baselines: Sequence[str] = BASELINES
) -> DataFrame:
    """Return one scored row per feature row and baseline, where there is enough history."""
    unpivoted = unpivot(
        features, {name: col(name) for name in baselines}, "baseline", "forecast"
    )
    error = (col("forecast") - col("demand")).alias("error")
    return unpivoted.select(
        *MONTHLY_KEY, "baseline", "demand_type", "demand", "forecast", error
    )


def baseline_fold_metrics(
    features: DataFrame, folds: Sequence[date] = FOLD_MONTHS
) -> DataFrame:
    """Compute error metrics for both baselines in each fold, per demand type and overall."""
    scored = assign_folds(baseline_forecasts(features), folds)
    return segment_metrics(scored, ["baseline", "fold"]).drop("bias")


def rank_lookback_baselines(features: DataFrame) -> DataFrame:
    """Rank each lag and rolling mean as a baseline by MAE, on rows where all are non-null."""
    scored = baseline_forecasts(features.dropna(subset=LEVEL_FEATURES), LEVEL_FEATURES)
    window = Window.partitionBy("segment").orderBy(F.round("mae", 6), "baseline")
    return segment_metrics(scored, ["baseline"]).withColumn(
        "place", row_number().over(window)
    )


def segment_metrics(
    scored: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute error metrics grouped by ``by`` and ``segment`` (one demand type, or all types)."""
    segments = explode(array("demand_type", lit(ALL)))
    return (
        scored.withColumn("segment", segments)
        .groupBy(*by, "segment")
        .agg(count("*").alias("row_count"), *error_metric_aggs(), *extra_aggs)
    )


def model_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``segment_metrics`` for scored feature rows, plus the rolling-mean baseline MAE."""
    return segment_metrics(scored, by, _baseline_mae())


def mean_and_std_aggs(metrics: Sequence[str] = ERROR_METRICS) -> list[Column]:
    """Build ``<metric>_mean`` (unweighted) and ``<metric>_std`` (sample stddev) aggregates."""
    return [
        agg_func(metric).alias(f"{metric}_{suffix}")
        for metric in metrics
        for agg_func, suffix in ((avg, "mean"), (stddev_samp, "std"))
    ]


def aggregate_fold_metrics(fold_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each metric's mean and standard deviation across folds, weighting folds equally."""
    metrics = [name for name in ERROR_METRICS if name in fold_metrics.columns]
    return fold_metrics.groupBy(*by).agg(
        count("*").cast("int").alias("folds"),
        F.sum("row_count").alias("row_count"),
        *mean_and_std_aggs(metrics),
    )


def paired_errors(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the MAE of the forecast and of the rolling-mean baseline over the same rows."""
    return (
        scored.filter(isnotnull(MAIN_BASELINE))
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            mean_absolute_error("forecast", "demand").alias("mae"),
            _baseline_mae(),
        )
    )


def compare_to_baseline(errors: DataFrame, method: str) -> DataFrame:
    """Compare ``paired_errors``, preferring the simpler baseline unless ``method`` has lower MAE."""
    beats_baseline = col("mae") < col("baseline_mae")
    return errors.withColumns(
        {
            "improvement": 1 - try_divide("mae", "baseline_mae"),
            "preferred": when(beats_baseline, method).otherwise("baseline"),
        }
    ).withColumnRenamed("mae", f"{method}_mae")


def quality_gate(scored: DataFrame, max_mae: float = MAX_MAE) -> DataFrame:
    """Return one row with the MAE on positive-demand rows and whether it is within ``max_mae``.

    ``promoted`` is false when there are no rows or forecasts to evaluate.
    """
    metrics = scored.filter(col("demand") > 0).agg(
        count("*").alias("eval_rows"),
        mean_absolute_error("forecast", "demand").alias("mae"),
        _baseline_mae(),
        lit(float(max_mae)).alias("max_mae"),
    )
    return metrics.withColumn("promoted", coalesce(col("mae") <= max_mae, lit(False)))


def _baseline_mae() -> Column:
    return mean_absolute_error(MAIN_BASELINE, "demand").alias("baseline_mae")
