"""Measure feature drift between training and serving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    log,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from shelfcast.config import LAGS
from shelfcast.functions.numbers import finite_or_null, sum_or_zero
from shelfcast.operators.distribution import value_counts
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranking import running_totals
from shelfcast.runtime import checkpoint

LAG_INPUTS = tuple(f"demand_lag{lag}" for lag in LAGS)

_BINS = 10

# Additive smoothing for every bin count, which keeps the logarithm finite for empty bins.
_PRIOR_COUNT = 0.5


def input_drift(
    train_df: DataFrame, serving_df: DataFrame, feature_cols: Sequence[str] = LAG_INPUTS
) -> DataFrame:
    """Return counts, means and population stability index (``psi``) per serving month and feature.

    Bin edges are the exact deciles of the training values, and a value on an edge falls in the
    lower bin. As a rule of thumb, a PSI above 0.25 indicates that the feature has drifted.
    """
    value = col("value")
    frequency = col("frequency")
    train_counts = checkpoint(_count_feature_values(train_df, feature_cols).dropna())
    bin_edges = Lookup(_decile_edges(train_counts), ["feature"])
    train_stats = (
        bin_edges.join(train_counts).groupBy("feature").agg(*_summary_aggs("train"))
    )
    serving_stats = (
        bin_edges.join(
            _count_feature_values(
                serving_df.dropna(subset="month_start"), feature_cols, ["month_start"]
            ),
            "left",
        )
        .groupBy("month_start", "feature")
        .agg(
            *_summary_aggs("served"),
            sum_or_zero(when(value.isNull(), frequency)).alias("missing_values"),
            sum_or_zero(when(value > col("maximum"), frequency)).alias("above_range"),
        )
    )

    def get_bin_proportions(prefix: str) -> Column:
        total = col(f"{prefix}_values") + _BINS * _PRIOR_COUNT
        return transform(f"{prefix}_bins", lambda count: (count + _PRIOR_COUNT) / total)

    psi_terms = zip_with(
        get_bin_proportions("served"),
        get_bin_proportions("train"),
        lambda s, t: (s - t) * log(s / t),
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return serving_stats.join(train_stats, "feature", "left").select(
        "month_start",
        "feature",
        zeroifnull("train_values").alias("train_values"),
        "served_values",
        "missing_values",
        "train_mean",
        "served_mean",
        "above_range",
        when(col("served_values") > 0, psi).alias("psi"),
    )


def _count_feature_values(
    df: DataFrame, feature_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    unpivoted = df.unpivot(list(group_cols), list(feature_cols), "feature", "value")
    cleaned = unpivoted.withColumn("value", finite_or_null(col("value")))
    return value_counts(cleaned, [*group_cols, "feature"], "value")


def _decile_edges(counts: DataFrame) -> DataFrame:
    """Return the exact nearest-rank deciles and the maximum value of each feature."""
    cumulative = running_totals(
        counts, [col("value")], {"count": col("frequency")}, ["feature"]
    )
    edges = [
        F.min(
            when(_BINS * col("running_count") >= k * col("total_count"), col("value"))
        )
        for k in range(1, _BINS)
    ]
    return cumulative.groupBy("feature").agg(
        array(*edges).alias("edges"), F.max("value").alias("maximum")
    )


def _summary_aggs(prefix: str) -> list[Column]:
    value = col("value")
    frequency = when(value.isNotNull(), col("frequency"))
    bin_index = sum((col("edges")[k] < value).cast("int") for k in range(_BINS - 1))
    bin_counts = [sum_or_zero(when(bin_index == k, frequency)) for k in range(_BINS)]
    return [
        sum_or_zero(frequency).alias(f"{prefix}_values"),
        (F.sum(value * frequency) / F.sum(frequency)).alias(f"{prefix}_mean"),
        array(*bin_counts).alias(f"{prefix}_bins"),
    ]
