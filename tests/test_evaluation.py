"""Tests for error metrics, evaluation folds and the model quality gate."""

import pytest

from shelfcast.operators import evaluation
from tests.helpers import assert_rows, month

SCORED_SCHEMA = """
    month_start date, demand_type string, demand long, forecast double,
    demand_rolling_mean_3m double
"""


def test_computes_metrics_per_segment_and_overall(spark):
    rows = [("smooth", 10, 12.0), ("smooth", 20, 18.0), ("erratic", 30, 36.0)]
    scored = spark.createDataFrame(
        [(month(12), *row, None) for row in rows], SCORED_SCHEMA
    )
    assert_rows(
        evaluation.segment_metrics(scored),
        [
            ("all", 3, 3.829708, 3.333333, 2),
            ("smooth", 2, 2, 2, 0),
            ("erratic", 1, 6, 6, 6),
        ],
        tolerance=1e-6,
    )


def test_fold_metrics_are_equally_weighted_and_exclude_months_outside_folds(spark):
    errors = [(12, 1.0), (12, 1.0), (12, 1.0), (13, 5.0), (11, 100.0), (15, 100.0)]
    rows = [(month(index), "smooth", 10, 10 + error, None) for index, error in errors]
    folds = evaluation.assign_folds(spark.createDataFrame(rows, SCORED_SCHEMA))
    summary = evaluation.aggregate_fold_metrics(
        evaluation.segment_metrics(folds, ["fold"]), ["segment"]
    )
    metrics = summary.select("folds", "row_count", "mae_mean", "mae_std")
    assert_rows(metrics, [(2, 4, 3, 8**0.5)] * 2)


def test_baseline_comparison_uses_same_rows_and_prefers_baseline_on_ties(spark):
    rows = [
        (month(0), "better", 10, 11.0, 14.0),
        (month(0), "better", 10, 999.0, None),
        (month(0), "tied", 10, 10.0, 10.0),
    ]
    errors = evaluation.paired_errors(
        spark.createDataFrame(rows, SCORED_SCHEMA), ["demand_type"]
    )
    assert_rows(
        evaluation.compare_to_baseline(errors, "model"),
        [("better", 1, 1, 4, 0.75, "model"), ("tied", 1, 0, 0, None, "baseline")],
    )


@pytest.mark.parametrize(
    ("demand", "forecast", "promoted"),
    [(1, 15_001.0, True), (1, 15_001.01, False), (1, None, False), (0, 0.0, False)],
)
def test_quality_gate_has_inclusive_threshold_and_requires_valid_rows(
    spark, demand, forecast, promoted
):
    scored = spark.createDataFrame(
        [(month(0), "smooth", demand, forecast, None)], SCORED_SCHEMA
    )
    assert evaluation.quality_gate(scored).head().promoted is promoted
