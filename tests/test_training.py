"""Tests for demand model training, persistence, quality gates and variants."""

import math
from threading import Barrier

import pytest
from pyspark.sql.functions import col, isnan, when

from shelfcast.config import MAIN_BASELINE, TEST_CUTOFF
from shelfcast.operators import training as training_ops
from shelfcast.operators.boosting import TreeParams, get_max_parallel_fits
from shelfcast.operators.cleaning import monthly_demand
from shelfcast.operators.encoding import FeatureEncoder
from shelfcast.plans import stages
from shelfcast.plans.features_sql import FEATURE_TABLE
from shelfcast.schemas import LEVEL_FEATURES, MODEL_FEATURES, DISPERSION_FEATURES
from tests.helpers import (
    FAST_TREE_SETTINGS,
    assert_rows,
    assert_same_table,
    get_physical_plan,
    make_series_lines,
    to_sorted_tuples,
)

COLUMNS = "product_code, warehouse, product_category, month_start, demand_type, demand"


def held_out(
    source_sql: str,
    train_filter: str | None = None,
    month_filter: str = ">= '2016-07-01'",
) -> str:
    """Build SQL for the holdout rows, counting training rows that match ``train_filter`` if set."""
    train_count_sql = f"""(SELECT count(*) FROM all_rows t
                WHERE t.demand_lag3 IS NOT NULL AND {train_filter}) AS train_rows,"""
    return f"""
    WITH all_rows AS ({source_sql})
    SELECT {COLUMNS}, {train_count_sql if train_filter else ""} {MAIN_BASELINE}
    FROM all_rows r WHERE month_start {month_filter}
    """


def assert_forecast_wherever_trained(scored):
    assert scored.count() > 0
    is_missing_forecast = col("forecast").isNull() | isnan("forecast")
    assert scored.filter(is_missing_forecast != (col("train_rows") == 0)).isEmpty()


def test_null_and_non_finite_features_produce_same_finite_forecast(spark, quick_model):
    invalid_values = [None, float("nan"), float("inf"), float("-inf")]
    schema = ", ".join(f"{name} double" for name in MODEL_FEATURES)
    features = spark.createDataFrame(
        [[value] * len(MODEL_FEATURES) for value in invalid_values], schema
    )
    [(forecast,)] = to_sorted_tuples(
        quick_model.forecast(features).select("forecast").distinct()
    )
    assert 0 < forecast < 1e9


def test_missing_features_are_imputed_without_interpreted_lambda(spark):
    valid_values = {
        "cal_month": 4.0,
        "demand_rolling_mean_3m": 6.0,
        "demand_rolling_std_3m": 2.0,
    }
    invalid_values = {
        "demand_rolling_mean_12m": float("nan"),
        "demand_rolling_std_6m": float("inf"),
    }
    schema = ", ".join(f"{name} double" for name in MODEL_FEATURES)
    encoded = FeatureEncoder().encode(
        spark.createDataFrame([valid_values | invalid_values], schema)
    )
    expected = (
        dict.fromkeys(LEVEL_FEATURES, 6.0)
        | dict.fromkeys(DISPERSION_FEATURES, 2.0)
        | valid_values
    )
    assert list(encoded.head().features) == [
        expected.get(name, -1.0) for name in MODEL_FEATURES
    ]
    assert "lambdafunction" not in get_physical_plan(encoded)


def test_model_uses_unscaled_features_log1p_labels_and_expm1_forecasts(
    spark, small_dir, quick_model
):
    features = stages.features(spark, small_dir).checkpoint()
    predictions = quick_model.trees.transform(
        quick_model.encoding.encode(quick_model.forecast(features))
    )
    for row in predictions.collect():
        assert row.forecast == pytest.approx(math.expm1(row.prediction), rel=1e-12)
        assert all(
            row[name] in (None, encoded)
            for name, encoded in zip(MODEL_FEATURES, row.features)
        )
    labels = quick_model.encoding.examples(features).select("label")
    assert_rows(
        labels,
        [
            (math.log1p(demand),)
            for (demand,) in to_sorted_tuples(features.select("demand"))
        ],
    )


def test_training_ignores_demand_on_or_after_cutoff(spark, small_dir, quick_model):
    features = training_ops.build_production_features(
        stages.load_monthly_demand(spark, small_dir)
    )
    inflated_demand = when(col("month_start") >= str(TEST_CUTOFF), 10**9).otherwise(
        col("demand")
    )
    retrained_model = training_ops.train(
        features.withColumn("demand", inflated_demand), settings=FAST_TREE_SETTINGS
    )
    assert_same_table(
        retrained_model.forecast(features), quick_model.forecast(features)
    )


@pytest.mark.parametrize("row_fraction", [1.0, 0.5])
def test_single_training_row_produces_finite_forecasts(table, row_fraction):
    lines = table("order_lines", make_series_lines("a", [None] * 14 + [8] * 6))
    features = training_ops.build_production_features(
        monthly_demand(lines)
    ).checkpoint()
    model = training_ops.train(
        features, settings=TreeParams(rounds=6, row_fraction=row_fraction)
    )
    assert model.train_rows == 1
    assert all(
        math.isfinite(row.forecast) for row in model.forecast(features).collect()
    )


def test_large_fits_run_sequentially(spark):
    assert [
        get_max_parallel_fits(spark, row_count, wanted=7)
        for row_count in (0, 1000, 10**12)
    ] == [7, 7, 1]


def test_fit_is_independent_of_input_partitioning(spark, small_dir):
    features = training_ops.build_production_features(
        stages.load_monthly_demand(spark, small_dir)
    ).checkpoint()
    params = TreeParams(rounds=2, row_fraction=0.5)
    first_model, second_model = (
        training_ops.train(features.repartition(n), settings=params) for n in (2, 5)
    )
    assert_same_table(first_model.forecast(features), second_model.forecast(features))


@pytest.fixture
def files_of_each_fit(monkeypatch):
    """Record the input files of the DataFrame passed to each ``train`` call."""
    input_files = []
    original_train = training_ops.train

    def train_spy(features, *args):
        input_files.append(features.inputFiles())
        return original_train(features, *args)

    monkeypatch.setattr(training_ops, "train", train_spy)
    return input_files
