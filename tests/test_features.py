"""Tests for lag, rolling-window and indicator features."""

import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators.classification import with_demand_type
from shelfcast.operators.cleaning import monthly_demand
from shelfcast.operators.features import build_feature_table, series_features
from shelfcast.schemas import HISTORY_FEATURES, INDICATOR_FEATURES, MODEL_FEATURES
from tests.helpers import assert_rows, month, make_series_lines


def build_features(lines):
    return build_feature_table(with_demand_type(monthly_demand(lines)))


def reference_history_features(history):
    lags = [history[-lag] if len(history) >= lag else None for lag in (1, 2, 3, 6, 12)]
    rolling_stats = [
        stat_fn(history[-window_size:]) if len(history) >= window_size else None
        for window_size in (3, 6, 12)
        for stat_fn in (statistics.mean, statistics.stdev)
    ]
    return lags + rolling_stats


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | st.integers(1, 10**7), min_size=20, max_size=40))
def test_history_features_use_only_prior_rows_and_skip_missing_months(table, demands):
    lines = table("order_lines", make_series_lines("a", [1, *demands]))
    observed = [(month(i), demand) for i, demand in enumerate([1, *demands]) if demand]
    history = [demand for _, demand in observed]
    assert_rows(
        build_features(lines).select("month_start", *HISTORY_FEATURES),
        [
            (month_start, *reference_history_features(history[:i]))
            for i, (month_start, _) in enumerate(observed)
        ],
    )
    latest_features = series_features(monthly_demand(lines)).select(
        "observations", *HISTORY_FEATURES
    )
    assert_rows(latest_features, [(len(history), *reference_history_features(history))])


def test_rolling_std_is_numerically_stable_for_large_demand(table):
    lines = table(
        "order_lines",
        make_series_lines("a", [10**12 + offset for offset in (1, 2, 3, 4)]),
    )
    assert_rows(
        build_features(lines).select("demand_rolling_std_3m").dropna(), [(1.0,)]
    )


def test_unknown_warehouse_does_not_change_feature_schema(table):
    features = build_features(
        table("order_lines", make_series_lines("a", [5], warehouse="whse_j"))
    )
    assert features.columns[-22:] == MODEL_FEATURES
    assert_rows(features.select(INDICATOR_FEATURES), [(0, 0, 0, 0, 0, 0, 0, 1)])


def test_cutoff_month_belongs_to_later_split(table):
    features = build_features(table("order_lines", make_series_lines("a", [5] * 19)))
    assert_rows(
        features.groupBy("split").agg(F.min("month_start")),
        [("train", month(0)), ("valid", month(12)), ("test", month(18))],
    )
