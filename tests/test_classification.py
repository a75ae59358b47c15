"""Tests for demand classification, using series small enough to verify by hand."""

from datetime import date

import pytest

from shelfcast.operators.classification import (
    class_migration,
    classify,
    with_demand_type,
)
from shelfcast.operators.cleaning import monthly_demand
from shelfcast.plans import profiling
from tests.helpers import assert_rows, month, make_series_lines, write_inputs


@pytest.fixture
def monthly(table):
    def build(**demands):
        lines = [
            line
            for product in demands
            for line in make_series_lines(product, demands[product])
        ]
        return monthly_demand(table("order_lines", lines))

    return build


def test_classifies_all_four_demand_types(monthly):
    classes = classify(
        monthly(
            a=[10] * 5,
            b=[1, 1, 1, 1, 96],
            c=[10, None, None, None, 10],
            d=[1, None, None, None, 99],
            e=[None, None, 7],
        )
    )
    assert_rows(
        classes.select("product_code", "total_months", "adi", "cv2", "demand_type"),
        [
            ("a", 4, 0.8, 0.0, "smooth"),
            ("b", 4, 0.8, 4.5125, "erratic"),
            ("c", 4, 2.0, 0.0, "intermittent"),
            ("d", 4, 2.0, 1.9208, "lumpy"),
            ("e", 4, 4.0, 0.0, "intermittent"),
        ],
    )


def test_adi_at_threshold_is_intermittent(monthly):
    classes = classify(monthly(a=[5] * 24 + [None] * 9 + [5]))
    assert_rows(classes.select("adi", "demand_type"), [(1.32, "intermittent")])


def test_cv2_at_threshold_is_smooth_at_any_scale(monthly):
    scaled = monthly(
        **{f"x{k}": [3 * k, 10 * k, 17 * k] for k in (1, 3, 7, 1001, 10**9 + 7)}
    )
    for classes in (classify(scaled), with_demand_type(scaled)):
        assert_rows(classes.select("demand_type").distinct(), [("smooth",)])


def test_aggregates_categories_into_one_monthly_observation(table):
    lines = make_series_lines("a", [1, 10]) + make_series_lines(
        "a", [9], category="Category_002"
    )
    classes = classify(monthly_demand(table("order_lines", lines)))
    assert_rows(
        classes.select("nonzero_months", "mean_demand", "std_demand"), [(2, 10.0, 0.0)]
    )


def test_migration_baseline_excludes_data_after_cutoff(monthly):
    migration = class_migration(
        monthly(a=[5, 5, 5, 500], b=[None, None, None, 5]), cutoff=month(3)
    )
    assert_rows(
        migration.drop("warehouse"),
        [
            ("a", 2 / 3, 0.0, "smooth", "erratic", True),
            ("b", None, None, None, "intermittent", False),
        ],
    )


def test_profile_counts_whole_months_between_order_dates(spark, tmp_path, out):
    order_dates = [date(2015, 1, 20), date(2015, 4, 19)]
    data_dir = write_inputs(
        tmp_path, order_lines=[("a", "w", None, day, "5") for day in order_dates]
    )
    summary = profiling.order_profile_report(spark, data_dir, out.path).head()
    assert (summary.smooth_series, summary.categories, summary.peak_month) == (1, 0, 1)
    assert len((out / "profile").names()) == 14
