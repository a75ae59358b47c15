"""Tests for order line cleaning and monthly aggregation. Malformed values are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators import cleaning
from shelfcast.plans.stock_sql import LUMPY_POLICY
from shelfcast.streaming.orders import stream_monthly_demand
from tests.helpers import assert_rows, month, make_series_lines

KEY = ("Product_1", "Whse_J", "Category_001")


def test_monthly_demand_excludes_cancelled_undated_and_zero_lines(table):
    lines = [
        (*KEY, date(2015, 1, 5), "100"),
        (*KEY, date(2015, 1, 31), "50 "),
        (*KEY, date(2015, 1, 9), "(30)"),
        (*KEY, None, "70"),
        (*KEY, date(2015, 2, 1), "0"),
        (*KEY, date(2015, 4, 2), "20"),
    ]
    monthly = cleaning.monthly_demand(table("order_lines", lines))
    assert_rows(monthly, [(*KEY, month(0), 150), (*KEY, month(3), 20)])


def test_monthly_demand_sums_duplicate_and_negative_lines(table):
    lines = make_series_lines("Product_1", [5, 5]) * 2 + make_series_lines(
        "Product_1", [-3, -10]
    )
    assert_rows(
        cleaning.monthly_demand(table("order_lines", lines)), [(*KEY, month(0), 7)]
    )


def test_parses_up_to_18_digits_without_precision_loss(table):
    lines = make_series_lines("Product_1", ["9" * 18, "9" * 19])
    monthly = cleaning.monthly_demand(table("order_lines", lines))
    assert_rows(monthly, [(*KEY, month(0), 10**18 - 1)])


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(alphabet="0129 +-().,e\t\n\u0663", max_size=5), min_size=30, max_size=80
    )
)
def test_every_line_is_valid_cancelled_or_malformed(table, texts):
    raw_lines = table("order_lines", [(*KEY, None, text) for text in texts])
    valid = [text for text in texts if re.fullmatch("[+-]?[0-9]+", text.strip(" "))]
    malformed = [text for text in texts if text not in valid and "(" not in text]
    assert_rows(
        cleaning.clean_lines(raw_lines).select("quantity"),
        [(int(text),) for text in valid],
    )
    assert_rows(
        cleaning.malformed_lines(raw_lines).select("order_demand"), zip(malformed)
    )
