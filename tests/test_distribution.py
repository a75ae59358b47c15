"""Test running totals, exact quantiles, histograms and sketches against NumPy and plain Python."""

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import asc, col, desc

from shelfcast.operators import volume
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.ranking import running_totals
from shelfcast.plans import profiling
from shelfcast.sources.tables import read_published
from tests.helpers import assert_rows, get_sample_dir, make_series_lines, write_inputs


@pytest.fixture
def many_ranges(configure):
    """Disable AQE partition coalescing so small tables span many partitions, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_accumulate_across_range_partitions(spark, many_ranges):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaab"), rng.choice([5, 5, 5, -2, 40]), n) for n in range(2000)
    ]
    totals = running_totals(
        spark.createDataFrame(rows, "kind string, amount long, id long"),
        [desc("amount"), asc("id")],
        {"amount": col("amount")},
        by=["kind"],
    )
    expected = []
    for kind in "ab":
        group = sorted(
            (row for row in rows if row[0] == kind), key=lambda row: (-row[1], row[2])
        )
        sums = list(accumulate(row[1] for row in group))
        expected += [
            (row[2], running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        ]
    assert_rows(totals.select("id", "running_amount", "total_amount"), expected)


@pytest.mark.parametrize(
    ("totals", "head"),
    [([50, 25, 15, 10], 2), ([7, 1, 1, 1], 2), ([9, 1], 0), ([5, -5], 0)],
)
def test_pareto_head_excludes_product_that_crosses_threshold(
    spark, tmp_path, out, totals, head
):
    lines = [
        make_series_lines(f"p{index}", [total])[0] for index, total in enumerate(totals)
    ]
    data_dir = write_inputs(tmp_path, order_lines=lines)
    ranked = profiling.pareto_products(spark, data_dir, out.path)
    expected_head = [(f"p{index}",) for index in range(head)]
    assert_rows(ranked.where("in_head").select("product_code"), expected_head)
    assert_rows(
        profiling.top_products(spark, data_dir).select("product_code"), expected_head
    )
    summary = read_published(spark, f"{out.path}/pareto_summary").head()
    assert (summary.head_products, summary.tail_products) == (head, len(totals) - head)


@pytest.fixture(params=["large", "awkward_dir", "empty_dir"])
def any_dir(request):
    if request.param == "large":
        return get_sample_dir("sf0.1")
    return request.getfixturevalue(request.param)


def test_approximate_quantiles_preserve_integer_precision(table):
    lines = clean_lines(table("order_lines", make_series_lines("a", ["9" * 18])))
    quantities = volume.approx_quantity_quantiles(lines).select("quantity").distinct()
    assert_rows(quantities, [(10**18 - 1,)])
