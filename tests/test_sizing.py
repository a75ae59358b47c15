"""Test that partition counts for high-cardinality aggregations scale with input size."""

import math
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators.cleaning import monthly_net_units, monthly_demand
from shelfcast.operators.features import series_features
from shelfcast.plans import classes
from shelfcast.sources import sizing
from shelfcast.sources.inputs import read_input
from shelfcast.sources.sizing import repartition_by_size
from shelfcast.stores import demand
from tests.helpers import (
    assert_rows,
    get_physical_plan,
    make_series_lines,
    to_sorted_tuples,
    write_inputs,
)

LINES = [
    line
    for size in range(1, 9)
    for line in make_series_lines(f"p{size}", [size, 3] * size)
]


def get_fixed_task_counts(df) -> list[int]:
    """Return the partition counts of shuffles by product that AQE cannot coalesce."""
    shuffle_pattern = (
        r"hashpartitioning\(product_code#[^)]*, (\d+)\), REPARTITION_BY_NUM"
    )
    return list(map(int, re.findall(shuffle_pattern, get_physical_plan(df))))


def get_operator_after_scan(df) -> str:
    """Return the name of the first exchange or aggregate operator after the scan."""
    return re.search(
        r"^\(\d+\) (Exchange|\w*Aggregate)", get_physical_plan(df), re.MULTILINE
    )[1]


def get_order_lines_size(data_dir: str) -> int:
    return (Path(data_dir) / "order_lines.parquet").stat().st_size


@pytest.fixture
def tasks(spark):
    """Return a task count above the session's default parallelism."""
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def enlarge(monkeypatch):
    """Return a function that mocks every input size as a multiple of ``LINE_BYTES_PER_TASK``."""

    def set_input_size(multiplier):
        monkeypatch.setattr(
            sizing, "_input_bytes", lambda _: multiplier * sizing.LINE_BYTES_PER_TASK
        )

    return set_input_size


def test_input_sizing_handles_special_characters_in_paths(spark, tmp_path, tasks):
    data_dir = write_inputs(tmp_path / "100% of é+ orders", order_lines=LINES)
    lines = read_input(spark, data_dir, "order_lines")
    bytes_per_task = get_order_lines_size(data_dir) // tasks
    repartitioned = repartition_by_size(
        lines, "product_code", bytes_per_task=bytes_per_task
    )
    assert get_fixed_task_counts(repartitioned) == [
        math.ceil(get_order_lines_size(data_dir) / bytes_per_task)
    ]


def test_monthly_store_read_partitions_scale_with_layer_size(
    table, out, monkeypatch, tasks
):
    store = demand.MonthlyStore(out, max_layers=8)
    lines = table("order_lines", LINES)
    for batch_id in ("first", "second"):
        store.merge(monthly_net_units(lines), batch_id)
    stored_bytes = sum(
        file.stat().st_size for file in Path(out.path).rglob("*.parquet")
    )
    monkeypatch.setattr(demand, "SUM_BYTES_PER_TASK", stored_bytes // tasks)
    assert get_fixed_task_counts(store.read()) == [
        math.ceil(stored_bytes / (stored_bytes // tasks))
    ]
    assert_rows(store.read(), to_sorted_tuples(monthly_demand(lines.union(lines))))


def test_feature_refresh_partitions_scale_with_history_size(
    table, out, monkeypatch, tasks
):
    store = demand.FeatureStore(out, buckets=1)
    lines = table("order_lines", LINES)
    task_counts = []

    def series_features_spy(monthly):
        task_counts.extend(get_fixed_task_counts(monthly))
        return series_features(monthly)

    bytes_per_task = 1000 // tasks
    monkeypatch.setattr(demand, "SUM_BYTES_PER_TASK", bytes_per_task)
    monkeypatch.setattr(demand, "series_features", series_features_spy)
    store.merge(monthly_net_units(lines), "first")
    files = Path(store.history.commits.root.path).rglob("*.parquet")
    assert task_counts == [
        math.ceil(sum(file.stat().st_size for file in files) / bytes_per_task)
    ]
    assert_rows(store.read(), to_sorted_tuples(series_features(monthly_demand(lines))))


@pytest.mark.parametrize(
    "job",
    [
        classes.class_limit_sensitivity,
        classes.class_migration,
        classes.class_mix,
        classes.demand_classes,
    ],
)
def test_classification_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch, tasks, job
):
    data_dir = write_inputs(tmp_path, order_lines=LINES)
    expected = to_sorted_tuples(job(spark, data_dir))
    bytes_per_task = get_order_lines_size(data_dir) // tasks
    monkeypatch.setattr(
        "shelfcast.operators.classification.LINE_BYTES_PER_TASK", bytes_per_task
    )
    monkeypatch.setattr(classes, "publish", lambda df, _: df)
    report = job(spark, data_dir)
    assert set(get_fixed_task_counts(report)) == {
        math.ceil(get_order_lines_size(data_dir) / bytes_per_task)
    }
    assert_rows(report, expected)


@pytest.mark.parametrize(
    ("shares", "expected"),
    [(1, []), (199, [199]), (900, [200]), (1600, [200]), (8000, [1000])],
)
def test_order_line_aggregation_partitions_scale_with_input_size(
    table, enlarge, shares, expected
):
    enlarge(shares)
    assert (
        get_fixed_task_counts(monthly_net_units(table("order_lines", LINES)))
        == expected
    )


def test_single_series_is_aggregated_across_many_partitions(table, enlarge):
    enlarge(199)
    net_units = monthly_net_units(
        table("order_lines", make_series_lines("busy", [2] * 48) * 5)
    )
    assert net_units.select(spark_partition_id()).distinct().count() > 24
    assert_rows(net_units.select("demand"), [(10,)] * 48)
