"""Test that streaming matches batch results regardless of batching, arrival order or restarts."""

import os

import pyarrow.parquet as pq
import pytest

from shelfcast.operators.cleaning import malformed_lines, monthly_net_units
from shelfcast.stores.demand import FeatureStore, MonthlyStore
from shelfcast.streaming import orders
from shelfcast.streaming.monitoring_sql import LIVE_MONITOR
from shelfcast.streaming.orders_sql import SERIES_FEATURES
from tests.helpers import (
    assert_rows,
    month,
    make_series_lines,
)


def test_month_partition_is_compacted_only_when_max_layers_is_exceeded(table, out):
    store, total = MonthlyStore(out, max_layers=2), 0
    for batch_id, quantity in enumerate([5, -7, 3, 4, 1]):
        lines = table("order_lines", make_series_lines("a", [quantity]))
        store.merge(monthly_net_units(lines), str(batch_id))
        total += quantity
        assert_rows(
            store.read().select("month_start", "demand"),
            [(month(0), total)][: total > 0],
        )
        assert len(store.read().inputFiles()) == batch_id % 2 + 1


def test_incremental_merge_writes_only_affected_series(spark, table, out):
    store = FeatureStore(out, buckets=2, max_layers=2)
    initial_lines = [
        line
        for n in range(3000)
        for line in make_series_lines(f"p{n}", [n + 1, 3 * n + 2, 7])
    ]
    store.merge(monthly_net_units(table("order_lines", initial_lines)), "history")
    base_layer = store.versions.commits.latest().name

    batches = [
        make_series_lines("p0", [-1, -2, -7]),
        *[make_series_lines("p1", [None, None, 1])] * 3,
    ]
    for batch_id, lines in enumerate(batches):
        store.merge(monthly_net_units(table("order_lines", lines)), str(batch_id))
        for store_table in (store.versions, store.history):
            written = store_table.commits.latest().folder.read_parquet(
                store_table.schema
            )
            assert {row.product_code for row in written.collect()} <= {"p0", "p1"}
            assert all(
                layers[0] == base_layer and len(layers) <= 2
                for layers in store_table.layers().values()
            )

    latest_features = FeatureStore(out, buckets=99).read()
    assert latest_features.count() == 2999
    assert_rows(
        latest_features.filter("product_code IN ('p0', 'p1')").select("demand_lag1"),
        [(10,)],
    )
