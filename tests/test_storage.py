"""Tests for atomic commits, the table types built on them and job output locations."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from shelfcast.runtime import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    run_concurrently,
    get_shared_folder,
)
from shelfcast.sources.folders import (
    CommitLog,
    to_safe_folder_name,
    resolve_output_folder,
)
from shelfcast.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from tests.helpers import assert_rows


def partition_by_tens():
    return (col("id") / 10).cast("int")


def test_failed_write_preserves_previous_snapshot(spark, out):
    table = SnapshotTable(out, spark.range(1).schema)
    assert_rows(table.read(), [])
    previous_snapshot = table.write(spark.range(2))
    with pytest.raises(Exception, match="broken on purpose"):
        table.write(
            spark.range(9).filter("id < 8 OR raise_error('broken on purpose') IS NULL")
        )
    assert_rows(table.read(), [(0,), (1,)])
    table.write(spark.range(5, 6))
    assert_rows(table.read(), [(5,)])
    assert_rows(previous_snapshot, [(0,), (1,)])


def test_partitioned_table_overwrites_appends_to_and_clears_partitions(spark, out):
    table = PartitionedTable(out, spark.range(1).schema, partition_by_tens())
    table.write(spark.range(0, 30, 10))
    table.write(spark.range(11, 12))
    assert_rows(table.read(), [(0,), (11,), (20,)])
    table.write(spark.range(12, 13), replacing={2})
    assert_rows(table.read(), [(0,), (11,), (12,)])
    assert_rows(table.read({0, 7}), [(0,)])


def test_append_table_skips_duplicate_batches_and_reads_by_partition(spark, out):
    table = AppendTable(out, spark.range(1).schema, partition_by_tens())
    for batch_id in ("first / odd name", "second", "first / odd name"):
        table.append(spark.range(9, 11), batch_id)
    assert_rows(table.read(), [(9,), (10,)] * 2)
    assert_rows(table.read({1}), [(10,), (10,)])
    assert spark.read.parquet(out.path).count() == 4


def test_conflicting_concurrent_commit_is_rejected(out):
    commit_log = CommitLog(out)
    with pytest.raises(FileExistsError), commit_log.begin() as slow_commit:
        slow_commit.folder.write_json("writer.json", "slow")
        with commit_log.begin() as fast_commit:
            fast_commit.folder.write_json("writer.json", "fast")
    assert [commit.folder.read_json("writer.json") for commit in commit_log.all()] == [
        "fast"
    ]


def test_folder_names_are_short_safe_and_distinct():
    raw_names = [
        "Whse_J",
        " Whse_J",
        "-Whse_J",
        "",
        "..",
        "a/b",
        "a*b",
        "x" * 5000,
        "x" * 5001,
    ]
    safe_names = [to_safe_folder_name(raw_name) for raw_name in raw_names]
    assert safe_names[0] == "Whse_J" and len(set(safe_names)) == len(raw_names)
    assert all(
        0 < len(name) < 120 and not set(name) & set("/*. ") for name in safe_names
    )


def test_run_outputs_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first.path != second.path and first.path.startswith(checkpoint_dir)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_steps_run_concurrently_preserve_result_order_and_inherit_local_properties(
    spark,
):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def make_step(name):
        return lambda: (barrier.wait() is not None, name, sc.getLocalProperty("team"))

    sc.setLocalProperty("team", "planning")
    results = run_concurrently(spark, [make_step("a"), make_step("b")])
    sc.setLocalProperty("team", None)
    assert results == [(True, "a", "planning"), (True, "b", "planning")]
