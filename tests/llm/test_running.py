"""Tests that corpus reports and lookups recover from losing cached blocks and shuffle output."""

import pytest
from pyspark import StorageLevel
from shelfcast.llm import queries
from shelfcast.llm.storage import scratch
from tests.helpers import assert_same_table
from tests.test_recovery import drop_cached_blocks, drop_shuffle_output


@pytest.mark.parametrize(
    "job",
    [
        queries.token_records,
        queries.exact_duplicates,
        queries.packed_sequences,
        queries.source_mix,
    ],
    ids=lambda job: job.__name__,
)
def test_report_is_recomputed_from_shared_storage(spark, small_dir, job):
    report = job(spark, small_dir)
    expected = report.toArrow()
    drop_cached_blocks(spark)
    drop_shuffle_output(spark)
    assert_same_table(report, expected)


@pytest.mark.parametrize("share", [1.0, 0.0], ids=["broadcast", "salted"])
def test_lookup_survives_cache_loss_and_is_unpersisted_by_next_store(spark, share):
    with scratch(spark) as workspace:
        df = workspace.store(spark.range(100).selectExpr("id", "id % 3 AS key"), "rows")
        counts = workspace.lookup(df.groupBy("key").count(), "key", share=share)
        assert counts.is_small == bool(share)
        assert counts.table.storageLevel != StorageLevel.NONE
        drop_cached_blocks(spark)
        drop_shuffle_output(spark)
        joined = workspace.store(counts.join(df), "joined")
        expected = {row_id: 33 if row_id % 3 else 34 for row_id in range(100)}
        assert sorted(joined.select("id", "count").collect()) == sorted(
            expected.items()
        )
        assert counts.table.storageLevel == StorageLevel.NONE
