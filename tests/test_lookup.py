"""Test that broadcast and salted lookup joins return the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, repeat, spark_partition_id, when

from shelfcast.operators.lookup import BROADCAST_CONFIG_KEY, Lookup
from tests.helpers import assert_same_table, get_physical_plan

NO_BROADCAST = {
    BROADCAST_CONFIG_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return skewed rows: half are duplicates with join key 0 and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id"))
    return spark.range(0, 40_000, numPartitions=64).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(20_000).select(col("id").alias("key"), F.hex("id").alias("name"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"])
def test_lookup_join_matches_plain_join(configure, skewed, names, settings, how):
    configure(settings)
    joined = Lookup(names, ["key"]).join(skewed, how)
    assert ("Broadcast" in get_physical_plan(joined)) == (not settings)
    expected = skewed.join(names, "key", how)
    assert_same_table(
        joined.groupBy(joined.columns).count(),
        expected.groupBy(expected.columns).count(),
    )


def test_salting_distributes_hot_and_null_keys_across_partitions(
    configure, skewed, names
):
    configure(NO_BROADCAST)
    joined = Lookup(names, ["key"]).join(skewed, "left")
    max_partition_rows = (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).head()[0]
    )
    assert max_partition_rows < 0.25 * 40_000


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure({BROADCAST_CONFIG_KEY: "10000"})
    codes = spark.range(10).select(col("id").cast("string").alias("code"))
    assert Lookup(codes, ["code"]).is_small
    assert not Lookup(
        codes.select(repeat("code", 2000).alias("code")), ["code"]
    ).is_small


def test_salting_replicates_lookup_rows_only_for_hot_keys(spark):
    skewed_df = spark.range(9000).select(greatest("id", lit(2999)).alias("key"))
    lookup = Lookup(skewed_df.distinct(), ["key"], share=0)
    salt_counts = lookup.table.groupBy(lookup._salts_of_key(skewed_df)).count()
    assert not lookup.is_small
    assert sorted(salt_counts.collect()) == [(1, 6000), (22, 1)]
