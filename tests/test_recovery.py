"""Test that results are unchanged after losing all data stored on executors."""

import threading

import pytest

from shelfcast.operators.boosting import TrainingSet, TreeParams
from shelfcast.plans import stages
from tests.helpers import assert_same_table


def drop_cached_blocks(spark) -> int:
    """Evict all cached RDD blocks without unpersisting and return the number of affected RDDs."""
    java_context = spark.sparkContext._jsc
    cached_rdd_ids = [info.id() for info in java_context.sc().getRDDStorageInfo()]
    for rdd_id in cached_rdd_ids:
        java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)
    return len(cached_rdd_ids)


def drop_shuffle_output(spark) -> None:
    """Unregister all shuffle map outputs to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_fit_is_deterministic_under_repeated_cache_eviction(spark, small_dir):
    features = stages.load_model_selection_features(spark, small_dir).checkpoint()
    training_set = TrainingSet(features)
    params = TreeParams(rounds=12, row_fraction=0.7)
    reference_model = training_set.fit(params)

    stop_event = threading.Event()
    eviction_counts = []

    def evict_cache_periodically():
        while not stop_event.wait(0.3):
            eviction_counts.append(drop_cached_blocks(spark))

    eviction_thread = threading.Thread(target=evict_cache_periodically)
    eviction_thread.start()
    try:
        recovered_model = training_set.fit(params)
    finally:
        stop_event.set()
        eviction_thread.join()
    assert any(eviction_counts)
    assert_same_table(
        recovered_model.forecast(features), reference_model.forecast(features)
    )
