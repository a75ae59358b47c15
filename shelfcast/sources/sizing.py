"""Repartitioning that scales the partition count with input size to keep task sizes bounded."""

import math

from pyspark.sql import DataFrame

from shelfcast.sources.folders import Folder

# Parquet bytes that yield about 250,000 monthly rows, for order lines and stored aggregates.
LINE_BYTES_PER_TASK = 4 * 1024 * 1024
SUM_BYTES_PER_TASK = 1024 * 1024

# Maximum number of files sampled to estimate a table's size. Does not affect results.
_MAX_SAMPLED_FILES = 64

# Spark's default bypass merge threshold: up to this many partitions, shuffle rows are streamed
# to disk instead of being buffered in memory.
_STREAMED_PARTITIONS = 200
# Maximum multiple of the target task size allowed in order to stay within that threshold.
_STRETCH = 8


def repartition_by_size(df: DataFrame, *key: str, bytes_per_task: int) -> DataFrame:
    """Repartition ``df`` by key, with one partition per ``bytes_per_task`` of its input files.

    By default, Spark caps the task count at the session's shuffle partition count and coalesces
    partitions by compressed size. A high-cardinality aggregation then holds far too many rows in
    one hash table. For inputs that need at most one task per core, Spark still picks the count.
    """
    num_partitions = math.ceil(_input_bytes(df) / bytes_per_task)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*key)
    return df.repartition(num_partitions, *key)


def repartition_scan_by_size(
    df: DataFrame, *key: str, bytes_per_task: int
) -> DataFrame:
    """Repartition a file scan before aggregating by key. See ``repartition_by_size``.

    A scan task reads a whole file split, which is too large to aggregate or buffer for a shuffle,
    so its rows are streamed to smaller partitions. Small inputs are returned unchanged.
    """
    num_partitions = math.ceil(_input_bytes(df) / bytes_per_task)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    min_partitions = math.ceil(num_partitions / _STRETCH)
    return df.repartition(
        max(min(num_partitions, _STREAMED_PARTITIONS), min_partitions), *key
    )


def _input_bytes(df: DataFrame) -> float:
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    sampled_bytes = sum(
        Folder.at_address(df.sparkSession, file).size() for file in sampled_files
    )
    return sampled_bytes * len(files) / len(sampled_files)
