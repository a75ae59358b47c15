"""Skew-aware joins against a lookup table with one row per join key."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from shelfcast.operators.reshape import with_share
from shelfcast.runtime import checkpoint

BROADCAST_CONFIG_KEY = "spark.shelfcast.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Only keys above this share of the rows are salted, so there are fewer than 1 / HOT_KEY_SHARE.
HOT_KEY_SHARE = 0.001

# Salts are allocated to hot keys in proportion to their row counts. Using several salts per task
# evens out hash collisions, and the cap limits replication of lookup rows.
_SALTS_PER_TASK = 8
_MAX_SALTS = 4096

_SALT = "_salt"


class Lookup:
    """A lookup table with one row per key, materialised and sized once for reuse across joins.

    If its estimated size is within the broadcast limit, it is broadcast to avoid a shuffle.
    Otherwise a salted shuffle join spreads each hot key across tasks. A job that holds several
    lookups at once gives each a ``share`` of the limit. The table is checkpointed to avoid
    recomputation, unless ``keep`` supplies a different persistence function.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[str],
        share: float = 1.0,
        keep: Callable[[DataFrame], DataFrame] = checkpoint,
    ):
        self.key = list(key)
        self.table = keep(table)
        max_bytes = int(
            table.sparkSession.conf.get(
                BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        size_bytes = self.table.agg(F.sum(_estimate_row_bytes(table))).head()[0] or 0
        self.is_small = size_bytes <= share * max_bytes

    def join(
        self, df: DataFrame, how: str = "inner", keys: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` (left side) to the lookup table: inner, left, left_semi or left_anti.

        If ``df`` is expensive to compute, pass a cheaper DataFrame with the same join keys as
        ``keys`` to use for hot key detection.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.key, how)

        num_salts = self._salts_of_key(df if keys is None else keys)
        # Hashing the partition ID spreads even identical rows and, unlike rand(), is stable on retry.
        salt = pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
        salted = df.withColumn(_SALT, when(num_salts > 1, salt).otherwise(0))
        replicated = self.table.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.key, _SALT], how).drop(_SALT)

    def _salts_of_key(self, df: DataFrame) -> Column:
        """Return the number of salt buckets per key, based on exact key counts in ``df``."""
        key_hash = xxhash64(*self.key)
        key_shares = with_share(df.groupBy(key_hash).count(), "count")
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total_salts = min(_SALTS_PER_TASK * shuffle_partitions, _MAX_SALTS)
        hot_keys = key_shares.filter(
            col("share") > max(HOT_KEY_SHARE, 1 / total_salts)
        ).collect()
        map_entries = ", ".join(
            f"{key}L, {math.ceil(share * total_salts)}" for key, _, share in hot_keys
        )
        num_salts = expr(f"map({map_entries})").cast("map<long, int>")[key_hash]
        return when(
            key_hash.isin([key for key, _, _ in hot_keys]), num_salts
        ).otherwise(1)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate in-memory row size: a word per field, a null bitmap word and variable-length data.

    Variable-length data covers strings, binary values and numeric arrays.
    """
    size_bytes = lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            size_bytes += 8 * coalesce(array_size(field.name), lit(0)).cast("long")
    return size_bytes
