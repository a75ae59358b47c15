"""Exact deduplication using an extendible hash index stored on shared storage.

1. Identical texts within a batch are combined into one *entry*, so a frequent text is shuffled
   only once per batch.
2. A *directory* maps the leading bits of a text's hash key to a bucket. It starts with one slot and
   doubles while any bucket exceeds its capacity in bytes; only the overfull buckets split.
3. Each task processes a range of buckets and writes their files. It chains entries with the same
   key and compares their bytes, so hash collisions never cause false duplicates.
4. Results are joined back to documents on the entry id, which is unique and so avoids join skew.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.columns import select_id_and_text, row_key
from shelfcast.llm.storage import scratch
from shelfcast.llm.tasks import Batches, map_batches, lengths_to_offsets, slice_batches
from shelfcast.runtime import checkpoint

# Cap the directory at 2**MAX_DEPTH slots, since it is collected and broadcast.
MAX_DEPTH = 22

# Splits allowed beyond what uniformly distributed data would need. After that a bucket overflows.
_EXTRA_SPLITS = 3

# Tasks process whole buckets, so with only one or two each, some would get twice the work.
_MIN_BUCKETS_PER_TASK = 2

# Matches any whitespace run except a single space, which is already normalised.
_WHITESPACE_RUN_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_ENTRY_SCHEMA = (
    "key long, content binary, first_id long, copies long, row_keys array<array<long>>"
)
_BUCKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "key": pa.int64(),
        "entry": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "holds_kept": pa.bool_(),
        "content": pa.binary(),
    }
)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space and return the UTF-8 bytes."""
    return regexp_replace(text, _WHITESPACE_RUN_PATTERN, " ").cast("binary")


def find_exact_duplicates(
    docs_df: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = 64 * 1024 * 1024,
    key_of: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for
    each input row. Texts are duplicates if their normalised bytes match, and the row with the
    smallest id is kept. If ``index_dir`` is given, it must be a new folder and the index is
    persisted there. Each task holds one bucket's distinct texts in memory, up to roughly
    ``bucket_bytes``.

    Null and empty texts form one group. Texts are compared without truncation. Exactly one row per
    group is kept, even among identical rows; a null id is kept only if its group has no other id.
    Other columns are ignored, and empty input produces empty output.
    """
    spark = docs_df.sparkSession
    content = normalise_whitespace(col("text")).alias("content")
    normalised_df = select_id_and_text(docs_df).select("doc_id", row_key(), content)
    combined_df = map_batches(
        normalised_df.withColumn("key", key_of(col("content"))),
        _combine_duplicates,
        _ENTRY_SCHEMA,
    )
    entry_cols = {
        "entry": monotonically_increasing_id(),
        "text_sha256": sha2("content", 256),
    }
    with scratch(spark) as scratch_dir:
        entries_df = scratch_dir.store(combined_df.withColumns(entry_cols), "entries")
        index = HashIndex(spark, index_dir or (scratch_dir / "index").path, key_of)
        index.build(entries_df, bucket_bytes)
        members_df = (
            entries_df.select("entry", "text_sha256", "row_keys")
            .join(index.rows(), "entry")
            .select("*", posexplode("row_keys").alias("place", "row_key"))
        )
        return checkpoint(
            members_df.select(
                col("row_key")[0].alias("doc_id"),
                "keep_id",
                "group_size",
                (col("holds_kept") & (col("place") == 0)).alias("kept"),
                "text_sha256",
                "row_key",
            )
        )


@dataclass(frozen=True)
class Directory:
    """Extendible hash directory storing the bucket's local depth per ``depth``-bit key prefix."""

    local_depths: np.ndarray

    @classmethod
    def grown(cls, slot_sizes: np.ndarray, capacity: float) -> "Directory":
        """Build a directory by splitting overfull buckets, given slot sizes at maximum depth."""
        directory = cls(np.zeros(1, np.int64))
        while (n_slots := len(directory.local_depths)) < len(slot_sizes):
            is_deepest = directory.local_depths == directory.depth
            is_overfull = is_deepest & (
                slot_sizes.reshape(n_slots, -1).sum(axis=1) > capacity
            )
            if not is_overfull.any():
                break
            directory = cls(np.repeat(directory.local_depths + is_overfull, 2))
        return directory

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits that select a slot."""
        return len(self.local_depths).bit_length() - 1

    def buckets(self) -> np.ndarray:
        """Return each slot's bucket id, in key order. Adjacent slots share an unsplit bucket."""
        slots_per_bucket = 1 << (self.depth - self.local_depths)
        return (
            np.cumsum(
                np.arange(len(slots_per_bucket)) % slots_per_bucket == 0, dtype=np.int32
            )
            - 1
        )


@dataclass(frozen=True)
class HashIndex:
    """On-disk index: ``directory``, plus ``buckets/bucket=<n>`` storing each distinct text once."""

    spark: SparkSession
    folder: str
    key_of: Callable[[Column], Column] = xxhash64

    def build(self, entries_df: DataFrame, bucket_bytes: int) -> None:
        """Write the directory, then partition the entries by bucket, deduplicate and write them."""
        n_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        directory = _build_directory(entries_df, bucket_bytes, n_tasks)
        buckets = directory.buckets()
        slots = pa.table({"slot": np.arange(len(buckets)), "bucket": buckets})
        self.spark.createDataFrame(slots).write.parquet(f"{self.folder}/directory")

        n_buckets = int(buckets[-1]) + 1
        n_partitions = min(n_tasks, n_buckets)
        partitioned_df = (
            entries_df.withColumn("slot", _directory_slot(col("key"), directory.depth))
            .join(broadcast(self._slots()), "slot")
            .select("bucket", "key", "content", "entry", "first_id", "copies")
            .repartitionById(
                n_partitions, (col("bucket") / n_buckets * n_partitions).cast("int")
            )
            .sortWithinPartitions("bucket")
        )
        buckets_df = map_batches(
            partitioned_df, _deduplicate_buckets, from_arrow_schema(_BUCKET_SCHEMA)
        )
        buckets_df.write.parquet(
            f"{self.folder}/buckets", partitionBy="bucket", compression="zstd"
        )

    def rows(self) -> DataFrame:
        """Return one row per entry. Only the entry with a group's kept document has ``content``."""
        reader = self.spark.read.schema(from_arrow_schema(_BUCKET_SCHEMA))
        return reader.parquet(f"{self.folder}/buckets")

    def look_up(self, text: str) -> DataFrame:
        """Return a text's ``keep_id`` and ``group_size`` if indexed, reading only one bucket."""
        content = normalise_whitespace(lit(text))
        slots_df = self._slots()
        slot = _directory_slot(self.key_of(content), slots_df.count().bit_length() - 1)
        bucket = slots_df.where(col("slot") == slot).head().bucket
        is_match = (col("bucket") == bucket) & (col("content") == content)
        return self.rows().where(is_match).select("keep_id", "group_size")

    def _slots(self) -> DataFrame:
        return self.spark.read.schema("slot long, bucket int").parquet(
            f"{self.folder}/directory"
        )


def _directory_slot(key: Column, depth: int) -> Column:
    # Shift twice, because a single shift by 64 bits is a no-op.
    return shiftrightunsigned(shiftrightunsigned(key, 1), 63 - depth)


def _build_directory(
    entries_df: DataFrame, bucket_bytes: int, n_tasks: int
) -> Directory:
    """Build the directory, counting each key once because duplicate texts are not stored."""
    sizes_df = checkpoint(
        entries_df.groupBy("key").agg(F.max(length("content")).alias("bytes"))
    )
    total_bytes = max(sizes_df.agg(F.sum("bytes")).head()[0] or 0, 1)
    capacity = min(
        bucket_bytes, math.ceil(total_bytes / (_MIN_BUCKETS_PER_TASK * n_tasks))
    )
    depth = min(MAX_DEPTH, math.ceil(math.log2(total_bytes / capacity)) + _EXTRA_SPLITS)
    bytes_by_slot = (
        sizes_df.groupBy(_directory_slot(col("key"), depth)).sum("bytes").toArrow()
    )
    slot_sizes = np.zeros(2**depth, np.int64)
    slot_sizes[bytes_by_slot[0].to_numpy()] = bytes_by_slot[1].to_numpy()
    return Directory.grown(slot_sizes, capacity)


def _combine_duplicates(batches: Batches) -> Batches:
    """Emit one entry per distinct text in each batch, with its rows sorted by id, nulls last."""
    for batch in slice_batches(batches, "content"):
        texts = batch["content"].dictionary_encode()
        sort_keys = pa.table({"text": texts.indices, "id": batch["doc_id"]})
        order = pc.sort_indices(sort_keys, [("text", "ascending"), ("id", "ascending")])
        counts = np.bincount(texts.indices.to_numpy())
        offsets = lengths_to_offsets(counts).astype(np.int32)
        first_indices = order.take(offsets[:-1])
        yield pa.record_batch(
            {
                "key": batch["key"].take(first_indices),
                "content": texts.dictionary,
                "first_id": batch["doc_id"].take(first_indices),
                "copies": counts,
                "row_keys": pa.ListArray.from_arrays(
                    offsets, batch["row_key"].take(order)
                ),
            }
        )


@dataclass
class _DuplicateGroup:
    """A hash chain node: one distinct text and the entries that contain it."""

    content: bytes
    kept_entry: int
    keep_id: int | None
    size: int = 0
    entries: list[int] = field(default_factory=list)

    def add(self, entry_id: int, first_id: int | None, n_copies: int) -> None:
        self.entries.append(entry_id)
        self.size += n_copies
        if first_id is not None and (self.keep_id is None or first_id < self.keep_id):
            self.kept_entry, self.keep_id = entry_id, first_id


def _deduplicate_buckets(batches: Batches) -> Batches:
    rows = (
        row
        for batch in slice_batches(batches, "content")
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for bucket, entries in groupby(rows, itemgetter(0)):
        bucket_rows = [
            (
                bucket,
                key,
                entry_id,
                group.keep_id,
                group.size,
                is_kept,
                group.content if is_kept else None,
            )
            for key, chain in _build_hash_chains(entries).items()
            for group in chain
            for entry_id in group.entries
            for is_kept in [entry_id == group.kept_entry]
        ]
        yield pa.record_batch(list(zip(*bucket_rows)), _BUCKET_SCHEMA)


def _build_hash_chains(entries: Iterable[tuple]) -> dict[int, list[_DuplicateGroup]]:
    chains: dict[int, list[_DuplicateGroup]] = defaultdict(list)
    for _, key, content, entry_id, first_id, n_copies in entries:
        group = next((node for node in chains[key] if node.content == content), None)
        if group is None:
            chains[key].append(group := _DuplicateGroup(content, entry_id, first_id))
        group.add(entry_id, first_id, n_copies)
    return chains
