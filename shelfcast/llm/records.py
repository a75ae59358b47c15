"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A record set is a folder with this layout::

    data/part-<shard>-<attempt>.rec   the records, in ascending doc_id order across the shards
    index/                            Parquet: the shard, offset and size of every record
    shards/                           Parquet: file and token offset of every shard; written last

All numbers are little-endian::

    record    u64 length | u32 masked CRC-32 of length | payload | u32 masked CRC-32 of payload
    payload   i64 doc_id | u8 doc_id presence flag | u8 bytes per token id (2 or 4) | token ids

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one
attempt. Files orphaned by a lost executor are therefore never read, and no rename is needed.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from shelfcast.llm.columns import select_id_and_text
from shelfcast.llm.encoding import Vocabulary
from shelfcast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    lengths_to_offsets,
    find_runs,
    slice_batches,
    split_ranges_by_size,
)
from shelfcast.sources.folders import Folder

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")

# Added to the rotated CRC so that checksums embedded in the data do not weaken it.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = """
    doc_id long, shard long, file string, offset long, size long, n_tokens long, start_in_shard long
"""
_SHARD_SCHEMA = (
    "shard long, file string, n_records long, n_tokens long, shard_start long"
)


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 0
) -> None:
    """Tokenize each text, append ``end_id`` and write it as one record in a new record set.

    ``folder`` must be accessible to both Spark and PyArrow from every executor. Texts are
    range-partitioned in a single shuffle, and each partition becomes a shard.

    A null text is treated as empty, so its record contains only the end id. Long texts are never
    split. Null ids sort first, and rows with duplicate ids each get a record, ordered by text hash.
    Extra columns are ignored. Empty input produces a valid, empty record set.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(tokenizer_path)
    data_uri = _get_data_uri(spark, folder)

    def write_shard(batches: Batches) -> Batches:
        sliced_batches = slice_batches(batches)
        if (first_batch := next(sliced_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"part-{shard_id:06d}-{uuid.uuid4().hex}.rec"
        fs, data_path = FileSystem.from_uri(data_uri)
        fs.create_dir(data_path)
        bytes_written = tokens_written = 0
        with fs.open_output_stream(f"{data_path}/{file_name}") as stream:
            for batch in chain([first_batch], sliced_batches):
                token_ids, token_offsets = vocabulary.encoder().encode(
                    batch["text"], end_id
                )
                doc_spans = zip(
                    batch["doc_id"].to_pylist(), pairwise(token_offsets.tolist())
                )
                frames = [
                    frame_record(_serialize(doc_id, token_ids[lo:hi]))
                    for doc_id, (lo, hi) in doc_spans
                ]
                stream.write(b"".join(frames))
                byte_offsets = bytes_written + lengths_to_offsets(
                    list(map(len, frames))
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": pa.repeat(shard_id, len(batch)),
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": byte_offsets[:-1],
                        "size": np.diff(byte_offsets),
                        "n_tokens": np.diff(token_offsets),
                        "start_in_shard": tokens_written + token_offsets[:-1],
                    }
                )
                bytes_written, tokens_written = (
                    byte_offsets[-1],
                    tokens_written + token_offsets[-1],
                )

    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_docs, write_shard, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    # An unpartitioned window is safe here because there is only one row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    (
        read_index(spark, folder)
        .groupBy("shard", "file")
        .agg(count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn("shard_start", cumulative_tokens - col("n_tokens"))
        .write.parquet(f"{folder}/shards")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the offset index of a record set."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read every record as ``doc_id``, ``start`` and ``ids`` (unsigned 32-bit integers).

    ``start`` is the number of tokens in all preceding records. Records are returned in file order,
    or in a reproducible random order if ``shuffle_seed`` is set. Only the index is shuffled; tasks
    then seek to their records. A corrupt record raises ``CorruptRecord``.
    """
    data_uri = _get_data_uri(spark, folder)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    locations = (
        read_index(spark, folder)
        .join(shards.select("shard", "shard_start"), "shard")
        .select("file", "offset", "size", start)
    )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for lo, hi in split_ranges_by_size(batch["size"].to_numpy(), SLICE_BYTES):
                index_batch = batch.slice(lo, hi - lo)
                records = dict(_fetch_records(data_uri, index_batch))
                doc_ids, token_ids = zip(
                    *(
                        _deserialize(unframe_record(records[i]))
                        for i in range(len(index_batch))
                    )
                )
                yield pa.record_batch(
                    [
                        pa.array(doc_ids, pa.int64()),
                        index_batch["start"],
                        pa.array(token_ids, pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    # Index rows are far smaller than their records, so their size must not set the partition count.
    n_partitions = max(1, shards.count())
    sorted_locations = locations.repartitionByRange(
        n_partitions, sort_key
    ).sortWithinPartitions(sort_key)
    return map_batches(
        sorted_locations, read_partition, "doc_id long, start long, ids binary"
    )


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with a length prefix and checksums of both the length and the payload."""
    length_bytes = _LENGTH.pack(len(payload))
    return b"".join(
        [
            length_bytes,
            _masked_checksum(length_bytes),
            payload,
            _masked_checksum(payload),
        ]
    )


def unframe_record(record: bytes) -> bytes:
    """Validate a record's length and both checksums, and return its payload."""
    header_size = _LENGTH.size + _CHECKSUM.size
    length_bytes = record[: _LENGTH.size]
    payload = record[header_size : -_CHECKSUM.size]
    if record[_LENGTH.size : header_size] != _masked_checksum(length_bytes):
        raise CorruptRecord("The length of a record does not match its checksum.")
    if _LENGTH.unpack(length_bytes)[0] != len(payload):
        raise CorruptRecord("A record is not as long as it says.")
    if record[-_CHECKSUM.size :] != _masked_checksum(payload):
        raise CorruptRecord("The payload of a record does not match its checksum.")
    return payload


def _masked_checksum(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _serialize(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    byte_width = 2 if token_ids.max() < 2**16 else 4
    header = _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, byte_width)
    return header + token_ids.astype(f"<u{byte_width}").tobytes()


def _deserialize(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, byte_width = _PAYLOAD_HEADER.unpack_from(payload)
    token_ids = np.frombuffer(payload, f"<u{byte_width}", offset=_PAYLOAD_HEADER.size)
    return doc_id if has_id else None, token_ids.astype("<u4").tobytes()


def _fetch_records(
    data_uri: str, index_batch: pa.RecordBatch
) -> Iterator[tuple[int, bytes]]:
    """Yield each row's position and record, opening each file once and coalescing adjacent reads."""
    fs, data_path = FileSystem.from_uri(data_uri)
    file_names = index_batch["file"].dictionary_encode()
    file_ids = file_names.indices.to_numpy()
    offsets = index_batch["offset"].to_numpy()
    sizes = index_batch["size"].to_numpy()
    read_order = np.lexsort([offsets, file_ids])
    for start, end in find_runs(file_ids[read_order]):
        file_rows = read_order[start:end]
        bytes_skipped = offsets[file_rows] - lengths_to_offsets(sizes[file_rows])[:-1]
        with fs.open_input_file(
            f"{data_path}/{file_names[file_rows[0]].as_py()}"
        ) as stream:
            for adjacent_rows in (
                file_rows[lo:hi] for lo, hi in find_runs(bytes_skipped)
            ):
                boundaries = lengths_to_offsets(sizes[adjacent_rows]).tolist()
                content = stream.read_at(boundaries[-1], offsets[adjacent_rows[0]])
                yield from zip(
                    adjacent_rows.tolist(),
                    (content[lo:hi] for lo, hi in pairwise(boundaries)),
                )


def _get_data_uri(spark: SparkSession, folder: str) -> str:
    # Hadoop and PyArrow use different URI schemes for S3.
    return (Folder(spark, folder) / "data").address.replace("s3a://", "s3://", 1)
