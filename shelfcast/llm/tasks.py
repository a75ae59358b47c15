"""Utilities for running Arrow code in Spark tasks on size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import pairwise
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.storage import Workspace

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use roughly 10x the memory of the input text.
SLICE_BYTES = 8 * 1024 * 1024

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package in case executors lack it."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Spark keeps idle workers alive, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(sizes, max_bytes):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges whose total size is at most ``limit``, plus one row."""
    return find_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)


def find_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split non-null texts into a flat dictionary-encoded word array and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).cast(pa.large_binary())
    return (
        words.dictionary_encode(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per Spark context."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
        workspace = Workspace(spark)
        workspace.write_bytes(f"{workspace.name}.zip", zip_buffer.getvalue())
        context.addPyFile((workspace / f"{workspace.name}.zip").address)
        _shipped_contexts.add(context)


def _add_sources(archive: zipfile.ZipFile, directory, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
