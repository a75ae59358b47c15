"""Word shingling and MinHash LSH tables keyed by pairs of half keys.

Each table key of eight minhashes combines two half keys of four. Every pair of the m half keys
defines a table, giving m(m - 1) / 2 tables from 4m minhashes, roughly the square root of the number
that independent bands would need.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, posexplode, size, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfcast.config import SEED
from shelfcast.llm.tasks import (
    Batches,
    map_batches,
    dictionary_encode_words,
    lengths_to_offsets,
    slice_batches,
)

# Small slices keep the shingles in the CPU cache while each minhash is computed.
_SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: the number of half keys per set and of minhashes per half key."""

    halves: int
    half_rows: int = 4

    @classmethod
    def reaching(cls, similarity: float, max_miss_rate: float = 5e-5) -> "Banding":
        """Return the smallest banding that stays within ``max_miss_rate`` at this similarity."""
        return next(
            b for b in map(cls, count(2)) if b.miss_rate(similarity) <= max_miss_rate
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets share no table key (fewer than two half keys)."""
        match_prob = similarity**self.half_rows
        return (1 - match_prob) ** (self.halves - 1) * (
            1 - match_prob + self.halves * match_prob
        )

    def half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one row of half keys per set. Sets begin at ``starts`` and must be non-empty."""
        permutations, mixers = _generate_odd_numbers(2, self.halves, self.half_rows)
        keys = np.zeros((self.halves, len(starts)), np.uint64)
        permuted = np.empty_like(shingles)
        for half, row in np.ndindex(permutations.shape):
            np.multiply(shingles, permutations[half, row], out=permuted)
            keys[half] += np.minimum.reduceat(permuted, starts) * mixers[half, row]
        return keys.T


def with_sketches(df: DataFrame, shingle_size: int, banding: Banding) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a shingle set ``digest`` and ``halves`` (half keys)."""

    def compute_sketches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
            sizes = np.diff(offsets)
            digests = [
                xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
            ]
            half_keys = banding.half_keys(shingles, offsets[:-1][sizes > 0]).ravel()
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(sizes))
                .append_column("digest", pa.array(digests))
                .append_column(
                    "halves",
                    _to_list_array(
                        half_keys, banding.halves * lengths_to_offsets(sizes > 0)
                    ),
                )
            )

    schema = StructType(df.drop("text").schema.fields).add("n_shingles", LongType())
    schema = schema.add("digest", BinaryType()).add("halves", ArrayType(LongType()))
    return map_batches(df, compute_sketches, schema)


def with_shingles(df: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with its full set of ``shingles``, as 64-bit hashes."""

    def compute_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
            shingle_sets = _to_list_array(
                *compute_shingle_sets(batch["text"], shingle_size)
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    schema = StructType(df.drop("text").schema.fields).add(
        "shingles", ArrayType(LongType())
    )
    return map_batches(df, compute_shingles, schema)


def with_table_keys(df: DataFrame) -> DataFrame:
    """Explode ``halves`` into one row per pair of half keys, hashed into an LSH table ``key``."""
    remaining_halves = F.slice("halves", col("place") + 2, size("halves"))
    return (
        df.select("*", posexplode("halves").alias("place", "first_half"))
        .withColumn("second_half", explode(remaining_halves))
        .select(
            *df.drop("halves").columns,
            xxhash64("first_half", "second_half").alias("key"),
        )
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, plus per-text offsets.

    ASCII letters are lowercased. A text shorter than ``shingle_size`` words forms a single shingle.
    """
    words, offsets = dictionary_encode_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)

    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    text_starts = lengths_to_offsets(n_words + shingle_size - 1)
    offsets = lengths_to_offsets(counts)
    starts = np.arange(offsets[-1]) + np.repeat((text_starts - offsets)[:-1], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for i, multiplier in enumerate(_generate_odd_numbers(shingle_size)):
        shingles += padded[starts + i]
        shingles *= multiplier
        shingles ^= shingles >> 29

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def _generate_odd_numbers(*shape: int) -> np.ndarray:
    numbers = [
        xxh3_64_intdigest(f"{shape}{idx}".encode(), SEED) | 1
        for idx in np.ndindex(shape)
    ]
    return np.array(numbers, np.uint64).reshape(shape)


def _to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
