"""Exact token counts, with large documents encoded in overlapping chunks and spliced.

Encoding with offsets uses roughly 100x the text's size in memory, so a large text is never passed
to the tokenizer in one call. Adjacent chunks are spliced at a position in their overlap where both
encodings start a new word (a pre-tokenizer segment). This boundary is stable because:

* The left encoding is exact from its previous splice onward, except for its trailing characters,
  where the chunk may have truncated a word or special token. Those characters are never used, so
  the position is also a word boundary in the full text.
* The pre-tokenizer has no lookbehind and merges never cross words, so the right encoding is exact
  from a true word boundary onward, regardless of where its chunk starts.

If the overlap has no such boundary (e.g. inside a very long word), it is doubled until it does.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcast.llm.columns import select_id_and_text
from shelfcast.llm.encoding import Vocabulary
from shelfcast.llm.tasks import Batches, map_batches, slice_batches

_SCHEMA = "doc_id long, n_bytes long, n_tokens long, n_splices long, n_widenings long"

# Maximum lookahead of the split pattern: the length of a contraction such as 're.
_LOOK_AHEAD = 3


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_splices`` and ``n_widenings`` per row.

    Counts match encoding the full text without added special tokens, regardless of chunk size.
    Runs in a single scan with no shuffle. Null text counts as zero bytes and zero tokens. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    vocabulary = Vocabulary.load(tokenizer_path)

    def count_batch_tokens(batches: Batches) -> Batches:
        encoder = vocabulary.encoder()
        for batch in slice_batches(batches):
            texts = batch["text"]
            needs_chunking = (
                pc.utf8_length(texts).to_numpy() > chunk_chars + overlap_chars
            )
            counts = np.zeros((3, len(texts)), np.int64)
            counts[0, ~needs_chunking] = np.diff(
                encoder.encode(texts.filter(~needs_chunking))[1]
            )
            for row in np.flatnonzero(needs_chunking):
                text = texts[row].as_py()
                counts[:, row] = count_tokens_chunked(
                    encoder.tokenizer, text, chunk_chars, overlap_chars
                )
            yield pa.record_batch(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), *counts],
                ["doc_id", "n_bytes", "n_tokens", "n_splices", "n_widenings"],
            )

    return map_batches(select_id_and_text(docs), count_batch_tokens, _SCHEMA)


def count_tokens_chunked(
    tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int
) -> tuple[int, int, int]:
    """Encode one text in chunks and return the number of tokens, splices and overlap widenings."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = _LOOK_AHEAD + max(
        (len(token.content) for token in added_tokens), default=0
    )
    n_tokens = n_splices = n_widenings = 0

    # ``left`` is exact from index ``first_token`` onward; the next chunk starts at ``boundary``.
    boundary = chunk_chars
    overlap = overlap_chars
    first_token = 0
    left = _Chunk.encode(tokenizer, text, 0, boundary + overlap)
    while left.end < len(text):
        next_boundary = max(boundary + chunk_chars, left.end)
        right = _Chunk.encode(tokenizer, text, boundary, next_boundary + overlap_chars)
        splice = left.splice_with(right, margin)
        if splice is None:
            overlap = 2 * overlap
            n_widenings = n_widenings + 1
            left = _Chunk.encode(tokenizer, text, left.start, boundary + overlap)
        else:
            n_tokens = n_tokens + splice[0] - first_token
            n_splices = n_splices + 1
            left = right
            boundary = next_boundary
            overlap = overlap_chars
            first_token = splice[1]
    return n_tokens + left.n_tokens - first_token, n_splices, n_widenings


@dataclass(frozen=True)
class _Chunk:
    """An encoded text span, with the character offset and token index of each word but the first."""

    start: int
    end: int
    n_tokens: int
    word_places: np.ndarray
    word_tokens: np.ndarray

    @classmethod
    def encode(cls, tokenizer: Tokenizer, text: str, start: int, end: int) -> "_Chunk":
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        offsets = encoding.offsets
        word_tokens = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        word_offsets = np.array([offsets[i][0] for i in word_tokens.tolist()], np.int64)
        return cls(start, end, len(offsets), start + word_offsets, word_tokens)

    def splice_with(self, right: "_Chunk", margin: int) -> tuple[int, int] | None:
        """Return each chunk's token index at their first stable shared boundary, or ``None``."""
        shared_offsets, left_indices, right_indices = np.intersect1d(
            self.word_places, right.word_places, return_indices=True
        )
        if not len(shared_offsets) or shared_offsets[0] > self.end - margin:
            return None
        return int(self.word_tokens[left_indices[0]]), int(
            right.word_tokens[right_indices[0]]
        )
