"""Encode text with a ``tokenizers`` file, producing exactly the same token ids as that library.

Most words in a corpus are repeats. When the tokenizer is guaranteed not to look across the
whitespace after a word, each distinct word is tokenized once and then served from a cache.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfcast.llm.tasks import from_bytes, lengths_to_offsets, to_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_WORD_CACHE_SIZE = 800_000
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents, serialized with tasks so that executors do not need the file."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        return cls(Path(path).read_text(encoding="utf-8"))

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose word cache is reused across tasks."""
        return _get_cached_encoder(self.definition)


class Encoder:
    """Encodes whole texts with no added special tokens, truncation or padding."""

    def __init__(self, definition: str, remembered_words: int = _WORD_CACHE_SIZE):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._limit = remembered_words
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        if self._token_bytes is None:
            ids, offsets = self._through_library(texts)
        else:
            ids, offsets = self._word_by_word(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _through_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        id_lists = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        ]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        is_split = _find_safe_split_points(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)

        # Cached words come first to keep their indices; new words are appended to the dictionary.
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, from_bytes(data, splits)]
        ).dictionary_encode()
        self._words, word_indices = encoded.dictionary, encoded.indices[num_cached:]
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._new_ids(self._words[num_cached:])]
        )
        ids = self._word_ids.take(word_indices)
        self._note_uses(word_indices.to_numpy())
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, text_offsets)],
        )

    def _new_ids(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, concatenating them only at safe split points."""
        data, word_offsets = to_bytes(words)
        is_batch_start = ~_find_safe_split_points(data)[word_offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._through_library(from_bytes(data, word_offsets[is_batch_start]))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _note_uses(self, word_indices: np.ndarray) -> None:
        """Update usage counts. On overflow, evict the least used words down to half capacity."""
        counts = np.bincount(word_indices, minlength=len(self._words))
        counts[: len(self._uses)] += self._uses
        self._uses = counts
        if len(counts) > self._limit:
            keep_idx = np.sort(np.argsort(-counts, kind="stable")[: self._limit // 2])
            self._words, self._word_ids = self._words.take(
                keep_idx
            ), self._word_ids.take(keep_idx)
            self._uses = counts[keep_idx]


@lru_cache(maxsize=2)
def _get_cached_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a known non-whitespace character.

    No match of the byte-level pre-tokenizer regex spans such a pair, and it has no lookbehind.
    Only printable ASCII and U+00C0 to U+07FF count as known non-whitespace. A missed split point
    only affects performance.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:] = (data > 0x20) & (data < 0x7F)
    is_split[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split[:-1] &= (data == 0x20) | (data == 0x0A)
    is_split[-1] = False
    return is_split


def _token_bytes(spec: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if this is not a plain byte-level BPE."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_plain_bpe = (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token["rstrip"] or set(token["content"]) & set(" \n")
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    byte_lengths = np.zeros(max(length_by_id) + 1, np.int64)
    byte_lengths[list(length_by_id)] = list(length_by_id.values())
    return byte_lengths
