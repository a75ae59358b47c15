"""Quality filtering: remove per-host boilerplate lines and reject documents with too little left.

The first pass hashes normalised lines and computes their document frequency per host. Joining each
document's hashes to the frequent ones identifies the lines to remove, so row size does not grow
with host size. The second pass computes text metrics and joins them to that result. Both joins are
broadcast when small and salted otherwise; texts are shuffled only if the caller uses the cleaned
text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    col,
    collect_set,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from shelfcast.llm.columns import select_id_and_text, bind_once
from shelfcast.llm.tasks import (
    Batches,
    map_batches,
    dictionary_encode_words,
    lengths_to_offsets,
    slice_batches,
)
from shelfcast.operators.lookup import Lookup
from shelfcast.runtime import checkpoint

_SYMBOLS = b"#*$%&|<>"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_WINDOW_WORDS = 3

# Three lookups are in memory at once, and narrow rows take several times their size in a hash table.
_LOOKUP_SHARE = 1 / 32

_LINE_SCHEMA = "host long, document binary, line array<long>, words array<int>"
_METRICS_SCHEMA = """
    doc_id long, host long, document binary, text string, n_words long, word_chars long,
    n_repeat_words long, n_symbols long, n_dup_lines long
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than ``line_documents`` documents from one host,
    regardless of host size. Set ``line_share`` to keep lines that appear in at most that fraction
    of the host's documents.
    """

    line_documents: int = 5
    line_share: float = 0.0
    min_share_left: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


DEFAULT_THRESHOLDS = QualityThresholds()


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Remove boilerplate lines and evaluate each document against the quality rules.

    Returns ``doc_id``, text metrics, ``clean_text``, ``base_failed`` and ``kept`` per input row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an
    earlier line), ``n_repeat_words`` (words in a repeated trigram), ``n_removed_lines`` and
    ``n_removed_words``. A text fails the base rules if it is too short or too repetitive. It is
    kept if it passes them and meets both ``min_words`` and ``min_share_left`` after line removal.

    Line matching ignores case, spacing and digit values; blank lines are never removed. Identical
    texts count as one document, so duplicates do not turn each other's lines into boilerplate, and
    each still gets an output row. A null host is treated like any other host. A null or empty text
    has no words and fails. Long texts are not truncated. Null ids pass through, extra columns are
    ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs, xxhash64(host).alias("host"))
    texts = texts.withColumn("document", unhex(substring(sha2("text", 256), 1, 32)))
    boilerplate = Lookup(
        _find_boilerplate_lines(texts, thresholds), ["host", "document"], _LOOKUP_SHARE
    )
    line_indices = col("places")
    cleaned = (
        boilerplate.join(
            map_batches(texts, _compute_text_metrics, _METRICS_SCHEMA),
            "left",
            keys=texts,
        )
        .withColumns(
            {
                "n_removed_lines": zeroifnull(array_size(line_indices)).cast("long"),
                "n_removed_words": zeroifnull("words"),
                "clean_text": _remove_lines(col("text"), line_indices),
            }
        )
        .drop("host", "document", "text", "places", "words")
    )
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    n_remaining = n_words - col("n_removed_words")
    too_few_remaining = (n_remaining < thresholds.min_words) | (
        n_remaining < thresholds.min_share_left * n_words
    )
    return cleaned.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~too_few_remaining}
    )


def _find_boilerplate_lines(
    texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Find the boilerplate lines for each ``host`` and ``document`` that has any.

    ``places`` holds the line indices and ``words`` their total word count.
    """
    line_hashes = checkpoint(
        map_batches(texts.select("host", "document", "text"), _hash_lines, _LINE_SCHEMA)
    )
    exploded = posexplode(arrays_zip("line", "words")).alias("place", "entry")
    lines = line_hashes.select("host", "document", exploded).select(
        "host", "document", "place", "entry.*"
    )
    total_words = aggregate("found.words", lit(0).cast("long"), lambda acc, x: acc + x)
    return (
        Lookup(
            _find_frequent_lines(line_hashes, thresholds),
            ["host", "line"],
            _LOOKUP_SHARE,
        )
        .join(lines.filter(isnotnull("line")), "left_semi")
        .groupBy("host", "document")
        .agg(collect_set(struct("place", "words")).alias("found"))
        .select(
            "host",
            "document",
            col("found.place").alias("places"),
            total_words.alias("words"),
        )
    )


def _find_frequent_lines(
    line_hashes: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``host`` and ``line`` pairs whose document frequency exceeds the thresholds."""
    # Append a null sentinel line to every document, so its count is the host's document count.
    doc_counts = checkpoint(
        line_hashes.withColumn(
            "line", explode(array_append("line", lit(None).cast("long")))
        )
        .groupBy("host", "line")
        .agg(count_distinct("document").alias("documents"))
        .filter(col("documents") > thresholds.line_documents)
    )
    host_sizes = doc_counts.filter(isnull("line")).select(
        "host", col("documents").alias("host_size")
    )
    return (
        Lookup(host_sizes, ["host"], _LOOKUP_SHARE)
        .join(doc_counts.filter(isnotnull("line")))
        .filter(col("documents") > thresholds.line_share * col("host_size"))
        .select("host", "line")
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_indices.isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )


def _hash_lines(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        hashes, word_counts = zip(
            *map(_get_line_hashes_and_word_counts, batch["text"].to_pylist())
        )
        yield (
            batch.drop_columns("text")
            .append_column("line", pa.array(hashes, pa.list_(pa.int64())))
            .append_column("words", pa.array(word_counts, pa.list_(pa.int32())))
        )


def _get_line_hashes_and_word_counts(text: str) -> tuple[list[int | None], list[int]]:
    """Return the hash and word count of each normalised line. Blank lines have a null hash."""
    hashes, word_counts = [], []
    for line in text.lower().encode().translate(_DIGITS_TO_ZERO).split(b"\n"):
        words = line.split()
        hashes.append(xxh3_64_intdigest(b" ".join(words)) - 2**63 if words else None)
        word_counts.append(len(words))
    return hashes, word_counts


def _compute_text_metrics(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        encoded_texts = batch["text"].cast(pa.binary()).to_pylist()
        yield pa.record_batch(
            {
                **{
                    name: batch[name] for name in ("doc_id", "host", "document", "text")
                },
                **_compute_word_metrics(batch["text"]),
                "n_symbols": [
                    len(text) - len(text.translate(None, _SYMBOLS))
                    for text in encoded_texts
                ],
                "n_dup_lines": list(map(_count_duplicate_lines, encoded_texts)),
            }
        )


def _count_duplicate_lines(text: bytes) -> int:
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    return len(non_blank_lines) - len(set(non_blank_lines))


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = dictionary_encode_words(texts)
    word_ids = words.indices.to_numpy()
    n_words = np.diff(offsets)
    doc_index = np.repeat(np.arange(len(texts)), n_words)

    # Dictionary-encode n-grams word by word, starting from the document index, so ids cannot collide.
    ngram_starts = np.flatnonzero(
        doc_index[: 1 - _WINDOW_WORDS] == doc_index[_WINDOW_WORDS - 1 :]
    )
    ngram_ids = doc_index[ngram_starts]
    for step in range(_WINDOW_WORDS):
        prefix_keys = pa.array(
            ngram_ids * len(words.dictionary) + word_ids[ngram_starts + step]
        )
        ngram_ids = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeat_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_WINDOW_WORDS)] = True

    word_lengths = pc.utf8_length(words.dictionary.view(pa.large_string())).to_numpy()[
        word_ids
    ]
    return {
        "n_words": n_words,
        "word_chars": np.diff(lengths_to_offsets(word_lengths)[offsets]),
        "n_repeat_words": np.diff(lengths_to_offsets(is_repeated)[offsets]),
    }
