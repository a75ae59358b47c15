"""Language identification by mean-pooling the per-byte predictions of a recurrent network.

The network is small enough to train on the driver, using a fixed-size sample. Executors then run
inference on every byte of every text, in a single scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    substring,
)

from shelfcast.config import SEED
from shelfcast.llm.byte_gru import ByteGru, Windows, train
from shelfcast.llm.columns import text_or_empty, unit_hash
from shelfcast.llm.tasks import ship_package, to_bytes
from shelfcast.operators.lookup import Lookup

UNDETERMINED = "und"

_LETTER = r"\p{L}"

# Large enough to amortise NumPy's per-call overhead, and small enough to fit in the CPU cache.
_INFERENCE_BATCH_WINDOWS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are unset if there was no labelled data."""

    languages: tuple[str, ...] = ()
    network: ByteGru | None = None

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and its ``score``, the mean probability over all bytes.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        is untrained. Texts are never truncated. Ties are broken alphabetically by language.
        """
        ship_package(SparkSession.active())

        def predict_batch(texts: pa.Array) -> pa.Array:
            return self._guess(texts)

        return arrow_udf(predict_batch, "lang_pred string, score double")(
            text_or_empty(text)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over bytes. Nulls are not allowed."""
        data, offsets = to_bytes(texts)
        windows = Windows.over(data, offsets)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows.text), _INFERENCE_BATCH_WINDOWS):
            batch_slice = slice(start, start + _INFERENCE_BATCH_WINDOWS)
            window_sums = self.network.label(windows.symbols(batch_slice)).sum(axis=1)
            np.add.at(prob_sums, windows.text[batch_slice], window_sums.T)
        return prob_sums / np.maximum(np.diff(offsets), 1)[:, None]

    def _guess(self, texts: pa.Array) -> pa.StructArray:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs = self.probabilities(texts)[has_letter]
            class_ids[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            ).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 4000,
    excerpt_chars: int = 2000,
    hidden_units: int = 16,
    steps: int = 300,
    seed: int = SEED,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows that have no label or no letters.

    Collects at most ``sample_size`` rows, balanced across languages, and takes up to
    ``excerpt_chars`` characters from a random offset in each. Sampling hashes only the text, so row
    order and other columns have no effect, and a duplicated text is sampled at most once.
    """
    lang = col("lang").cast("string").alias("lang")
    texts_df = labelled_df.select(lang, text_or_empty().alias("text")).filter(
        isnotnull("lang")
    )
    lang_counts = Lookup(texts_df.groupBy("lang").count(), ["lang"])

    # Hash times row count approximates the rank within a language, so the lowest are balanced.
    rank = unit_hash(lit(seed), "text") * col("count")
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    start = (unit_hash("text", lit(seed)) * max_offset).cast("int") + 1
    sample = (
        lang_counts.join(texts_df)
        .filter((rank < sample_size) & col("text").rlike(_LETTER))
        .select(
            rank.alias("rank"),
            "lang",
            substring("text", start, excerpt_chars).alias("text"),
        )
        .distinct()
        .orderBy("rank", "lang")
        .limit(sample_size)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel()
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = Windows.over(*to_bytes(sample["text"].combine_chunks()))
    return LanguageModel(
        tuple(languages), train(windows, class_ids, hidden_units, steps, seed)
    )


def filter_by_language(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a language in the model.

    The default is below 0.5 to retain texts that quote another language at length.
    """
    prediction = model.predict(col("text"))
    return docs_df.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )
