"""Extract the main text of web pages by finding the highest-scoring token span.

Words have positive scores and tags negative ones, which rewards prose and penalises menus and
layout markup. Weights depend on a token's kind and zone, and are fine-tuned on labelled pages.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfcast.llm.columns import text_or_empty, unit_hash
from shelfcast.llm.markup import TokenKind, TokenizedPage, Zone, tokenize_page
from shelfcast.llm.tasks import Batches, map_batches, slice_batches

# Weights before training: one row per zone and one column per kind, relative to one plain word.
INITIAL_WEIGHTS = np.array(
    [
        [1.0, 0.1, -0.1, -1.0, -0.2, -1.0, -6.0],
        [0.1, 0.01, -0.01, -0.1, -0.02, -0.1, -50.0],
        [1.0, 1.0, -0.01, -0.01, -0.01, -0.01, -0.01],
        [0.5, 0.5, -0.005, -0.005, -0.005, -0.005, -0.005],
        [0.25, 0.025, -0.025, -0.25, -0.05, -0.25, -1.5],
        [0.05, 0.005, -0.005, -0.05, -0.01, -0.05, -0.3],
        [0.01, 0.001, -0.001, -0.01, -0.002, -0.01, -5.0],
        [0.01, 0.001, -1e-6, -1e-6, -1e-6, -1e-6, -1e-6],
        [1e-6, 1e-6, -1.0, -1.0, -1.0, -1.0, -1.0],
        [1e-6, 1e-6, -1e-6, -1e-6, -1e-6, -1e-6, -1e-6],
    ]
).ravel()

_IS_WORD = np.tile(np.arange(len(TokenKind)) <= TokenKind.LINK_WORD, len(Zone))
_MIN_WEIGHT = 1e-6

# Word counts are orders of magnitude larger than tag counts, so word weights use a smaller step.
_STEP_SIZES = np.where(_IS_WORD, 1e-4, 1.0)


def extract_main_text(
    pages_df: DataFrame, weights: np.ndarray = INITIAL_WEIGHTS
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, in a single scan.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Boilerplate inside the best span is removed. So are wrappers such as
    adverts, except the one contributing most to the span's score, its ancestors and its siblings
    with the same hints.

    Null, empty and boilerplate-only pages produce an empty string. Pages are never truncated. Ties
    go to the first span. Duplicate rows and rows with null ids or urls are preserved, other columns
    are ignored, and empty input produces empty output.
    """

    def extract(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = [
                extract_page_text(html, weights) for html in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_df = pages_df.select("page_id", "url", text_or_empty("html").alias("text"))
    return map_batches(html_df, extract, html_df.schema)


def extract_page_text(html: str, weights: np.ndarray = INITIAL_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    page = tokenize_page(html)
    scores = weights[page.features] * page.amounts
    return page.text(
        *_select_main_span(scores, np.array(page.wrapper_of, int), page.kin)
    )


def _select_main_span(
    scores: np.ndarray, wrapper_ids: np.ndarray, get_related: Callable[[int], set[int]]
) -> tuple[int, int, set[int]]:
    """Return the main span and its wrapper ids. Excluded words must not extend the span."""
    start, end = find_max_sum_span(scores)
    selected_ids = get_related(
        int(
            np.argmax(np.bincount(wrapper_ids[start:end], scores[start:end].clip(0), 1))
        )
    )
    return (
        *find_max_sum_span(
            scores * ((scores < 0) | np.isin(wrapper_ids, list(selected_ids)))
        ),
        selected_ids,
    )


def find_max_sum_span(scores: np.ndarray) -> tuple[int, int]:
    """Return the start and end of the maximum-sum subarray; empty if no score is positive."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    end = int(np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums)))
    return end - int(np.argmin(prefix_sums[end::-1])), end


def fit_weights(
    pages_df: DataFrame,
    main_text: Column | None = None,
    sample_size: int = 1000,
    epochs: int = 5,
) -> np.ndarray:
    """Fit weights on at most ``sample_size`` distinct pages, sampled by a hash of their ``html``.

    A page's label is its ``main_text``, in the same format as the extraction output. If that is
    null or omitted, the label is derived from the page's article markup, and pages without any are
    skipped. Each page is also added with its zones masked, to train the weights for pages without
    such markup. If no pages are labelled, the initial weights are returned.
    """
    label = lit(None) if main_text is None else main_text
    sample_hash = unit_hash("html")
    sample_df = (
        pages_df.select(
            text_or_empty("html").alias("html"), label.cast("string").alias("label")
        )
        .filter(sample_hash * pages_df.count() < 2 * sample_size)
        .distinct()
        .orderBy(sample_hash, "label")
        .limit(sample_size)
    )
    schema = "features array<long>, amounts array<long>, rivals array<long>, start long, end long"
    examples = []
    for row in map_batches(sample_df, _build_training_examples, schema).collect():
        features, counts, distractor_ids = map(
            np.array, (row.features, row.amounts, row.rivals)
        )
        examples.append((features, counts, distractor_ids, row.start, row.end))
        examples.append(
            (
                features % len(TokenKind),
                counts,
                np.zeros_like(distractor_ids),
                row.start,
                row.end,
            )
        )
    return _fit_passive_aggressive(INITIAL_WEIGHTS, examples * epochs)


def _build_training_examples(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        examples = []
        for html, label in zip(batch["html"].to_pylist(), batch["label"].to_pylist()):
            page = tokenize_page(html)
            if len(content_indices := _find_content_tokens(page, label)):
                # Map wrappers of the labelled text to 0 (no wrapper), so only distractors have ids.
                wrapper_ids = np.array(page.wrapper_of)
                distractor_ids = np.where(
                    np.isin(wrapper_ids, wrapper_ids[content_indices]), 0, wrapper_ids
                ).tolist()
                examples.append(
                    (
                        page.features,
                        page.amounts,
                        distractor_ids,
                        content_indices[0],
                        content_indices[-1] + 1,
                    )
                )
        if examples:
            column_names = ["features", "amounts", "rivals", "start", "end"]
            yield pa.record_batch(list(zip(*examples)), column_names)


def _find_content_tokens(page: TokenizedPage, label: str | None) -> np.ndarray:
    zones = np.array(page.features, int) // len(TokenKind)
    is_word = _IS_WORD[page.features]
    if label is None:
        return np.flatnonzero(is_word & (zones == Zone.ARTICLE))
    label_blocks = set(label.split("\n\n"))
    outermost_ids = np.array(
        [
            min((wrapper_id for wrapper_id, _ in block), default=0)
            for block in page.blocks
        ]
    )
    in_label = np.array(
        [
            page.block_text(i, [wrapper_id]) in label_blocks
            for i, wrapper_id in enumerate(outermost_ids)
        ]
    )
    is_candidate = (zones < Zone.FURNITURE) & (
        outermost_ids[page.block_of] == page.wrapper_of
    )
    return np.flatnonzero(is_word & is_candidate & in_label[page.block_of])


def _fit_passive_aggressive(weights: np.ndarray, examples: list[tuple]) -> np.ndarray:
    """Run averaged passive-aggressive training: correct each wrong span with a minimal update."""
    weight_sum = weights.copy()
    for features, counts, distractor_ids, *true_span in examples:
        *pred_span, (pred_wrapper_id,) = _select_main_span(
            weights[features] * counts, distractor_ids, lambda x: {x}
        )
        is_tag = ~_IS_WORD[features]
        true_counts, pred_counts = (
            np.bincount(
                features[span],
                (counts * (is_tag | (distractor_ids == wrapper_id)))[span],
                len(weights),
            )
            for span, wrapper_id in (
                (slice(*true_span), 0),
                (slice(*pred_span), pred_wrapper_id),
            )
        )
        if (difference := true_counts - pred_counts).any():
            direction = _STEP_SIZES * difference
            updated = weights + direction * (1 - weights @ difference) / (
                direction @ difference
            )
            signs = np.where(_IS_WORD, 1, -1)
            weights = signs * np.maximum(signs * updated, _MIN_WEIGHT)
        weight_sum += weights
    return weight_sum / (len(examples) + 1)
