"""Tests for per-word encoding and chunk splicing against full-text reference tokenization."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.encoding import Encoder, Vocabulary
from shelfcast.llm.token_counts import count_tokens, count_tokens_chunked
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    library,
    reference_token_ids,
    read_sample_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2028",
    "\u0085",
    "'",
    "'re",
    "'ll",
    "s",
    "the",
]
TEXT_FRAGMENTS += [
    "é",
    "!!",
    "日本",
    "😀",
    "123",
    "e\u0301",
    "<|endoftext|>",
    "<|endof",
    "|>",
    "a" * 30,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=120
).map("".join)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def named_encoder(request):
    definition = Vocabulary.load(get_tokenizer_path(request.param)).definition
    return request.param, Encoder(definition, remembered_words=50)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_encoder_matches_reference_tokenizer(named_encoder, texts):
    name, encoder = named_encoder
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=7
    )
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [[*reference_token_ids(text, name), 7] for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True)
@given(text=TEXT_STRATEGY, chunk=st.integers(1, 60), overlap=st.integers(1, 40))
def test_chunked_count_matches_full_text_count(name, text, chunk, overlap):
    num_tokens, _, _ = count_tokens_chunked(library(name), text * 3, chunk, overlap)
    assert num_tokens == len(reference_token_ids(text * 3, name))


@pytest.mark.parametrize("run", ["a", " ", "7", "日"])
def test_widens_overlap_when_no_boundary_is_found(run):
    text = "some words first " * 10 + run * 3000 + " and some words after" * 400
    num_tokens, num_splices, num_widenings = count_tokens_chunked(
        library(), text, 200, 32
    )
    assert num_tokens == len(reference_token_ids(text))
    assert num_splices > 1 and num_widenings > 1


def test_handles_edge_cases_and_empty_input(spark):
    counts = count_tokens(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (i, len((text or "").encode()), len(reference_token_ids(text)))
        for i, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(counts.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert_rows(counts.filter("n_splices > 10").select("doc_id"), [(6,)])
    assert count_tokens(make_documents(spark, [])).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The invalid UTF-8 byte is synthetic test data.
    malformed_docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_rows(
        count_tokens(malformed_docs).select("n_tokens"),
        [(len(reference_token_ids("a\ufffdb")),)],
    )


def test_report_flags_documents_exceeding_context_length(spark, small_dir):
    report = queries.token_counts(spark, small_dir)
    token_counts = {
        row["doc_id"]: len(reference_token_ids(row["text"]))
        for row in read_sample_rows(small_dir)
    }
    expected = [(doc_id, count, count > 1024) for doc_id, count in token_counts.items()]
    assert_rows(report.select("doc_id", "n_tokens", "over_limit"), expected)
    assert "Exchange" not in get_physical_plan(report)
