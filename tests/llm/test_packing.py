"""Tests for sequence packing against a reference that packs one piece at a time."""

import math
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast.llm import queries
from shelfcast.llm.columns import file_row_order
from shelfcast.llm.packing import (
    PackingPlan,
    assemble_sequences,
    pack_documents,
    pack_in_order,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_packed_lengths(lengths, capacity):
    """Pack pieces one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if seq_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            seq_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if feasible := [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]:
            seq_lengths[seq_lengths.index(max(feasible))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def get_contiguous_lengths(placements):
    """Return the sorted sequence lengths, asserting that pieces are contiguous from offset 0."""
    seq_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    return sorted(seq_lengths.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=150))
def test_histogram_plan_matches_sequential_packing(lengths):
    plan = PackingPlan(Counter(lengths), 30)
    placements = []
    ranks = defaultdict(list)
    for (
        length,
        first_rank,
        num_pieces,
        first_sequence,
        per_sequence,
        offset,
    ) in plan.placements:
        ranks[length] += range(first_rank, first_rank + num_pieces)
        placements += [
            (
                first_sequence + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for i in range(num_pieces)
        ]
    assert ranks == {length: list(range(n)) for length, n in Counter(lengths).items()}
    assert get_contiguous_lengths(placements) == reference_packed_lengths(lengths, 30)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**9 + 7919 * length**2 % 10**8 for length in range(1, 1024)}
    assert len(PackingPlan(histogram, 1024).placements) < 10_000


@pytest.mark.parametrize("order", [None, "source"])
def test_splits_and_packs_edge_cases_without_data_loss(spark, order):
    pack = partial(pack_in_order, order=col(order)) if order else pack_documents
    rows = [*EDGE_CASE_ROWS, (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)]
    pieces = pack(
        with_conflicting_columns(make_documents(spark, rows)), capacity=64
    ).collect()
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, piece, start, end - start, ids[start:end].tobytes())
            for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert Counter((*piece[:4], bytes(piece.ids)) for piece in pieces) == Counter(
        expected
    )
    seq_lengths = get_contiguous_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert seq_lengths == reference_packed_lengths(
        [piece.length for piece in pieces], 64
    )
    assert pack(make_documents(spark, [])).isEmpty()


def test_assembles_sequences_in_order_with_skewed_lengths(spark):
    texts = ["the same text"] * 3000 + [generate_text(i % 9, i) for i in range(300)]
    sequences = assemble_sequences(
        pack_documents(make_documents(spark, texts), capacity=64)
    ).collect()
    for ids, doc_ids, lengths in (row[1:] for row in sequences):
        expected = [
            token
            for doc_id in doc_ids
            for token in [*reference_token_ids(texts[doc_id]), 2]
        ]
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert sum(lengths) == len(expected) <= 64
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(len(texts))
    )


def test_ordered_packing_follows_sort_key_without_extra_sequences(spark):
    lengths = np.random.default_rng(1).integers(1, 17, 8000).tolist()
    docs = make_documents(spark, [" a" * (length - 1) for length in lengths])
    pieces = pack_in_order(docs, -col("doc_id"), capacity=16).collect()
    seq_lengths = get_contiguous_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert len(seq_lengths) == PackingPlan(Counter(lengths), 16).sequences
    assert {piece.sequence_id for piece in pieces} == set(range(len(seq_lengths)))
    position_errors = [
        1 - piece.doc_id / len(lengths) - piece.sequence_id / len(seq_lengths)
        for piece in pieces
    ]
    assert np.abs(position_errors).max() < 0.1


def test_preserves_row_order_across_uneven_files_and_splits(spark, tmp_path, configure):
    for file_index, ids in enumerate([range(0, 20), range(20, 900), range(900, 1000)]):
        table = pa.table(
            {"doc_id": [-doc_id for doc_id in ids], "text": [" a" * 7] * len(ids)}
        )
        pq.write_table(
            table, tmp_path / f"part-{file_index}.parquet", row_group_size=50
        )
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    pieces = pack_in_order(
        spark.read.parquet(str(tmp_path)), file_row_order(), capacity=4
    )
    actual = pieces.orderBy("sequence_id").select("doc_id", "piece").collect()
    assert actual == [(-doc_id, piece) for doc_id in range(1000) for piece in (0, 1)]


def test_sequence_count_is_near_lower_bound_on_sample_corpus(spark, small_dir):
    pieces = queries.packed_sequences(spark, small_dir).collect()
    seq_lengths = get_contiguous_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert sum(seq_lengths) == sum(
        len(reference_token_ids(row["text"])) + 1 for row in read_sample_rows(small_dir)
    )
    assert max(seq_lengths) == 1024 and len(seq_lengths) <= 1.03 * math.ceil(
        sum(seq_lengths) / 1024
    )
