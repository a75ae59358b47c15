"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.helpers import assert_rows, assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [4, 5, 6, 7, 7, 8, 8, None, None, -9]),
        ("exact_dedup", [1, 3, 4, 5, 6, 7, 8, 8, None, -9]),
        ("near_dedup", [1, 2, 3, 4, 5, 6, 7, 8, 8, None, -9]),
    ],
)
def test_filter_stage_returns_expected_edge_case_rows_unchanged(spark, name, kept):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    result = STAGES[name](spark, docs, "")
    assert result.dtypes == docs.dtypes and result.exceptAll(docs).isEmpty()
    assert_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept])


def test_mixes_edge_case_rows_and_packs_every_copy(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    mixed = STAGES["source_mix"](spark, docs, "")
    rows = mixed.collect()
    assert mixed.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    copy_counts = Counter(row.doc_id for row in rows)
    assert [copy_counts[doc_id] for doc_id in (1, 2, 3, 4, 7, 8)] == [0, 0, 0, 3, 6, 6]
    total_tokens = STAGES["packing"](spark, mixed, "").groupBy().sum("length")
    assert_rows(
        total_tokens, [(sum(len(reference_token_ids(row.text)) + 1 for row in rows),)]
    )


def test_packing_preserves_curriculum_order(spark, tmp_path):
    rows = [
        (i, generate_text(40 + i % 7, i), "en", "abbccc"[i % 6]) for i in range(6000)
    ]
    STAGES["source_mix"](spark, make_documents(spark, rows), "").write.parquet(
        f"{tmp_path}/mixed"
    )
    packed = STAGES["packing"](spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    sources = [
        rows[piece.doc_id][3] for piece in packed.orderBy("sequence_id").collect()
    ]
    first, _, last = np.array_split(np.array(sources), 3)
    # Mean source weights over the first and last thirds of training; each set sums to 6.
    for segment, weights in (
        (first, [4 / 3, 7 / 3, 7 / 3]),
        (last, [2 / 3, 5 / 3, 11 / 3]),
    ):
        proportions = [(segment == source).mean() for source in "abc"]
        assert proportions == pytest.approx(np.array(weights) / 6, abs=0.02)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_interrupted_run_resumes_and_applies_every_stage(
    spark, small_dir, out, stop_before_commit
):
    with stop_before_commit("", after=3):
        corpus_pipeline.run(spark, small_dir, out.path)
    assert not (out / "source_mix").exists()
    committed_files = (out / "near_dedup").names()
    pieces = corpus_pipeline.run(spark, small_dir, out.path)
    assert (out / "near_dedup").names() == committed_files

    lang_filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row.doc_id for row in spark.read.parquet((out / name).path).collect()]
        for name in list(STAGES)[:4]
    )
    assert len(lang_filtered_ids) >= 0.98 * len(read_sample_rows(small_dir))
    assert (
        set(lang_filtered_ids)
        > set(exact_dedup_ids)
        > set(near_dedup_ids)
        > set(mixed_ids)
    )
    assert 1 < max(Counter(mixed_ids).values()) <= 3
    assert_rows(
        pieces.filter("piece = 0").select("doc_id"), [(doc_id,) for doc_id in mixed_ids]
    )
    assert_same_table(corpus_pipeline.run(spark, small_dir, out.path), pieces)
