"""Tests for near-duplicate detection against a brute-force comparison of full shingle sets."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import Banding, compute_shingle_sets
from shelfcast.llm.near_dedup import find_near_duplicates
from shelfcast.llm.storage import Workspace, scratch
from shelfcast.operators.lookup import BROADCAST_CONFIG_KEY
from tests.helpers import assert_rows, get_sample_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)


def get_shingles(text):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_pairwise_dedup(texts: dict, threshold_pct: int):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        > 0
        and 100 * (overlap := len(left & right))
        >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    labels = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each stored intermediate table, keyed by name."""
    original_store, row_counts = Workspace.store, {}

    def store_and_count(workspace, df, name):
        stored = original_store(workspace, df, name)
        row_counts[name] = stored.count()
        return stored

    monkeypatch.setattr(Workspace, "store", store_and_count)
    return row_counts


def test_hashed_shingles_preserve_set_sizes_and_overlaps():
    rng = random.Random(1)
    fragments = ["a ", "A\n", "b  ", "É\t", "é ", "a\u00a0"]
    texts = ["", " ", *("".join(rng.choices(fragments, k=i % 40)) for i in range(120))]
    hashes, offsets = compute_shingle_sets(pa.array(texts), 5)
    shingle_sets = [
        (set(hashes[a:b]), get_shingles(t))
        for (a, b), t in zip(pairwise(offsets), texts)
    ]
    assert np.diff(offsets).tolist() == [len(expected) for _, expected in shingle_sets]
    assert all(
        len(a[0] & b[0]) == len(a[1] & b[1]) for a, b in combinations(shingle_sets, 2)
    )


def test_lsh_miss_rate_matches_formula():
    banding, num_pairs = Banding(halves=6), 3000
    hashes = np.random.default_rng(1).integers(0, 2**64, (num_pairs, 100), np.uint64)
    left_keys, right_keys = (
        banding.half_keys(subset.ravel(), 85 * np.arange(num_pairs))
        for subset in (hashes[:, :85], hashes[:, 15:])
    )
    observed_miss_rate = np.mean((left_keys == right_keys).sum(axis=1) < 2)
    assert observed_miss_rate == pytest.approx(banding.miss_rate(0.7), abs=0.03)
    assert Banding.reaching(0.85) == Banding(halves=18)


@pytest.mark.parametrize(
    "block_shingles, broadcast_bytes", [(250_000, 10**8), (8000, 0)]
)
def test_sparse_clusters_and_chains_match_brute_force(
    spark, configure, block_shingles, broadcast_bytes
):
    texts = [
        apply_random_edits(generate_text(150, i % 2), 2 + i % 3, i) for i in range(300)
    ]
    texts += [generate_text(200, 7)]
    for step in range(40):
        texts.append(apply_random_edits(texts[-1], 3, step))
    texts += [
        f"{generate_text(100, 8)} {generate_text(2 + i % 25, 100 + i)}"
        for i in range(60)
    ]
    random.Random(2).shuffle(texts)
    expected = reference_pairwise_dedup(dict(enumerate(texts)), 85)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 300

    configure({BROADCAST_CONFIG_KEY: broadcast_bytes})
    actual = find_near_duplicates(
        make_documents(spark, texts), 85, block_shingles=block_shingles
    )
    assert_rows(actual.drop("row_key"), expected)


def test_large_cluster_and_shared_passage_avoid_pairwise_comparison(spark, stored_rows):
    duplicate_texts = [f"{generate_text(100, 1)} {i}" for i in range(1500)]
    shared_prefix_texts = [
        f"{generate_text(100, 2)} {generate_text(30, 10 + i)}" for i in range(1500)
    ]
    actual = find_near_duplicates(
        make_documents(spark, duplicate_texts + shared_prefix_texts), 85
    )
    expected = [(i, 0 if i < 1500 else i) for i in range(3000)]
    assert_rows(actual.select("doc_id", "component_id"), expected)
    assert stored_rows["sets"] > 2900 and stored_rows["meetings"] == 0


def test_handles_edge_cases_exact_threshold_and_empty_input(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        *EDGE_CASE_ROWS,
        (9, EDGE_CASE_ROWS[5][1] + " more"),
        (10, "ONE "),
        (11, "one two"),
    ]
    rows += [
        (20, " ".join(words)),
        (21, " ".join(words[:89])),
        (22, " ".join(words[16:])),
    ]
    actual = find_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows)), 85
    )
    retained_ids = [1, 2, 3, 4, 5, 6, 7, 7, 8, 8, None, -9, 11, 20, 22]
    duplicate_rows = [(None, 7, False), (9, 6, False), (10, 4, False), (21, 20, False)]
    expected = [(doc_id, doc_id, True) for doc_id in retained_ids] + duplicate_rows
    assert_rows(actual.select("doc_id", "component_id", "kept"), expected)
    shingle_counts = [(doc_id, len(get_shingles(text))) for doc_id, text, *_ in rows]
    assert_rows(actual.select("doc_id", "n_shingles"), shingle_counts)
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_connected_components_of_long_chain_and_random_graph(spark, stored_rows):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(1000, 1060)]
    edges += [tuple(rng.sample(range(300), 2)) for _ in range(160)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_with_self_loop = spark.createDataFrame([*edges, (999, 999)], "a long, b long")
    with scratch(spark) as workspace:
        assert_rows(
            connected_components(edges_with_self_loop, workspace), expected.items()
        )
    assert len(stored_rows) <= 8


def test_report_matches_brute_force_on_sample_corpus(spark):
    data_dir = get_sample_dir("sf0.01")
    expected = reference_pairwise_dedup(
        {row["doc_id"]: row["text"] for row in read_sample_rows(data_dir)}, 85
    )
    assert_rows(queries.near_duplicates(spark, data_dir), expected)
