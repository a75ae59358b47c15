"""Tests for curriculum-based source mixing."""

from collections import Counter

import pytest

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.mixing import expand_in_training_order, plan_mix
from tests.helpers import assert_rows, assert_same_table, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    run_corpus_sql,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)


def make_schedules(spark, weights_by_source):
    return spark.createDataFrame(
        weights_by_source.items(), "source string, weights array<double>"
    )


def make_corpus(spark, doc_counts, num_words=10):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents(
        spark,
        [
            (i, generate_text(num_words, i), "en", name)
            for i, name in enumerate(sources)
        ],
    )


def reference_capped_targets(sizes, weights):
    """Cap targets at 3x the source size and redistribute the excess until none exceeds its cap."""
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining * weights[source] / uncapped_weight for source in sizes
        } | capped
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_redistributes_excess_from_capped_sources(spark):
    docs = make_corpus(spark, {"B": 100, "a": 2, "é": 15, "😀": 30, None: 1, "": 8})
    weights = {"": 1, "B": 2, "a": 3, "é": 1, "😀": 2, None: 3}
    sizes = {"B": 1000, "a": 20, "é": 150, "😀": 300, None: 10, "": 80}
    plan = plan_mix(docs, queries.rotating_schedules(docs))
    actual = plan.select("document.source", "target").distinct()
    assert_rows(actual, reference_capped_targets(sizes, weights).items())


def test_mix_follows_schedules_throughout_training(spark):
    weights = {"falls": [2.0, 0.0], "stays": [1.0], "late": [0.0, 0.0, 4.0]}
    cdfs = {
        "falls": lambda t: 2 * t - t * t,
        "stays": lambda t: t,
        "late": lambda t: 4 * max(t - 0.5, 0) ** 2,
    }
    docs = make_corpus(spark, {"falls": 600, "stays": 200, "late": 100})
    ordered = expand_in_training_order(plan_mix(docs, make_schedules(spark, weights)))
    rows = ordered.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert "rangepartitioning(position" in get_physical_plan(ordered)
    for progress in (0.1, 0.3, 0.5, 0.6, 0.8, 1.0):
        counts = Counter(
            row.document.source for row in rows if row.position <= progress
        )
        assert all(
            abs(counts[source] - 300 * cdfs[source](progress)) <= 0.51
            for source in cdfs
        )

    passes = [row.copy for row in rows if row.document.source == "late"]
    assert passes == [0] * 100 + [1] * 100 + [2] * 100


def test_sampling_depends_on_seed_but_not_partitioning(spark, configure):
    docs = make_corpus(spark, {"a": 300, "b": 60})
    schedules = make_schedules(spark, {"a": [1.0], "b": [1.0]})

    def collect_positions(df, **options):
        plan = plan_mix(df, schedules, **options)
        return sorted(plan.select("document.doc_id", "positions").collect())

    baseline = collect_positions(docs)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_positions(docs.repartition(7))
        == baseline
        != collect_positions(docs, seed=1)
    )


def test_excludes_unscheduled_sources_and_rejects_negative_weights(spark):
    docs = make_corpus(spark, {"a": 5, "b": 50, "c": 5})
    plan = plan_mix(docs, make_schedules(spark, {"a": [1.0], "c": [0.0]}), max_passes=2)
    assert_rows(
        expand_in_training_order(plan).groupBy("document.source").count(), [("a", 10)]
    )
    with pytest.raises(Exception, match="zero or more"):
        plan_mix(docs, make_schedules(spark, {"a": [1.0, -1.0]}))


def test_handles_edge_cases_and_empty_input(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    plan = plan_mix(docs, queries.rotating_schedules(docs))
    assert_same_table(plan.select("document.*"), docs)
    for row in plan.collect():
        assert row.size == len(split_words(row.document.text))
        assert (
            len(row.positions) == (3 if row.size else 0) or row.document.source == "b"
        )

    for rows in ([], [(1, "", "en", "a")]):
        docs = make_documents(spark, rows)
        plan = plan_mix(docs, queries.rotating_schedules(docs))
        assert_rows(plan.select("target", "positions"), [(0.0, [])] * len(rows))


def test_report_meets_source_targets_within_half_a_document(spark, small_dir):
    report = queries.source_mix(spark, small_dir)
    sizes = run_corpus_sql(queries_sql.SOURCE_SIZES, small_dir)
    assert_same_table(report.select(sizes.column_names), sizes)

    source_by_id = {r["doc_id"]: r["source"] for r in read_sample_rows(small_dir)}
    rows = report.collect()
    totals = {source_by_id[row.doc_id]: row.source_size for row in rows}
    targets = reference_capped_targets(
        totals, {name: i % 3 + 1 for i, name in enumerate(sorted(totals))}
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if source_by_id[row.doc_id] == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 3 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
