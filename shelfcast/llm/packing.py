"""Bin-pack documents into fixed-length sequences, splitting only those that exceed the capacity.

A sequence holds at most two pieces longer than a third of the capacity, so those are paired by
greedy matching. The smaller pieces are then placed using best-fit decreasing.

Pieces of equal length are interchangeable, so packing is solved once for the whole corpus on a
length histogram whose size depends only on the capacity. Each piece derives its slot from its rank
among pieces of the same length, and no space is wasted at partition boundaries. Equal-length pieces
can also swap slots at no cost, which allows sequences to follow a training order.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.llm.columns import select_id_and_text
from shelfcast.llm.encoding import Vocabulary
from shelfcast.llm.lanes import compute_lane_offsets, with_amount_before, with_lanes
from shelfcast.llm.storage import Workspace, scratch
from shelfcast.llm.tasks import (
    Batches,
    from_bytes,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranking import running_totals

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]
_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per ``doc_id`` and ``piece``, with its ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id``. A piece covers ``length``
    tokens from ``start``, stored in ``ids`` as little-endian unsigned 32-bit integers. Only
    documents longer than ``capacity`` are split; the first piece may be shorter and the rest are
    full. Sequence ids are not contiguous.

    A null or empty text produces a piece containing only the end id. Duplicate rows and rows with
    null ids are each packed. Equal-length pieces are assigned slots in order of a hash of their
    document ids. Extra columns are ignored, and empty input produces empty output.
    """
    split_docs = _split_into_pieces(
        select_id_and_text(docs), Vocabulary.load(tokenizer_path), capacity, end_id
    )
    pieces = Workspace(docs.sparkSession).store(split_docs, "pieces")
    hashed_pieces = pieces.withColumn("hash", xxhash64(coalesce("doc_id", "row")))
    return _assign_placements(hashed_pieces, capacity, _PIECE_COLUMNS)


def pack_in_order(
    docs: DataFrame,
    order: Column,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Pack as tightly as ``pack_documents``, numbering sequences from 0 following ``order``.

    Each sequence gets a pseudorandom hash. Among pieces of equal length, the earliest takes the
    slot with the lowest hash, so pieces that share a sequence are close together in the order.
    Sequences are then numbered by the mean position of their tokens. Full pieces keep their exact
    order. For the others, ordering is approximate and improves when pieces of that length are more
    numerous and more evenly distributed.

    ``order`` may be any sortable type. Nulls sort first, and ties keep their read order. All other
    edge cases are handled as in ``pack_documents``.
    """
    texts = select_id_and_text(docs, order.alias("order"))
    output_workspace = Workspace(docs.sparkSession)
    pieces = output_workspace.store(
        _split_into_pieces(texts, Vocabulary.load(tokenizer_path), capacity, end_id),
        "pieces",
    )
    with scratch(docs.sparkSession) as temp_workspace:
        scheduled_pieces = temp_workspace.store(_with_schedule_time(pieces), "timed")
        slots = temp_workspace.store(
            _assign_placements(scheduled_pieces, capacity, ["length"]), "places"
        )
        assignments = temp_workspace.store(
            _assign_slots(scheduled_pieces, slots), "seated"
        )
        ordered_assignments = output_workspace.store(
            _renumber_sequences_by_time(assignments), "seats"
        )
    return pieces.join(ordered_assignments, "row").select(
        *_PIECE_COLUMNS, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class Placement(NamedTuple):
    """A rank range of equal-length pieces mapped to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


class PackingPlan:
    """Placements for the pieces of each length, computed from a length histogram.

    Sequences with the same layout are tracked as one run. Each length adds at most four runs, and a
    run holds fewer than sqrt(2 * capacity) distinct lengths, so the plan does not grow with the
    number of pieces.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._histogram = histogram
        self._left = dict(histogram)
        self._open: list[_OpenSequenceRun] = []
        self._match(sorted(length for length in histogram if 3 * length > capacity))
        for length in sorted(histogram, reverse=True):
            self._best_fit(length)

    def table(self) -> pa.Table:
        """Return the placements as an Arrow table."""
        rows = np.array(self.placements, np.int64).reshape(-1, len(Placement._fields))
        return pa.table(list(rows.T), list(Placement._fields))

    def _match(self, large_lengths: list[int]) -> None:
        """Greedily pair each large piece, longest first, with the longest other piece that fits."""
        while large_lengths:
            length = large_lengths[-1]
            n_candidates = len(large_lengths) - (self._left[length] == 1)
            n_fitting = bisect_right(
                large_lengths, self._capacity - length, hi=n_candidates
            )
            members = [length, large_lengths[n_fitting - 1]] if n_fitting else [length]
            run = self._new(
                min(self._left[member] // members.count(member) for member in members)
            )
            for member in members:
                run = self._place(member, run, per_sequence=1)
            insort(self._open, run)
            for member in set(members):
                if not self._left[member]:
                    del large_lengths[bisect_left(large_lengths, member)]

    def _best_fit(self, length: int) -> None:
        """Place the pieces of one length by best fit, opening new sequences as needed."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._open, (length,))
            if best_index < len(self._open):
                run = self._open.pop(best_index)
            else:
                run = self._new(-(-remaining // (self._capacity // length)))
            # Adding a piece only shrinks the gap, so it stays the best fit while another piece fits.
            per_sequence = min(run.gap // length, remaining)
            n_used = min(run.sequences, remaining // per_sequence)
            insort(
                self._open,
                self._place(length, run._replace(sequences=n_used), per_sequence),
            )
            if n_used < run.sequences:
                insort(
                    self._open,
                    _OpenSequenceRun(
                        run.gap, run.first + n_used, run.sequences - n_used
                    ),
                )

    def _new(self, count: int) -> _OpenSequenceRun:
        self.sequences += count
        return _OpenSequenceRun(self._capacity, self.sequences - count, count)

    def _place(
        self, length: int, run: _OpenSequenceRun, per_sequence: int
    ) -> _OpenSequenceRun:
        rank = self._histogram[length] - self._left[length]
        n_pieces = run.sequences * per_sequence
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, rank, n_pieces, run.first, per_sequence, offset)
        )
        self._left[length] -= n_pieces
        return run._replace(gap=run.gap - per_sequence * length)


def _split_into_pieces(
    df: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces, each with a unique ``row`` id."""
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token.")

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            token_ids, offsets = vocabulary.encoder().encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
            )
            end = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            piece_bytes = from_bytes(
                token_ids, token_ids.itemsize * lengths_to_offsets(end - start)
            ).cast(pa.binary())
            yield (
                batch.drop_columns("text")
                .take(doc_index)
                .append_column("piece", pa.array(piece_index, pa.int32()))
                .append_column("start", pa.array(start))
                .append_column("length", pa.array(end - start))
                .append_column("ids", piece_bytes)
            )

    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(_PIECE_SCHEMA)])
    return map_batches(df, tokenize_and_split, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _assign_placements(
    pieces: DataFrame, capacity: int, columns: list[str]
) -> DataFrame:
    """Return ``columns`` plus each piece's ``sequence_id`` and ``offset``, assigned by ``hash``."""
    is_full = col("length") == capacity
    partial_pieces = pieces.filter(~is_full)
    plan = PackingPlan(
        dict(partial_pieces.groupBy("length").count().collect()), capacity
    )
    relative_rank = col("rank") - col("first_rank")
    placed_pieces = (
        Lookup(pieces.sparkSession.createDataFrame(plan.table()), ["length"])
        .join(_rank_within_length(partial_pieces, "row").select(*columns, "rank"))
        .filter((relative_rank >= 0) & (relative_rank < col("pieces")))
        .select(
            *columns,
            col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence")),
            col("first_offset") + relative_rank % col("per_sequence") * col("length"),
        )
    )
    # A full piece fills a sequence on its own, so it needs no shuffle.
    full_pieces = pieces.filter(is_full).select(
        *columns, col("row") + plan.sequences, lit(0)
    )
    return placed_pieces.union(full_pieces).toDF(*columns, "sequence_id", "offset")


def _rank_within_length(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add a zero-based ``rank`` within each ``length``, ordered by ``hash``."""
    bucketed, unit_weight = with_lanes(df), lit(1)
    lane_offsets = compute_lane_offsets(bucketed, "length", unit_weight)
    ranked = with_amount_before(
        bucketed, lane_offsets, "length", unit_weight, ["hash", *tie_breakers]
    )
    return ranked.withColumnRenamed("amount_before", "rank")


def _with_schedule_time(pieces: DataFrame) -> DataFrame:
    """Compute each piece's ``time``, the fraction of all tokens that precede its midpoint.

    ``hash`` holds the same value scaled to the signed 64-bit range.
    """
    cumulative = running_totals(
        pieces.select("row", "length", "order"),
        [col("order"), col("row")],
        {"tokens": col("length")},
    )
    time = (col("running_tokens") - col("length") / 2) / col("total_tokens")
    scaled_time = ((time - 0.5) * float(2**64)).cast("long")
    return cumulative.select(
        "row", "length", time.alias("time"), scaled_time.alias("hash")
    )


def _assign_slots(scheduled_pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """Within each length, match pieces ordered by time to slots ordered by sequence hash."""
    ranked_slots = _rank_within_length(
        slots.withColumn("hash", xxhash64("sequence_id")), "sequence_id", "offset"
    )
    return (
        _rank_within_length(scheduled_pieces, "row")
        .select("length", "rank", "row", "time")
        .join(
            ranked_slots.select("length", "rank", "sequence_id", "offset"),
            ["length", "rank"],
        )
        .drop("rank")
    )


def _renumber_sequences_by_time(assignments: DataFrame) -> DataFrame:
    """Renumber sequences by mean time and return the ``sequence_id`` and ``offset`` per ``row``."""
    # The collected list is bounded, since a sequence cannot have more pieces than tokens.
    sequences = assignments.groupBy("sequence_id").agg(
        (F.sum(col("time") * col("length")) / F.sum("length")).alias("time"),
        collect_list(struct("row", "offset")).alias("members"),
    )
    ranked = running_totals(
        sequences, [col("time"), col("sequence_id")], {"count": lit(1)}
    )
    return ranked.select(
        (col("running_count") - 1).alias("sequence_id"), inline("members")
    )
