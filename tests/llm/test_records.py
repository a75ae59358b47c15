"""Tests for token records: round trips, on-disk format and deliberately injected corruption."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.records import (
    CorruptRecord,
    frame_record,
    read_records,
    unframe_record,
    write_records,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

TEXTS = [generate_text(5 + i % 40, i) for i in range(120)]


def records(spark, dataset_dir, **options):
    rows = read_records(spark, str(dataset_dir), **options).collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@pytest.fixture
def folder(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_records(make_documents(spark, TEXTS), str(tmp_path / "a set é"))
    return tmp_path / "a set é"


def list_shard_files(dataset_dir: Path) -> list[Path]:
    return sorted((dataset_dir / "data").iterdir())


def test_raw_shards_contain_all_documents_in_order(folder):
    content = b"".join(shard.read_bytes() for shard in list_shard_files(folder))
    actual = []
    while content:
        length, checksum = struct.unpack_from("<QI", content)
        crc = zlib.crc32(content[:8])
        assert checksum == ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
        payload = content[12 : 12 + length]
        content = content[16 + length :]
        [doc_id], ids = struct.unpack_from("<q", payload), np.frombuffer(
            payload[10:], "<u2"
        )
        actual.append((doc_id, ids.tolist()))
    assert len(list_shard_files(folder)) > 3
    assert actual == [
        (i, [*reference_token_ids(text), 0]) for i, text in enumerate(TEXTS)
    ]


def test_shuffled_read_is_deterministic_permutation(spark, folder):
    ordered = records(spark, folder)
    shuffled = records(spark, folder, shuffle_seed=1)
    assert [doc_id for doc_id, _, _ in ordered] == list(range(len(TEXTS)))
    assert shuffled != ordered and sorted(shuffled) == ordered
    assert shuffled == records(spark, folder, shuffle_seed=1)
    assert shuffled != records(spark, folder, shuffle_seed=2)


def test_read_ignores_orphan_file_from_failed_task(spark, folder):
    expected = records(spark, folder)
    (folder / "data" / "part-000000-lost.rec").write_bytes(
        list_shard_files(folder)[0].read_bytes()[:99]
    )
    assert records(spark, folder) == expected


def test_read_fails_on_corrupt_shard(spark, folder):
    shard = list_shard_files(folder)[1]
    content = bytearray(shard.read_bytes())
    content[len(content) // 2] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="CorruptRecord"):
        records(spark, folder)


def test_detects_bit_flip_and_truncation_at_every_offset():
    record = frame_record(b"some payload")
    assert unframe_record(record) == b"some payload"
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 4]) + record[i + 1 :],
        ):
            with pytest.raises(CorruptRecord):
                unframe_record(corrupted)


def test_handles_edge_cases_32_bit_token_ids_and_empty_input(spark, tmp_path):
    write_records(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)),
        f"file://{tmp_path}/odd",
        end_id=70_000,
    )
    actual = records(spark, tmp_path / "odd")
    assert [doc_id for doc_id, _, _ in actual] == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        8,
        8,
    ]
    expected = [[*reference_token_ids(text), 70_000] for _, text, *_ in EDGE_CASE_ROWS]
    assert sorted(ids for _, _, ids in actual) == sorted(expected)
    assert [start for _, start, _ in actual] == [
        0,
        *np.cumsum([len(r[2]) for r in actual[:-1]]),
    ]

    write_records(make_documents(spark, []), str(tmp_path / "none"))
    assert records(spark, tmp_path / "none") == []


def test_report_matches_written_records(spark, small_dir):
    expected, start = [], 0
    for row in sorted(read_sample_rows(small_dir), key=lambda row: row["doc_id"]):
        ids = np.array([*reference_token_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.token_records(spark, small_dir), expected)
