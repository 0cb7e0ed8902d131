"""Tests for WARC round trips and corruption recovery, using synthetic pages and corruption."""

import gzip
import hashlib
import io
import random
import tracemalloc
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_sentence, table
from wardlake.llm.warc_salvage import quarantine_gaps, read_archives, salvage_archive
from wardlake.llm.warc_writer import format_record, write_archives

PAGE_SCHEMA = "page_id long, html string, url string"
PAYLOADS = [
    f"{random_sentence(n, 50 * n)}\r\n\r\nWARC/1.1\r\n".encode() + b"\x1f\x8b\x08"
    for n in range(6)
]


def _pack_records(pack):
    date = "2026-01-01T00:00:00Z"
    return [
        pack(format_record(date, n, "http://a/", p, "0", None))
        for n, p in enumerate(PAYLOADS)
    ]


def test_round_trip_preserves_pages(spark, tmp_path):
    archive_dir = str(tmp_path / "the archives+1%20")
    large_html = "é" * 50
    small_html = "x" * 99
    responses = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, large_html),
        (20, large_html),
        (None, large_html),
        (30, small_html),
        (31, small_html),
    ]
    responses += [(40, "y" * 3_000_000), (41, "z", "http://a/ é\r\nWARC-Type: revisit")]
    pages_df = table(
        spark, [*responses, (22, large_html), (21, large_html)], PAGE_SCHEMA
    )
    written_files = write_archives(pages_df, archive_dir).collect()
    assert sum(row.n_records for row in written_files) == len(responses) + 2
    for path in Path(archive_dir).glob("*.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")

    entries = read_archives(spark, archive_dir).collect()
    expected = [(page[0], "response", (page[1] or "").encode()) for page in responses]
    expected += [(21, "revisit", None), (22, "revisit", None)]
    assert_same_rows([(e.page_id, e.record_type, e.payload) for e in entries], expected)
    by_id = {entry.page_id: entry for entry in entries}
    assert by_id[21].refers_to == by_id[22].refers_to == by_id[20].record_id
    assert by_id[41].url == "http://a/%20%C3%A9%0D%0AWARC-Type:%20revisit"
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_corruption_is_isolated_to_one_record(pack):
    rng = random.Random(1)
    for _ in range(200):
        records = _pack_records(pack)
        corrupt_idx = rng.randrange(len(PAYLOADS))
        record = records[corrupt_idx]
        offset = rng.randrange(len(record) - 20, len(record) - 10)
        bit_flipped = (
            record[:offset] + bytes([record[offset] ^ 0x55]) + record[offset + 1 :]
        )
        truncated_end = record[: rng.randrange(1, len(record) - 4)]
        truncated_start = record[rng.randrange(1, 99) :]
        records[corrupt_idx] = rng.choice(
            [bit_flipped, truncated_end, truncated_start, rng.randbytes(20_000)]
        )
        entries = list(salvage_archive(io.BytesIO(b"".join(records))))
        assert [entry.length for entry in entries] == list(map(len, records))
        assert [entry.payload for entry in entries] == [
            *PAYLOADS[:corrupt_idx],
            None,
            *PAYLOADS[corrupt_idx + 1 :],
        ]
        assert entries[corrupt_idx].problem and entries[corrupt_idx].offset == sum(
            map(len, records[:corrupt_idx])
        )


def test_reads_multi_record_gzip_member_up_to_size_limit():
    archive = gzip.compress(b"".join(_pack_records(bytes)))
    assert [entry.payload for entry in salvage_archive(io.BytesIO(archive))] == PAYLOADS
    assert [e.problem for e in salvage_archive(io.BytesIO(archive), 100)] == [
        "gzip member is too large"
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_large_gzip_members_and_records(pack):
    large_payload = b"x" * (129 << 20)
    record = format_record(
        "2026-01-01T00:00:00Z", 9, "http://a/", large_payload, "0", None
    )
    first, second, third, *_ = _pack_records(bytes)
    archive = io.BytesIO(pack(first + record + second) + pack(third))
    expected = [PAYLOADS[0], large_payload, *PAYLOADS[1:3]]
    expected_metadata = [
        (len(payload), hashlib.sha256(payload).hexdigest()) for payload in expected
    ]
    actual = [entry.payload or b"" for entry in salvage_archive(archive)]
    assert [
        (len(payload), hashlib.sha256(payload).hexdigest()) for payload in actual
    ] == expected_metadata

    tracemalloc.start()
    entries = list(salvage_archive(archive, payloads=False))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [
        (entry.payload_bytes, entry.payload_digest) for entry in entries
    ] == expected_metadata
    assert peak_memory < len(large_payload) / 3


def test_large_gzip_member_with_bad_checksum_yields_one_gap():
    record = format_record(
        "2026-01-01T00:00:00Z", 9, "http://a/", b"x" * (1 << 20), "0", None
    )
    member = bytearray(gzip.compress(record * 20))
    # Corrupt the checksum in the gzip trailer.
    member[-8] ^= 1
    gap, next_entry = salvage_archive(
        io.BytesIO(member + _pack_records(gzip.compress)[1])
    )
    assert (
        gap[:3] == (0, len(member), "gzip member is corrupt")
        and next_entry.payload == PAYLOADS[1]
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_invalid_content_length_is_isolated_to_one_record(pack):
    first, second, *_ = _pack_records(bytes)
    # Corrupt the Content-Length header.
    first = first.replace(b"Content-Length: ", b"Content-Length: 999999999999", 1)
    entries = salvage_archive(io.BytesIO(pack(first) + pack(second)))
    assert [entry.payload for entry in entries] == [None, PAYLOADS[1]]


def test_gaps_are_logged_with_their_byte_ranges(spark, tmp_path):
    first, second, *_ = _pack_records(gzip.compress)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(first + b"junk" + second)
    (tmp_path / "in/empty.warc").touch()
    records_df = quarantine_gaps(
        read_archives(spark, str(tmp_path / "in")), str(tmp_path / "log")
    )
    assert sorted(row.page_id for row in records_df.collect()) == [0, 1]
    [gap] = spark.read.parquet(str(tmp_path / "log")).collect()
    assert gap[1:] == (len(first), 4, "version line is missing") and gap.path.endswith(
        "a.warc.gz"
    )


def test_empty_table_writes_no_files(spark, tmp_path):
    archive_dir = str(tmp_path / "none")
    assert write_archives(table(spark, [], PAGE_SCHEMA), archive_dir).collect() == []
    assert read_archives(spark, archive_dir).collect() == []
