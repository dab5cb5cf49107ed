"""Round-trip tests for WARC archives, and record recovery tests on deliberately corrupted synthetic archives."""

import gzip
import hashlib
import tracemalloc
import zlib
from functools import reduce
from itertools import accumulate
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm import queries, statements, warc_records
from grantmill.llm.warc import archive_index, read_archives, write_archives
from grantmill.llm.warc_records import Gap, Record, serialize_record, recover_records
from tests.llm.support import (
    prose,
    create_df_from_tuples,
    select,
    add_conflicting_columns,
)
from tests.support import assert_rows

CONTENT_BLOCKS = [prose(number, 400 * number).encode() for number in range(5)]
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
UNCOMPRESSED_RECORDS = [
    serialize_record(HEADER_FIELDS, block) for block in CONTENT_BLOCKS
]
GZIPPED_RECORDS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]


def read(content):
    entries = list(recover_records(pa.BufferReader(content)))
    return [entry.block for entry in entries if isinstance(entry, Record)], [
        gap for gap in entries if isinstance(gap, Gap)
    ]


@pytest.mark.parametrize(
    "members",
    [
        UNCOMPRESSED_RECORDS,
        GZIPPED_RECORDS,
        [gzip.compress(b"".join(UNCOMPRESSED_RECORDS))],
        UNCOMPRESSED_RECORDS[:2] + GZIPPED_RECORDS[2:],
    ],
)
def test_intact_archives_have_no_gaps(members):
    assert read(b"".join(members)) == (CONTENT_BLOCKS, [])


@pytest.mark.parametrize(
    ("members", "damaged", "reason"),
    [
        (UNCOMPRESSED_RECORDS, b"\0" * 10_000, "no version line"),
        (UNCOMPRESSED_RECORDS, UNCOMPRESSED_RECORDS[2][:50], "unfinished header"),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[2].replace(b"WARC-Type:", b"WARC-Type"),
            "malformed header",
        ),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[2].replace(b"Content-Length: ", b"Content-Length: -"),
            "missing field",
        ),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[2].replace(
                b"Content-Length: ", b"Content-Length: 99999999"
            ),
            "wrong length",
        ),
        (UNCOMPRESSED_RECORDS, UNCOMPRESSED_RECORDS[2][:-100], "wrong length"),
        (
            UNCOMPRESSED_RECORDS,
            UNCOMPRESSED_RECORDS[2][:-10] + b"?" + UNCOMPRESSED_RECORDS[2][-9:],
            "wrong digest",
        ),
        (
            GZIPPED_RECORDS,
            GZIPPED_RECORDS[2][:-8] + bytes(4) + GZIPPED_RECORDS[2][-4:],
            "corrupt member",
        ),
        (GZIPPED_RECORDS, b"\x1f\x8b\x08\xff" * 50, "corrupt member"),
        (
            GZIPPED_RECORDS,
            gzip.compress(UNCOMPRESSED_RECORDS[2][:-100]),
            "wrong length",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_record_is_skipped_and_reported_as_gap(members, damaged, reason):
    prefix = b"".join(members[:2])
    assert read(prefix + damaged + b"".join(members[3:])) == (
        CONTENT_BLOCKS[:2] + CONTENT_BLOCKS[3:],
        [Gap(len(prefix), len(damaged), reason)],
    )


def test_truncated_file_ends_with_gap():
    assert read(GZIPPED_RECORDS[0] + GZIPPED_RECORDS[1][:99]) == (
        CONTENT_BLOCKS[:1],
        [Gap(len(GZIPPED_RECORDS[0]), 99, "truncated member")],
    )


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize(
    ("damage", "later", "reason"),
    [(b"", 0, "truncated member"), (b"\xff", 1, "corrupt member")],
)
def test_records_before_corruption_in_multi_record_member_are_recovered_once(
    level, damage, later, reason
):
    compressor = zlib.compressobj(level, wbits=zlib.MAX_WBITS | 16)
    member = (
        compressor.compress(b"".join(UNCOMPRESSED_RECORDS[:4])[:-100])
        + compressor.flush(zlib.Z_SYNC_FLUSH)
        + damage
    )
    assert read(member + later * GZIPPED_RECORDS[4]) == (
        CONTENT_BLOCKS[:3] + later * CONTENT_BLOCKS[4:],
        [Gap(0, len(member), reason)],
    )


def test_record_without_digest_in_corrupt_member_is_skipped():
    record_without_digest = UNCOMPRESSED_RECORDS[1].replace(
        b"WARC-Block-Digest", b"Other"
    )
    assert (
        read(
            gzip.compress(
                record_without_digest
                + UNCOMPRESSED_RECORDS[2]
                + UNCOMPRESSED_RECORDS[3]
            )[:-20]
        )[0]
        == CONTENT_BLOCKS[2:3]
    )


def test_single_member_gzip_archive_is_read_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_records, "_LOOK_BACK", 50_000)
    record_exceeding_lookback = serialize_record(HEADER_FIELDS, 20 * CONTENT_BLOCKS[4])
    content = b"".join(
        [
            *UNCOMPRESSED_RECORDS,
            record_exceeding_lookback,
            *UNCOMPRESSED_RECORDS * 1_000,
        ]
    )
    archive = pa.BufferReader(gzip.compress(content, 1))
    tracemalloc.start()
    try:
        record_count = sum(
            isinstance(entry, Record) for entry in recover_records(archive)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_count == 5_006 and peak_bytes < len(content) / 10


def test_deeply_nested_gzip_member_is_reported_as_single_gap():
    assert read(gzip.compress(b"".join(GZIPPED_RECORDS))) == (CONTENT_BLOCKS, [])
    nested = reduce(
        lambda content, _: gzip.compress(content, mtime=0),
        range(600),
        UNCOMPRESSED_RECORDS[1],
    )
    assert read(nested + GZIPPED_RECORDS[2]) == (
        CONTENT_BLOCKS[2:3],
        [Gap(0, len(nested), "nested too deeply")],
    )


@pytest.mark.parametrize("line", [b"WARC/1.0\r\n", b"Field: WARC/1.0\r\n"])
def test_scanning_repeated_version_lines_scales_linearly(line):
    def count_requested_bytes(line_count):
        archive = Mock(
            wraps=pa.BufferReader(line * line_count + b"\r\n" + UNCOMPRESSED_RECORDS[1])
        )
        assert [
            entry.block
            for entry in recover_records(archive)
            if isinstance(entry, Record)
        ] == CONTENT_BLOCKS[1:2]
        return sum(call.args[0] for call in archive.read_at.call_args_list)

    assert count_requested_bytes(4_000) < 4.5 * count_requested_bytes(1_000)


def test_archive_nested_in_intact_record_is_treated_as_content():
    inner_archive = UNCOMPRESSED_RECORDS[1] + GZIPPED_RECORDS[1]
    assert read(b"junk" + serialize_record(HEADER_FIELDS, inner_archive)) == (
        [inner_archive],
        [Gap(0, 4, "no version line")],
    )


@settings(deadline=None)
@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIPPED_RECORDS]),
    st.integers(0, 9_000),
    st.integers(0, 3_000),
    st.binary(max_size=40),
)
def test_recovery_preserves_intact_records_and_accounts_for_every_byte(
    members, start, deleted_length, inserted_bytes
):
    original = b"".join(members)
    boundaries = list(accumulate(map(len, members), initial=0))
    content = original[:start] + inserted_bytes + original[start + deleted_length :]
    intact_blocks = [
        block
        for block, offset, end in zip(CONTENT_BLOCKS, boundaries, boundaries[1:])
        if end < start or offset > start + deleted_length
    ]
    assert set(intact_blocks) <= set(read(content)[0]) <= set(CONTENT_BLOCKS)
    entries = list(recover_records(pa.BufferReader(content)))
    assert list(accumulate((entry.length for entry in entries), initial=0)) == [
        *[e.offset for e in entries],
        len(content),
    ]


def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path, as_if_large):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = prose(0, 100_000)
    rows = [
        (page_id, f"http://a.example/{page_id}", large_html)
        for page_id in range(100, 150)
    ]
    rows += [
        (1, None, None),
        (2, "http://a.example/\r\nWARC-Type: x", ""),
        (3, "u", small_html),
        (4, "u", small_html),
    ]
    rows += [
        (5, "u", long_html),
        (5, "u", long_html),
        (None, "u", long_html),
        (6, "u", UNCOMPRESSED_RECORDS[1].decode()),
    ]
    archive_dir = str(tmp_path / "my archives")
    write_summary_df = write_archives(
        add_conflicting_columns(
            create_df_from_tuples(spark, rows, "pages"), "payload digest original"
        ),
        archive_dir,
    )
    assert sum(row.records for row in write_summary_df.collect()) == len(rows)
    pages_df, gaps_df = archive_index(read_archives(spark, archive_dir))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = {large_html: 149, long_html: 5}.get(html, page_id)
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_rows(pages_df.select(pages_df.columns[:5]), expected)
    assert gaps_df.isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(create_df_from_tuples(spark, rows, "pages"), archive_dir)


def test_corrupt_response_is_reported_and_its_revisit_is_retained(spark, tmp_path):
    rows = [(1, "u", "a" * 1_000), (2, "u", "a" * 1_000), (3, "u", "other")]
    write_archives(
        create_df_from_tuples(spark, rows, "pages").coalesce(1), str(tmp_path)
    )
    response = (
        archive_index(read_archives(spark, str(tmp_path)))[0]
        .filter("page_id = 2")
        .first()
    )
    [archive] = tmp_path.glob("*.warc.gz")
    content = bytearray(archive.read_bytes())
    content[response.offset + response.length - 8] ^= 1
    archive.write_bytes(content)
    pages_df, gaps_df = archive_index(read_archives(spark, str(tmp_path)))
    assert_rows(
        pages_df.select("page_id", "record_type", "payload_bytes"),
        [(1, "revisit", None), (3, "response", 5)],
    )
    assert_rows(
        gaps_df,
        [(response.archive, response.offset, response.length, "corrupt member")],
    )


def test_empty_table(spark, tmp_path):
    write_archives(create_df_from_tuples(spark, [], "pages"), str(tmp_path / "none"))
    assert [
        df.collect()
        for df in archive_index(read_archives(spark, str(tmp_path / "none")))
    ] == [[], []]


def test_sample_round_trip_matches_sql(spark, sample_dir):
    pages_df = queries.warc_round_trip(spark, sample_dir)
    assert_rows(
        pages_df.select(pages_df.columns[:5]),
        select(sample_dir, statements.ARCHIVED_PAGES),
    )
