import hashlib
import io
import random
import struct

import pytest
import zstandard

from tallyhouse.llm import warc
from tallyhouse.llm.warc_format import read_archive, serialize_record, write_archive
from tests.helpers import make_df, rows_of
from tests.llm.corpus import sort_rows, generate_text, make_df_with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
# The records, URLs and corrupt data in this file are synthetic.
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2021-01-05",
}
RECORD = serialize_record(HEADERS, b"hello")
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"


def read(data: bytes, max_record_bytes: int = 2**20) -> list:
    return list(read_archive(io.BytesIO(data), max_record_bytes))


def test_archive_has_dictionary_followed_by_one_frame_per_record():
    rng = random.Random(1)
    payloads = [generate_text(rng, 300).encode() for _ in range(100)]
    buffer = io.BytesIO()
    write_archive(buffer, [serialize_record(HEADERS, payload) for payload in payloads])
    data = buffer.getvalue()
    records = read(data)
    assert data.startswith(DICTIONARY_MAGIC)
    assert [record.payload for record in records] == payloads

    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : records[0].offset])
    )
    record_frame = data[records[7].offset : records[8].offset]
    assert payloads[7] in zstandard.ZstdDecompressor(dictionary).decompress(
        record_frame
    )
    assert read(record_frame)[0].error

    raw_dictionary = dictionary.as_bytes()
    extension_frame = b"\x50\x2a\x4d\x18\x02\0\0\0hi"
    third_party_archive = (
        DICTIONARY_MAGIC
        + struct.pack("<I", len(raw_dictionary))
        + raw_dictionary
        + extension_frame
        + record_frame
    )
    assert [record.payload for record in read(third_party_archive)] == [payloads[7]]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "version"),
        (RECORD.replace(b"WARC-Date", b"WARC-Fate"), "warc-date"),
        (RECORD.replace(b"WARC-Type:", b"WARC-Type"), "named field"),
        (RECORD.replace(b"Length: 5", b"Length: -5"), "content-length is missing"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "not the length"),
        (RECORD.replace(b"Length: 5", b"Length: 50"), "not the length"),
        (RECORD.replace(b"hello", b"jello"), "digest"),
        (RECORD * 2, "not the length"),
        (serialize_record(HEADERS, bytes(5000)), "more than 1000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_and_reads_adjacent_records(content, error):
    first, invalid, last = read(
        b"".join(map(zstandard.compress, (RECORD, content, RECORD))), 1000
    )
    assert (first.payload, invalid.payload, last.payload) == (b"hello", None, b"hello")
    assert error in invalid.error


def test_recovers_after_corrupt_bytes_and_reports_truncated_frame():
    valid_frame = zstandard.compress(RECORD)
    records = read(valid_frame + b"garbage" * 1000 + valid_frame + valid_frame[:-3])
    assert [record.error is None for record in records] == [True, False, True, False]
    assert read(b"") == []


def test_duplicate_payloads_become_revisits_and_edge_cases_round_trip(
    spark, as_on_a_cluster, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\r\n\0"
    pages = [
        *((page_id, large_html, "revisit", 9) for page_id in (1, 2, 2, None)),
        *[(9, large_html, "response", None)] * 2,
        *((page_id, small_html, "response", None) for page_id in (10, 11)),
        *((12, None, "response", None), (13, "", "response", None)),
        *(
            (14, warc_like_html, "response", None),
            (15, "long " * 2_000_000, "response", None),
        ),
    ]
    urls = [None, "", "http://example.org/é \r\nWARC-Type: forged"] * 4
    rows = [(page[0], url, page[1]) for page, url in zip(pages, urls, strict=True)]
    archive_dir = str(tmp_path / "a folder")
    pages_df = make_df_with_conflicting_columns(spark, PAGE_SCHEMA, rows)
    archives_df = warc.write_archives(pages_df, archive_dir, archive_bytes=900)
    records_df = warc.read_archives(warc.list_archives(spark, archive_dir))

    payloads = [(html or "").encode() for _, html, _, _ in pages]
    assert sum(row.records for row in archives_df.collect()) == len(pages)
    stored_payloads = [
        (html or "").encode() * (record_type == "response")
        for _, html, record_type, _ in pages
    ]
    assert sorted(row.payload for row in records_df.collect()) == sorted(
        stored_payloads
    )
    assert rows_of(warc.build_page_index(records_df)) == sort_rows(
        (page[0], len(payload), hashlib.sha1(payload).hexdigest(), *page[2:])
        for page, payload in zip(pages, payloads, strict=True)
    )


def test_page_index_raises_on_corrupt_archive(spark, tmp_path):
    path = tmp_path / "cut.warc.zst"
    path.write_bytes(zstandard.compress(RECORD)[:-2])
    records_df = warc.read_archives(
        make_df(spark, "path string", [[str(path)], [str(path)], [None]])
    )
    assert rows_of(records_df, "offset", "error") == [
        (0, "the file ends inside a frame")
    ]
    with pytest.raises(Exception, match="cut.warc.zst at byte 0"):
        warc.build_page_index(records_df)
