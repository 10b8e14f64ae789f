"""WARC read and write tests. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import math
import zlib

import pytest

from tests.llm.support import add_conflicting_columns
from tests.support import append_rows, assert_same_rows, create_df, run_sql
from tidemill.llm import queries, warc

EDGE_CASE_PAYLOAD = "é😀\0\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\r\r\n"
PAGES = [
    (1, "https://a.example/x y?q#top", "same"),
    (9, "https://b.example/\r\nWARC-Type: forged", "same"),
    (5, None, "same"),
    (2, "https://c.example", None),
    (3, "", ""),
    (4, "https://d.example", EDGE_CASE_PAYLOAD),
    (6, "https://e.example", "long " * 1_000_000),
]


def record(record_type, record_id, *concurrent_ids, block=b""):
    links = "".join(
        f"warc-concurrent-to: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{links}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_duplicate_payloads_become_revisits_of_highest_page_id(spark, tmp_path):
    append_rows(tmp_path, "pages", [*PAGES, PAGES[0]])
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = {1: 9, 5: 9, 2: 3}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original_id else "response",
                original_id,
            )
        )
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).drop("url"), expected)


def test_sample_page_deduplication_matches_sql(spark, tables):
    expected = run_sql(
        tables,
        """SELECT page_id, strlen(page), sha1(page), max(page_id) OVER (PARTITION BY page)
        FROM (SELECT page_id, coalesce(html, '') AS page FROM pages)""",
    )
    actual = [
        (
            row.page_id,
            row.payload_bytes,
            base64.b32decode(row.payload_digest).hex(),
            original_id,
        )
        for row in queries.archived_pages(spark, tables).collect()
        for original_id in [
            row.page_id if row.record_type == "response" else row.refers_to
        ]
    ]
    assert_same_rows(actual, expected)


def test_corrupt_archive_returns_intact_records_and_one_error(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidemill.llm.warc.reading._READ_BYTES", 7)
    members = [
        gzip.compress(record("resource", n, block=EDGE_CASE_PAYLOAD.encode() * 9))
        for n in range(3)
    ]
    corrupt_tails = [
        members[2][:5],
        members[2][:30],
        members[2][:-12],
        b"not gzip at all",
    ]
    for n, tail in enumerate(corrupt_tails):
        (tmp_path / f"cut {n}%.warc.gz").write_bytes(b"".join(members[:2]) + tail)
    actual = warc.read_records(spark, str(tmp_path)).select(
        "record_id", "payload", "error"
    )
    intact = [(f"<{n}>", EDGE_CASE_PAYLOAD.encode() * 9, None) for n in range(2)]
    assert_same_rows(
        actual, [*intact, (None, None, "broken compression")] * len(corrupt_tails)
    )


def test_resolves_concurrent_to_links_transitively(spark, tmp_path):
    chain = [
        record("response", 0),
        *(record("metadata", n, n - 1) for n in range(1, 40)),
    ]
    cycle = [record("request", "x", "y"), record("request", "y", "x")]
    (tmp_path / "chain.warc").write_bytes(b"".join(chain + cycle))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)), math.inf)
    sizes = captures.selectExpr("capture_id", "size(metadata)")
    assert_same_rows(sizes, [("<0>", 39), ("<x>", 0), ("<y>", 0)])


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    pages = add_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", PAGES)
    ).coalesce(1)
    warc.write_pages(pages, str(tmp_path / "out"), min_revisit_bytes=5)
    responses = warc.read_records(spark, str(tmp_path / "out")).filter(
        "record_type = 'response'"
    )
    assert_same_rows(
        responses.select("payload"), [((html or "").encode(),) for *_, html in PAGES]
    )
    assert responses.filter(
        "declared_digest != 'sha1:' || payload_digest OR error IS NOT NULL"
    ).isEmpty()

    [archive] = (tmp_path / "out").glob("*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 3 * len(PAGES)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    first = [
        record("warcinfo", "info"),
        record("response", "a", block=b"\xff\xfe"),
        record("request", "b?"),
    ]
    first += [
        b"junk\r\n\r\nmore junk\r\n\r\n",
        record("metadata", "lost", "nowhere"),
        record("response", "a"),
    ]
    second = [
        record("request", "a?", "a"),
        record("revisit", "b", "b?"),
        record("metadata", "b!", "b?"),
    ]
    second += [
        record("resource", "hot"),
        *(record("metadata", n, "hot") for n in range(40)),
    ]
    second.append(record("response", "cut", block=b"0123456789")[:-12])
    (tmp_path / "1.warc.gz").write_bytes(b"".join(map(gzip.compress, first)))
    (tmp_path / "2.warc").write_bytes(b"".join(second))

    records = warc.read_records(spark, str(tmp_path))
    assert_same_rows(
        records.select("error").dropna(),
        [("no record header",), ("wrong block length",)],
    )
    captures = warc.assemble_captures(
        add_conflicting_columns(records), records_per_row=10
    )
    ids = captures.select(
        "capture_id", "response.record_id", "requests.record_id", "metadata.record_id"
    )
    rows = [tuple(row) for row in ids.collect()]
    expected = [
        ("<a>", "<a>", ["<a?>"], []),
        ("<b>", "<b>", ["<b?>"], ["<b!>"]),
        ("<lost>", None, [], ["<lost>"]),
    ]
    assert_same_rows([row for row in rows if row[0] != "<hot>"], expected)
    sizes = [len(row[3]) for row in rows if row[0] == "<hot>"]
    assert sum(sizes) == 40 and max(sizes) < 20


@pytest.mark.parametrize("pages", [[], [(None, None, None)]], ids=["empty", "all null"])
def test_handles_empty_and_all_null_tables(spark, tmp_path, pages):
    append_rows(tmp_path, "pages", pages)
    actual = queries.archived_pages(spark, str(tmp_path)).select(
        "page_id", "payload_bytes"
    )
    assert_same_rows(actual, [(None, 0)] * len(pages))
