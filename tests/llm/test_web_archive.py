"""Web archives: exact round trips, copies, and reading single records."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
import zstandard

from vinledger.llm.warc_bundle import Bundle, BundleWriter, Page, base32_sha1, from_record, to_record
from vinledger.llm.web_archive import read_archives, record_places, write_archives
from vinledger.session import work_dir

PAGES = "page_id long, url string, html string, payload string, copy_of string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    html = ["".join(draw.choices("<p>é\r\n\x00 WARC/1.1", k=draw.choice([3, 200, 5000]))) for _ in range(60)]
    html += [html[3]] * 40 + ["x" * 300_000, "", None, None, "é", "WARC/1.1\r\n\r\n\r\n\r\n"]
    return [(i * 7 % 1009, draw.choice([None, "", "http://a.example/ä b\r\nX: y"]), h, "clash", "clash")
            for i, h in enumerate(html)]


@pytest.mark.parametrize("min_bytes", [0, 1, 100])
def test_archives_hold_every_page_once(spark, rows, min_bytes):
    path = work_dir(spark, "archive-test")
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), path, min_bytes, frame_bytes=9000, bundle_bytes=20_000)
    first, payloads = {}, {page_id: (html or "").encode() for page_id, _, html, *_ in rows}
    for page_id, payload in sorted(payloads.items()):
        first.setdefault(payload, page_id)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert got.keys() == payloads.keys()
    for page_id, payload in payloads.items():
        copy = len(payload) >= min_bytes and first[payload] != page_id
        r = got[page_id]
        assert (r.record_type, r.refers_to) == (("revisit", first[payload]) if copy else ("response", None))
        assert r.payload == (None if copy else payload) and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    places = record_places(spark, path)
    assert places.count() == len(rows) and places.select("path").distinct().count() > 3


def test_single_records_are_read_by_their_frames(spark, rows):
    path = work_dir(spark, "archive-test")
    write_archives(spark.createDataFrame(rows, PAGES), path, frame_bytes=9000)
    html = {page_id: h for page_id, _, h, *_ in rows}
    assert {r.page_id: r.payload.decode() for r in read_archives(spark, path, {7, 14}).collect()} == {
        7: html[7], 14: html[14]}


def test_empty_and_odd_tables(spark):
    path = work_dir(spark, "archive-test")
    write_archives(spark.createDataFrame([], PAGES), path)
    assert read_archives(spark, path).count() == 0
    path = work_dir(spark, "archive-test")
    write_archives(spark.createDataFrame([(None, None, None), (None, None, "a"), (4, "u", "a"), (4, "u", "a")],
                                         "page_id long, url string, html string"), path)
    assert sorted(r.record_type for r in read_archives(spark, path).collect()) == ["response"] * 4


def test_bundles_are_plain_zstandard_files_with_a_seek_table():
    writer, records = BundleWriter(frame_bytes=300), []
    for i in range(20):
        payload = f"page {i}".encode() * i
        records.append(to_record(Page(i, "http://a.example", base32_sha1(payload), len(payload), payload), "2024-01-01T00:00:00Z"))
        writer.add(i, records[-1])
    data = writer.finish()
    with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as plain:
        assert plain.read() == b"".join(records)
    bundle = Bundle(data)
    place = bundle.places()[13]
    assert bundle.frame(place.frame)[place.offset:place.offset + place.length] == records[13]
    assert next(bundle.pages([place])).payload == b"page 13" * 13
    with pytest.raises(ValueError, match="damaged"):
        from_record(records[13].replace(b"page 13page", b"page 13pagE"))
