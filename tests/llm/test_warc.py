"""Archives: round trip, revisits, rolling and repeatable files. All pages are made up for the tests."""

import gzip
import hashlib
import os

import pytest

from flowlane.llm.warc import parse_record, read_warc, write_warc

LONG = "<p>é</p>" * 400
ROWS = [
    (1, "http://a.org/?q=1%20 2\r\nX: y", LONG), (2, None, LONG), (3, "http://b.org/", "short"), (4, "http://b.org/", "short"),
    (5, "http://c.org/", None), (6, "http://c.org/", ""), (None, "http://n.org/", LONG), (7, "http://é.org/", "\r\n\r\nWARC/1.1\r\n"), *((i, "http://d.org/", f"{i} {LONG}") for i in range(10, 90)),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(ROWS, "page_id long, url string, html string")


def write(pages, folder, **sizes):
    write_warc(pages, f"file://{folder}", key="page_id", url="url", payload="html", **sizes)
    return {n: open(os.path.join(folder, n), "rb").read() for n in sorted(os.listdir(folder)) if n.endswith(".gz")}


def test_round_trip_and_revisits(spark, pages, scratch):
    write(pages, scratch)
    got = {r.record_key: r for r in read_warc(spark, f"file://{scratch}").collect()}
    assert len(got) == len(ROWS)
    for key, url, html in ROWS:
        r, data = got[None if key is None else str(key)], (html or "").encode()
        revisit = html == LONG and key != 2
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "2") if revisit else ("response", None))
        assert r.payload == (None if revisit else data)


def test_files_roll_in_key_order_and_repeat_byte_for_byte(spark, pages, tmp_path):
    one, two = tmp_path / "one", tmp_path / "two"
    first = write(pages, one, range_bytes=50_000, file_bytes=2_000)
    assert first == write(pages.repartition(7), two, range_bytes=50_000, file_bytes=2_000)
    assert len(first) > 5 and {len(n) for n in first} == {len("000000-00000.warc.gz")}
    keys = [line.split(b":")[3] for data in first.values() for line in gzip.decompress(data).split(b"\r\n") if line.startswith(b"WARC-Record-ID")]
    assert [int(k[:-1] or b"0") for k in keys] == sorted(k or 0 for k, _, _ in ROWS)


def test_empty_table_and_damage(spark, pages, scratch):
    write(pages.limit(0), scratch)
    assert read_warc(spark, f"file://{scratch}").collect() == []
    with pytest.raises(ValueError):
        parse_record(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:1>\r\nWARC-Payload-Digest: sha1:AAAA\r\nWARC-Block-Digest: sha1:AAAA\r\nContent-Length: 1\r\n\r\nx")
