import glob
import gzip
import hashlib

import pytest

from tests.llm.rows import prose
from washlane.llm import warc

LONG = "<p>é" + prose(40_000, 1) + "\r\n\r\n0\r\n\r\nWARC/1.1\r\n</p>"
HTML = {5: LONG, 2: None, 3: "", 4: "short", 1: "short", 6: LONG, 7: prose(100, 2), 9: prose(100, 2), 8: prose(100, 2) + "\r\n", 10: "x" * 99, 11: "x" * 99,
        12: "y" * 100, 13: "y" * 100, 14: "\x00  odd \x1c" * 20}


def pages(spark, rows):
    return spark.createDataFrame([(k, f"http://a.net/{k}\r\nX: y", html) for k, html in rows], "page_id long, url string, html string")


def test_archives_read_back(spark, scratch_dir):
    warc.write_archives(pages(spark, HTML.items()), f"{scratch_dir}/warc")
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch_dir}/warc").collect()}
    assert sorted(got) == sorted(HTML)
    first = {}
    for page in sorted(HTML):
        payload, row = (HTML[page] or "").encode(), got[page]
        shared = first.setdefault(payload, page) if len(payload) >= 100 else page
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if shared == page else ("revisit", shared))
        assert row["payload"] == (payload if shared == page else None)


def test_continuations_are_written_and_checked(spark, scratch_dir):
    warc.write_archives(pages(spark, HTML.items()), f"{scratch_dir}/warc")
    files = [(f, gzip.open(f).read()) for f in glob.glob(f"{scratch_dir}/warc/*.gz")]
    records = list(warc.parse_archives(files))
    parts = [r for r in records if r["origin"] == "<urn:page:5>"]
    assert [r["number"] for r in sorted(parts, key=lambda r: r["number"])] == list(range(1, len(parts) + 1)) and len(parts) > 2
    between = warc.BETWEEN.encode()  # payloads have this text too
    pieces = [(f, piece) for f, content in files for piece in content.split(between)]
    assert list(warc.parse_archives(pieces)) == records and len(pieces) > len(records)
    whole = b"WARC/1.1\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n"
    with pytest.raises(ValueError, match="cut short"):
        list(warc.parse_archives([("a", whole)]))
    with pytest.raises(ValueError, match="cut short"):
        list(warc.parse_archives([("a", whole), ("b", whole)]))
    with pytest.raises(ValueError, match="longer than it says"):
        list(warc.parse_archives([("a", whole.replace(b": 9", b": 1"))]))


def test_odd_tables(spark, scratch_dir):
    warc.write_archives(pages(spark, []), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0
    rows = [(1, prose(50, 1)), (1, prose(50, 1)), (None, prose(50, 1)), (2, prose(50, 1)), (1, "other")]
    warc.write_archives(pages(spark, rows), f"{scratch_dir}/twice")
    got = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in warc.read_archives(spark, f"{scratch_dir}/twice").collect())
    assert got == [(0, "response", 0), (1, "response", 0), (1, "response", 0), (1, "response", 0), (2, "revisit", 1)]
