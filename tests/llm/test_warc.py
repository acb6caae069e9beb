"""WARC archives: exact round trips, and what is left of damaged ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from basketry.llm.warc import page_of, page_record, read_archives, record, scan, sha1, write_archives

PAGES = "page_id long, url string, html string, record_type string"


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.mark.parametrize("archive_bytes", [1, 1 << 20])
def test_round_trip(spark, scratch, archive_bytes):
    """Made-up pages: null, empty and very long ones, copies, repeated rows, odd addresses; with one page an archive, too."""
    long = "<p>é日\r\n\r\nWARC/1.1\r\n</p>" * 40_000
    pages = [(5, "http://a.example/ü ?q=1\r\nX: y", "<b>copy</b>", "x"), (3, None, "<b>copy</b>", "x"), (9, "", "<b>copy</b>", "x"), (1, "u", None, "x"),
             (2, "u", "", "x"), (4, "u", long, "x"), (6, "u", "alone", "x"), (None, "u", "<b>copy</b>", "x"), (7, "u", "twice", "x"), (7, "u", "twice", "x")]
    archives = write_archives(spark.createDataFrame(pages, PAGES).repartition(2), scratch, archive_bytes=archive_bytes)
    records = read_archives(archives).where("record_type <> 'warcinfo' or problem is not null")
    got = {(r.page, r.first): r for r in records.select("*", page_of("record_id").alias("page"), page_of("refers_to").alias("first")).collect()}
    assert archives.agg({"records": "sum"}).first()[0] == records.count() == len(pages)
    assert set(got) == {(5, 3), (3, None), (9, 3), (1, None), (2, 1), (4, None), (6, None), (None, 3), (7, None)}
    for (page, first), r in got.items():
        html = next(h or "" for i, _, h, _ in pages if i == page)
        assert r.problem is None and r.record_type == ("response" if first is None else "revisit")
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), digest(html))
        assert r.payload == (html.encode() if first is None else b"")


def test_small_payloads_are_never_revisits(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")], PAGES)
    found = read_archives(write_archives(pages, scratch, least_bytes=3))
    assert found.where("record_type = 'revisit'").select(page_of("record_id")).collect() == [(4,)]


def test_empty_table(spark, scratch):
    assert read_archives(write_archives(spark.createDataFrame([], PAGES), scratch)).count() == 0


def archive(packed: bool) -> list[bytes]:
    made = [page_record(i, "u", b"<p>page %d</p>" % i * 50, 0, "", None, "2026-01-01T00:00:00Z") for i in range(6)]
    return [gzip.compress(m) for m in made] if packed else made


def ids(found) -> list[str]:
    return [f.fields["warc-record-id"][10:-1] for f in found if not f.problem]


@pytest.mark.parametrize("packed", [True, False])
def test_salvage(packed):
    """Deliberately damaged archives: flipped bytes, a lost stretch, junk between records and a cut-off end."""
    parts = archive(packed)
    whole = b"".join(parts)
    starts = [sum(map(len, parts[:i])) for i in range(7)]
    assert [(f.start, f.end) for f in scan(io.BytesIO(whole))] == list(zip(starts, starts[1:]))
    for at in range(starts[2], starts[3], 7):
        found = list(scan(io.BytesIO(whole[:at] + bytes([whole[at] ^ 0x55]) + whole[at + 1:])))
        assert set(ids(found)) >= set("01345")  # a flipped byte in a gzip name or an unchecked header may do no harm
        gaps = [(f.start, f.end) for f in found if f.problem]
        assert gaps in ([], [(starts[2], starts[3])])
    lost = whole[:starts[1] + 30] + whole[starts[3] - 20:]
    found = list(scan(io.BytesIO(lost)))
    assert ids(found) == list("0345") and [(f.start, f.end) for f in found if f.problem] == [(starts[1], starts[1] + 50)]
    junk = whole[:starts[3]] + b"\x1f\x8b\x08 WARC/1.1\r\nno record\r\n\r\n" + whole[starts[3]:]
    assert ids(scan(io.BytesIO(junk))) == list("012345")
    found = list(scan(io.BytesIO(whole[:-5])))
    assert ids(found) == list("01234") and (found[-1].start, found[-1].end) == (starts[5], starts[6] - 5)


def test_damage_far_from_the_next_record():
    """The search crosses many reads, and version lines that lie across two of them."""
    good = record("resource", {"WARC-Record-ID": "<urn:page:8>"}, b"block")
    for size in range(16_370, 16_390):
        found = list(scan(io.BytesIO(b"z" * size + good)))
        assert [(f.start, f.end, f.problem) for f in found] == [(0, size, "no version line"), (size, size + len(good), None)]
    assert list(scan(io.BytesIO(b""))) == []


def test_one_member_with_many_records():
    """A damaged record inside a sound member costs only itself."""
    made = archive(False)
    made[3] = made[3].replace(b"page 3", b"page x")
    found = list(scan(io.BytesIO(gzip.compress(b"".join(made)))))
    assert ids(found) == list("01245") and [f.problem for f in found if f.problem] == ["wrong digest"]
    assert sha1(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
