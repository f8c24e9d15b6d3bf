"""Web archives: exact round trips, repeated payloads and damaged files. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from meridian.llm import warc

PAGES = "page_id long, url string, payload binary, digest string, n int"


def pages_table(spark, rows):
    """Pages with extra columns whose names clash with those that the writer adds."""
    return spark.createDataFrame([(i, u, p, "x", 1) for i, u, p in rows], PAGES)


def stored(spark, pages, tmp_path):
    folder = f"{tmp_path}/archive"
    warc.write_archives(pages, folder)
    return folder


def expected(rows):
    last = {}
    for i, _, payload in rows:
        if i is not None and len(payload or b"") >= 1000:
            last[payload] = max(i, last.get(payload, i))
    out = []
    for i, _, payload in rows:
        kept = last.get(payload, i)
        found = (len(payload or b""), hashlib.sha1(payload or b"").hexdigest())
        out.append((i, *found, *(("response", None) if kept == i else ("revisit", kept))))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    big = rng.randbytes(2_000) + b"\r\n\r\nWARC/1.1\r\n" + b"\x1f\x8b\x08" + rng.randbytes(50)
    edge = [b"a" * 999, b"b" * 1000]
    return [
        *[(i, f"https://x.example/{i}", big) for i in range(20)],
        (20, None, None), (21, "", b""), (22, "http://x.example/a b\r\nWARC-Type: x", b"<p>\r\n\r\n</p>"),
        *[(30 + i, "u", edge[i % 2]) for i in range(4)],
        (40, "u", rng.randbytes(3_000_000)), (None, "u", big), (None, "u", b"alone" * 300), (50, "u", b"twice"), (50, "u", b"twice"),
    ]


def test_pages_come_back_exactly(spark, rows, tmp_path):
    records = warc.read_archives(spark, stored(spark, pages_table(spark, rows), tmp_path))
    assert records.where("problem IS NOT NULL").count() == 0
    found = [tuple(r)[:5] for r in warc.archived_pages(records).collect()]
    assert sorted(found, key=str) == expected(rows)
    payloads = {r.payload for r in records.where("record_type = 'response'").collect()}
    assert payloads == {bytes(p or b"") for _, _, p in rows}


def test_many_repeated_payloads_are_joined_by_shuffle(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "small_side", lambda df: (df, False))
    records = warc.read_archives(spark, stored(spark, pages_table(spark, rows), tmp_path), payloads=False)
    assert sorted((tuple(r)[:5] for r in warc.archived_pages(records).collect()), key=str) == expected(rows)


def test_no_pages_give_no_records(spark, tmp_path):
    assert warc.read_archives(spark, stored(spark, pages_table(spark, []), tmp_path)).count() == 0


def a_record(i, payload):
    page = {"page_id": i, "url": f"u{i}", "payload": payload, "digest": hashlib.sha1(payload).hexdigest(),
            "payload_bytes": len(payload), "first_id": None}
    return warc.record_bytes(page, "2024-01-01T00:00:00Z")


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_records_after_damage_are_recovered(pack):
    rng = random.Random(2)
    parts = [pack(a_record(i, rng.randbytes(500) + b"\nWARC/1.1\r\nno record")) for i in range(8)]
    starts = [sum(map(len, parts[:i])) for i in range(9)]
    data = bytearray(b"".join(parts))
    data[starts[2] + 300] ^= 255  # a changed byte
    data[starts[5] + 700 : starts[6] + 700] = b""  # a lost stretch over two records
    data = bytes(data[:-40])  # a file that breaks off
    found = list(warc.salvage(data))
    assert [r["record_id"] for r in found if "record_id" in r] == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    gaps = [(r["start"], r["end"]) for r in found if "problem" in r]
    assert gaps[0] == (starts[2], starts[3])
    assert sum(r["end"] - r["start"] for r in found) == len(data)


def test_records_that_share_a_member():
    whole = gzip.compress(a_record(1, b"one") + a_record(2, b"two") + b"broken")
    found = list(warc.salvage(whole))
    assert [r["payload"] for r in found if "payload" in r] == [b"one", b"two"]
    assert [r["problem"] for r in found if "problem" in r] == ["no version line"]
