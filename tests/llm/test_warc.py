"""Web archives: round trips, and recovery after damage made for the tests. All pages are made up."""

import gzip
import hashlib
import random

import pytest

from postpulse.llm import warc

PAGE = "page_id long, url string, html string, digest string"


def pages():
    rng = random.Random(9)
    long = "<p>copy</p>" * 20
    html = [None, "", "short", "short", long, long, "é" * 60, "é" * 60, "<p>WARC/1.1\r\n\r\nin a page</p>" * 30]
    html += ["".join(rng.choices("<>ab \r\n", k=rng.randint(100, 4000))) for _ in range(40)]
    return [(50 - i, None if i % 9 == 5 else f"http://a.example/{i} x\r\n", text, "clash") for i, text in enumerate(html)]


def expected(rows):
    first = {}
    for page_id, _, html, _ in rows:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        copy = len(payload) >= 100 and first[html or ""] != page_id
        yield (
            f"<urn:page:{page_id}>", "revisit" if copy else "response",
            f"<urn:page:{first[html]}>" if copy else None,
            len(payload), hashlib.sha256(payload).hexdigest(), None if copy else payload,
        )


FIELDS = ["record_id", "warc_type", "refers_to", "payload_bytes", "payload_digest", "payload"]


@pytest.mark.parametrize("file_bytes", [64 << 20, 20_000])
def test_round_trip(spark, scratch, monkeypatch, file_bytes):
    monkeypatch.setattr(warc, "FILE_BYTES", file_bytes)
    rows = pages()
    warc.write_archives(spark.createDataFrame(rows, PAGE).repartition(4), f"{scratch}/archives")
    found = [
        (*row[:5], None if row["payload"] is None else bytes(row["payload"]))
        for row in warc.read_archives(spark, f"{scratch}/archives").select(FIELDS).collect()
    ]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)


def test_empty_table_and_rows_without_ids(spark, scratch):
    warc.write_archives(spark.createDataFrame([], PAGE), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
    rows = [(None, None, "x" * 200, ""), (None, None, "x" * 200, ""), (7, None, "x" * 200, ""), (7, None, "x" * 200, "")]
    warc.write_archives(spark.createDataFrame(rows, PAGE), f"{scratch}/odd")
    kinds = warc.read_archives(spark, f"{scratch}/odd").select("record_id", "warc_type").collect()
    assert sorted(map(tuple, kinds)) == [("<urn:page:7>", "response")] * 2 + [("<urn:page:>", "revisit")] * 2


def members(count, size=3000):
    rng = random.Random(10)
    page = lambda i: {"page_id": i, "url": f"http://a.example/{i}", "payload": rng.randbytes(size), "refers_to": None}
    made = [page(i) for i in range(count)]
    for one in made:
        one["digest"] = hashlib.sha256(one["payload"]).hexdigest()
    return [warc._record(one, "2026-01-01T00:00:00Z") + b"\0" for one in made]


def ids(data):
    return [record and int(record["record_id"][10:-1]) for _, _, record in warc.salvage(data)]


@pytest.mark.parametrize("plain", [False, True])
def test_damage_costs_only_the_records_it_hits(plain):
    records = members(12)
    if plain:
        records = [gzip.decompress(record) for record in records]
    assert ids(b"".join(records)) == list(range(12))
    broken = list(records)
    broken[2] = broken[2][:1500] + bytes([broken[2][1500] ^ 255]) + broken[2][1501:]  # a changed byte
    broken[5] = broken[5][:1000]  # cut short
    broken[8] = b"noise" * 300 + broken[8]  # bytes between records
    broken[11] = broken[11][:-500]  # the file ends early
    data = b"".join(broken)
    assert ids(data) == [0, 1, None, 3, 4, None, 6, 7, None, 8, 9, 10, None]
    gaps = [(first, end) for first, end, record in warc.salvage(data) if record is None]
    starts = [sum(map(len, broken[:i])) for i in range(13)]
    assert gaps == [(starts[2], starts[3]), (starts[5], starts[6]), (starts[8], starts[8] + 1500), (starts[11], starts[12])]


def test_one_member_with_many_records_and_large_records():
    plain = b"".join(gzip.decompress(record) for record in members(3))
    assert ids(gzip.compress(plain)) == [0, 1, 2]
    assert ids(b"".join(members(2, 17 << 20))) == [0, 1]
