"""Web archives: exact round trips, reading in small splits, shared payloads and broken members."""

import gzip
import io
import os
import random
import zlib

from threadscope.llm import warc

SCHEMA = "page_id long, url string, html string"


def _pages():
    """Pages made up for the test: null, empty, repeated and very long ones."""
    rng = random.Random(6)
    texts = ["<p>" + "".join(rng.choice("abc é\n漢") for _ in range(rng.randint(0, 4000))) for _ in range(300)]
    rows = [(i, f"http://site.example/{i}", t) for i, t in enumerate(texts)]
    rows += [(400 + i, f"http://site.example/{i}", texts[7]) for i in range(20)]
    odd = [(-5, None, None), (500, "http://site.example/a b\r\nX: y", ""), (501, "é", None), (None, None, "no id"), (None, None, texts[9]), (502, "", "".join(texts) * 4)]
    return [*rows, *odd, rows[11]]


def test_round_trip_in_small_splits(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 10_000)
    monkeypatch.setattr(warc, "TAIL_BYTES", 700)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 100_000)
    rows = _pages()
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", first string").repartition(3)
    files = warc.write_archives(df, f"file://{scratch}/archives")
    got = warc.read_archives(files).collect()
    assert files.count() > 3 and len(got) == len(rows)
    smallest = {}
    for page_id, _, html in rows:
        if page_id is not None:
            smallest[html or ""] = min(page_id, smallest.get(html or "", page_id))
    stored = {r.page_id: r.payload for r in got if r.record_type == "response" and r.page_id is not None}
    want = sorted((str(i), html or "", smallest.get(html or "", i)) for i, _, html in rows)
    assert sorted((str(r.page_id), bytes(r.payload if r.payload is not None else stored[r.refers_to]).decode(), r.page_id if r.refers_to is None and r.page_id is not None else r.refers_to) for r in got) == want
    for r in got:
        payload = r.payload if r.payload is not None else stored[r.refers_to]
        assert (r.record_type == "revisit") == (r.refers_to is not None)
        assert r.payload_bytes == len(payload) and r.payload_digest == warc.payload_digest(payload)
    assert {r.url for r in got if r.page_id == 500} == {"http://site.example/a%20b%0D%0AX:%20y"}
    assert {r.url for r in got if r.page_id == -5} == {None}


def test_other_tools_can_read_the_archives(spark, scratch):
    files = warc.write_archives(spark.createDataFrame([(1, "http://a.example/", "<p>é</p>")], SCHEMA), scratch)
    with gzip.open(files.first().path) as f:
        content = f.read()
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and content.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())


def test_small_payloads_are_always_stored(spark, scratch):
    rows = [(i, None, "tiny" if i % 2 else "long enough") for i in range(8)]
    files = warc.write_archives(spark.createDataFrame(rows, SCHEMA), scratch, min_bytes=5)
    kinds = {r.page_id: r.record_type for r in warc.read_archives(files, payloads=False).collect()}
    assert kinds == {i: "revisit" if i % 2 == 0 and i else "response" for i in range(8)}


def test_every_split_finds_its_own_records():
    rng = random.Random(3)
    # Payloads full of bytes that look like the start of a member, and stored without compression.
    payloads = [b"".join(rng.choice([warc.MAGIC, gzip.compress(b"no record"), rng.randbytes(40)]) for _ in range(30)) for _ in range(40)]
    archive, starts = b"", []
    for i, payload in enumerate(payloads):
        packer = zlib.compressobj(0, zlib.DEFLATED, 31)
        starts.append(len(archive))
        archive += packer.compress(warc.record(i, None, payload, None, False, "2020-01-01T00:00:00Z")) + packer.flush()
    for split in (1, 997, 5000, len(archive)):
        got = [m for a in range(0, len(archive), split) for m in warc.members(io.BytesIO(archive), a, min(a + split, len(archive)))] if split > 1 else [
            m for a in starts for m in warc.members(io.BytesIO(archive), a, a + 1)
        ]
        assert [at for at, _ in got] == starts and [warc.parsed(c)[-1] for _, c in got] == payloads


def test_broken_members_are_reported(spark, scratch):
    rows = [(i, None, f"page {i} " * 200) for i in range(30)]
    [file] = warc.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), scratch).collect()
    with open(file.path, "rb") as f:
        data = bytearray(f.read())
    stored = sorted((r.offset, r.page_id) for r in warc.read_archives(spark.createDataFrame([file])).collect())
    # Deliberately corrupted: one checksum, and the end of the archive.
    data[stored[4][0] - 6] ^= 255
    path = os.path.join(scratch, "broken.warc.gz")
    with open(path, "wb") as f:
        f.write(data[:-9])
    got = warc.read_archives(spark.createDataFrame([(path, len(data) - 9)], "path string, bytes long")).collect()
    assert sum(r.record_type == "damaged" for r in got) == 2
    assert {r.page_id for r in got if r.record_type == "response"} == {i for _, i in stored} - {stored[3][1], stored[-1][1]}


def test_empty_table(spark, scratch):
    files = warc.write_archives(spark.createDataFrame([], SCHEMA), scratch)
    assert files.count() == 0 and warc.read_archives(files).count() == 0
