"""Web archives (WARC files) of pages: written in parallel, and read back in splits.

Every record is a gzip member of its own, so reading can start at any of them. A read task
takes a byte range of an archive. It looks for the bytes that begin a gzip member and decodes
what follows: only if a record header comes out is it a record, otherwise the bytes stood inside
compressed data. A task owns the records that start in its range, and reads the last one beyond
the end. So no index is needed, and an archive of any size is read by many tasks.

A payload that several pages share is stored once: the page with the smallest id becomes the
response, the others refer to it (revisit records, which repeat the header with the length and
the digest of the payload).

Defined results: a null page is an empty payload; a null id takes part, but is only referred to
if no page with the same payload has an id; pages that repeat the smallest id are all
responses; null URLs stay null; other columns are ignored; an empty table gives no archives. A
member that starts with a record header but is cut off or broken gives a row of type
``damaged``, and reading goes on behind it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.sources.tables import read_table
from threadscope.storage import file_store, fresh_dir

MAGIC = b"\x1f\x8b\x08"
# A writing task begins another archive after this many bytes.
ARCHIVE_BYTES = 1 << 30
# Byte range of one read task, what it reads beyond it at a time, and what it decodes at a time.
SPLIT_BYTES = 16 << 20
TAIL_BYTES = 256 << 10
PIECE_BYTES = 16 << 10
# Payloads are sent on after about this many bytes.
BATCH_BYTES = 4 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "path string, offset long, record_type string, page_id long, url string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
RECORD_COLUMNS = [c.split()[0] for c in RECORD.split(", ")]


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    digits = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(digits[1]) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record, not yet compressed."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        # Characters that would end the line or the field can't stand in a URL.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _urn(refers_to)}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``; returns (path, bytes).

    Payloads of ``min_bytes`` or more that several pages share are stored once. Only the
    archives in the result count: a task that was lost or repeated may have left others.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"),
    ).withColumn("same", F.when(F.length("html") >= min_bytes, F.sha1("html")))
    shared = (
        rows.where("same is not null").groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null").drop("n")
    )
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, root = file_store(folder)
        path, out, size, files = "", None, 0, []
        for batch in batches:
            for at in range(0, len(batch), 64):
                for page_id, url, html, first, again in zip(*(c.slice(at, 64).to_pylist() for c in batch.columns)):
                    if out is None:
                        store.create_dir(root, recursive=True)
                        path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(path, compression=None)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = packer.compress(record(page_id, url, html, first, again, date)) + packer.flush()
                    out.write(member)
                    size += len(member)
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        files.append((path, size))
                        out = None
        if out is not None:
            out.close()
            files.append((path, size))
        names = [f"{folder.rstrip('/')}/{p.rpartition('/')[2]}" for p, _ in files]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([s for _, s in files], pa.int64())], ["path", "bytes"])

    joined = rows.join(shared, "same", "left").select("page_id", "url", "html", "first", revisit.alias("again"))
    # Checkpointed, as writing again would give archives with other names.
    return joined.mapInArrow(write, "path string, bytes long").checkpoint(eager=True)


def _begins_record(data: bytes) -> bool:
    """Whether a gzip member with a record header begins here."""
    try:
        return zlib.decompressobj(31).decompress(data, 7) == b"WARC/1."
    except zlib.error:
        return False


def members(source, start: int, end: int) -> Iterator[tuple[int, bytes | None]]:
    """(offset, content) of each record that starts in ``start:end`` of an open archive; the content
    is None if the member is cut off or broken."""
    source.seek(start)
    data, at = source.read(end - start + TAIL_BYTES), 0
    while (at := data.find(MAGIC, at)) >= 0 and start + at < end:
        if not _begins_record(data[at : at + PIECE_BYTES]):
            at += 1
            continue
        unpack, parts, pos = zlib.decompressobj(31), [], at
        try:
            while not unpack.eof:
                if pos == len(data):
                    data += source.read(TAIL_BYTES)
                if not (piece := data[pos : pos + PIECE_BYTES]):
                    break
                parts.append(unpack.decompress(piece))
                pos += len(piece)
        except zlib.error:
            pass
        yield start + at, b"".join(parts) if unpack.eof else None
        at = pos - len(unpack.unused_data) if unpack.eof else at + 1


def parsed(content: bytes) -> tuple:
    """(record_type, page_id, url, refers_to, payload_bytes, payload_digest, payload) of a record.

    A digest is taken from the payload itself where the record has it.
    """
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?mi)^Content-Length: *(\d+)", http)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "revisit":
        payload = None
    elif payload_digest(payload) != digest:
        kind = "damaged"
    return kind, _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), _page_id(fields.get("WARC-Refers-To")), length, digest, payload


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records (``RECORD``) of the archives in ``files`` (path, bytes).

    A revisit has no payload of its own: ``refers_to`` names the page that has it. Without
    ``payloads`` the column stays null, and the records are read and checked all the same.
    """
    ranges = files.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(SPLIT_BYTES))).alias("start"), "bytes")
    tasks = max(1, ranges.count())

    def read(batches):
        def sent(rows):
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], RECORD_COLUMNS)

        rows, held = [], 0
        for batch in batches:
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = file_store(path)
                with store.open_input_file(name) as source:
                    for offset, content in members(source, start, min(start + SPLIT_BYTES, size)):
                        *facts, payload = parsed(content) if content is not None else ("damaged", *[None] * 6)
                        rows.append((path, offset, *facts, payload if payloads else None))
                        held += 1000 + len(rows[-1][-1] or b"")
                        if held > BATCH_BYTES:
                            yield sent(rows)
                            rows, held = [], 0
        if rows:
            yield sent(rows)

    # A number of tasks is named, as Spark would put such short rows into one task.
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages as archives, read these back and return what they say of each page."""
    files = write_archives(read_table(spark, tables_dir, "pages"), out_dir or fresh_dir(spark, "archives"))
    return read_archives(files, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
