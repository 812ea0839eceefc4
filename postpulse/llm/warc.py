"""Web archives (WARC): written with repeated pages stored once, read back even where files are damaged.

Every record is a gzip member of its own. A file is read from member to member. Where a
member or record fails its checks, the reader looks for the next one that passes, goes on from there
and reports the bytes in between as a gap. So damage costs the records that it hits and no others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.texts import with_computed
from postpulse.session import materialize, utc

# Payload bytes in one archive file; readers take a file whole.
FILE_BYTES = 64 << 20
# Pages shorter than this are stored again rather than referred to.
SMALLEST_REVISIT = 100
# Payload bytes passed on at once by the reader.
BATCH_BYTES = 32 << 20

END = b"\r\n\r\n"
# The last byte of a member below 16 MB. Spark writes it as the separator of lines.
LAST_BYTE = "\0"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: dict, date: str) -> bytes:
    """One page as a compressed archive record, without its last byte."""
    revisit = page["refers_to"] is not None
    payload = page["payload"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + END
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block) + (0 if revisit else len(payload)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(wbits=31)
    parts = [b"WARC/1.1\r\n", head.encode("utf-8", "replace"), b"\r\n", block, b"" if revisit else payload, END]
    member = b"".join([*map(packer.compress, parts), packer.flush()])
    if member[-1]:
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def write_archives(pages: DataFrame, location: str, written_at: datetime | str | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` of all ``pages`` as archive files in a new folder.

    Of pages with the same html of at least 100 bytes, the one with the smallest id is stored and the
    others refer to it. Null html is an empty payload; a null url is left out. A row that repeats the
    smallest id is stored again. Rows without an id refer to the stored page like any other,
    or are stored if no equal page has an id. Other columns are not read.
    """
    date = (utc(written_at) or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = with_computed(pages.select("page_id", "url", payload.alias("payload")), {"digest": F.sha2("payload", 256)})
    size = F.length("payload").cast("long")
    groups = materialize(
        hashed.groupBy("digest").agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("copies"), F.max(size).alias("size")
        )
    )
    rows, volume = groups.agg(F.sum("copies"), F.sum(F.col("copies") * F.col("size"))).first()
    repeated = groups.where((F.col("copies") > 1) & (F.col("size") >= SMALLEST_REVISIT))
    # Fewer than a thousand payloads can each make up more than a thousandth of the pages.
    often = F.col("copies") * 1000 > (rows or 0)
    frequent = repeated.where(often).select("digest", F.col("first_id").alias("frequent_first"))
    others = repeated.where(~often).select(F.col("digest").alias("place"), "first_id")
    spread = F.when(F.col("frequent_first").isNotNull(), F.xxhash64("page_id").cast("string")).otherwise(F.col("digest"))
    placed = (
        hashed.join(F.broadcast(frequent), "digest", "left")
        .withColumn("place", spread)
        .repartition(int((volume or 0) // FILE_BYTES) + 1, "place")
        .join(others.hint("shuffle_hash"), "place", "left")
    )
    first = F.coalesce("frequent_first", "first_id")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                made = [_record(page, date) for page in batch.slice(start, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    (
        placed.select(
            "page_id", "url", "payload", "digest",
            F.when(~first.eqNullSafe(F.col("page_id")), first).alias("refers_to"),
        )
        .mapInArrow(records, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", LAST_BYTE)
        .text(location)
    )


CANDIDATE = re.compile(rb"\x1f\x8b\x08|WARC/[01]\.")
VERSION = re.compile(rb"WARC/[01]\.\d+\r\n")
MOST_HEAD_BYTES = 1 << 16


def _inflate(data: bytes, start: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``start``, or None if it fails its checks."""
    unpacker, parts, at = zlib.decompressobj(wbits=31), [], start
    try:
        while not unpacker.eof and at < len(data):
            parts.append(unpacker.decompress(data[at : at + 65536]))
            at += 65536
    except zlib.error:
        return None
    return (b"".join(parts), min(at, len(data)) - len(unpacker.unused_data)) if unpacker.eof else None


def _matches(content: bytes, stated: str) -> bool:
    """Whether a digest such as ``sha1:...``, in hexadecimal or base 32, fits; unknown kinds do."""
    kind, _, value = stated.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(kind, content).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")


def _parse(data: bytes, start: int) -> tuple[dict, int] | None:
    """The record at ``start`` and its end, or None if it fails its checks."""
    version = VERSION.match(data, start)
    head_end = data.find(END, start, start + MOST_HEAD_BYTES)
    if not version or head_end < 0:
        return None
    lines = re.sub(rb"\r\n[ \t]+", b" ", data[version.end() : head_end]).decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]+", length):
        return None
    first, end = head_end + 4, head_end + 4 + int(length)
    if data[end : end + 4] != END:
        return None
    block, kind = data[first:end], fields.get("warc-type")
    payload, http = block, {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(END)
        http = {n.strip().lower(): v.strip() for n, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n"))}
    stated, size = fields.get("warc-payload-digest", ""), len(payload)
    if not _matches(block, fields.get("warc-block-digest", "")):
        return None
    if kind == "revisit":
        payload, size = None, http.get("content-length", "")
        size = int(size) if re.fullmatch("[0-9]{1,18}", size) else None
        digest = stated.partition(":")[2].lower() if stated.startswith("sha256:") else None
    else:
        digest = hashlib.sha256(payload).hexdigest()
        whole = "transfer-encoding" not in http
        if whole and stated.lower() != f"sha256:{digest}" and not _matches(payload, stated):
            return None
    return {
        "warc_type": kind,
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "warc_date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }, end + 4


def _records(data: bytes, start: int) -> tuple[list[dict], int] | None:
    """The records of the gzip member, or the plain record, at ``start``, and where it ends."""
    if data[start : start + 3] != b"\x1f\x8b\x08":
        parsed = _parse(data, start)
        return parsed and ([parsed[0]], parsed[1])
    member = _inflate(data, start)
    if member is None:
        return None
    content, end = member
    inside = list(salvage(content)) if VERSION.match(content) else [] if not content else [(0, len(content), None)]
    records = [record for _, _, record in inside]
    return (records, end) if records != [None] else None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """First byte, end and content of every sound record of an archive file; None as content marks a gap.

    Line ends between records are no gap. Records inside a member that
    holds several have the member's place.
    """
    at, lost = 0, None
    while at < len(data):
        found = _records(data, at)
        if found:
            if lost is not None:
                yield lost, at, None
                lost = None
            for record in found[0]:
                yield at, found[1], record
            at = found[1]
            continue
        if data[at : at + 2] == b"\r\n" and lost is None:
            at += 2
            continue
        lost = at if lost is None else lost
        following = CANDIDATE.search(data, at + 1)
        at = following.start() if following else len(data)
    if lost is not None:
        yield lost, len(data), None


RECORD = pa.schema(
    [
        ("path", pa.string()),
        ("first_byte", pa.int64()),
        ("end_byte", pa.int64()),
        ("warc_type", pa.string()),
        ("record_id", pa.string()),
        ("target_uri", pa.string()),
        ("warc_date", pa.string()),
        ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_archives(spark: SparkSession, location: str, payloads: bool = True) -> DataFrame:
    """All records of the archive files under ``location``, compressed or plain, one row each.

    Damaged stretches come as rows with the type ``gap`` and only ``path``, ``first_byte`` and ``end_byte``.
    ``payload_digest`` is the SHA-256 of the payload, in lower-case hexadecimal; revisits have no payload and
    state the size and digest of the one they refer to. Without ``payloads`` that column is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, volume = [], 0
                for first, end, record in salvage(content.as_py()):
                    record = record or {"warc_type": "gap"}
                    row = {"path": path.as_py(), "first_byte": first, "end_byte": end, **record}
                    volume += len(row.get("payload") or b"") if payloads else 200
                    rows.append(row if payloads else {**row, "payload": None})
                    if volume > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, volume = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").load(location).select("path", "content")
    return files.mapInArrow(
        read,
        "path string, first_byte long, end_byte long, warc_type string, record_id string, target_uri string, "
        "warc_date string, refers_to string, payload_bytes long, payload_digest string, payload binary",
    )
