"""WARC archives of web pages: a parallel writer and a splittable reader.

Each record is a gzip member of its own. The reader's tasks therefore need no
index: each gets a range of bytes, looks for the first gzip magic that really
begins a record, and reads all records that begin within its range.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.file_store import open_store, write_whole

GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 16
MIN_REVISIT_BYTES = 100
RECORDS = (
    "record_id string, record_type string, uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def link_copies(pages: DataFrame, id_col: str, html_col: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add each page's digest and size, and the first page with the same payload.

    Payloads under ``min_bytes`` are never linked. Adds ``digest``,
    ``payload_bytes`` and ``refers_to``, which is null for the first page.
    """
    html = F.coalesce(html_col, F.lit(""))
    sized = pages.withColumns({"digest": F.sha2(html, 256), "payload_bytes": F.octet_length(html).cast("long")})
    firsts = (
        sized.where(F.col("payload_bytes") >= min_bytes)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min(id_col).alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    linked = sized.join(firsts, F.col("digest") == F.col("same"), "left")
    return linked.withColumn("refers_to", F.when(F.col(id_col).eqNullSafe(F.col("first")), None).otherwise(F.col("first")))


def _record(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    payload = (row["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {uri}"] if uri else []),
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        *(
            [
                f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            ]
            if revisit
            else []
        ),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    level: int = 4,
    date: datetime | None = None,
) -> int:
    """Write one record for each page and return how many there are.

    A page whose payload of 100 bytes or more equals that of a page with a
    smaller id becomes a revisit record without the payload. A null payload is
    empty; pages with a null id get an empty name and are never referred to
    where another page has the payload. Each partition of the pages gives one
    archive.
    """
    date = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    slim = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get(), 0

        def records(out) -> None:
            nonlocal count
            for batch in batches:
                for piece in range(0, batch.num_rows, 256):
                    for row in batch.slice(piece, 256).to_pylist():
                        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                        out.write(packer.compress(_record(row, date)) + packer.flush())
                        count += 1

        write_whole(f"{folder}/pages-{task.partitionId():06d}.warc.gz", str(task.taskAttemptId()), records)
        yield pa.RecordBatch.from_arrays([pa.array([count])], ["records"])

    linked = link_copies(slim, "page_id", "html").select("page_id", "url", "html", "digest", "refers_to")
    return linked.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


class _Window:
    """Bytes of a file from some place on, read as they are asked for."""

    def __init__(self, file, at: int):
        self.file, self.at, self.held = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        got = self.file.read(READ_BYTES)
        self.held += got
        return bool(got)

    def drop(self, n: int) -> None:
        self.held, self.at = self.held[n:], self.at + n


def _begins_record(window: _Window) -> bool:
    """Whether the member at the window's start decodes to a WARC header."""
    while True:
        try:
            head = zlib.decompressobj(31).decompress(window.held, 5)
        except zlib.error:
            return False
        if len(head) == 5 or not window.more():
            return head == b"WARC/"


def _seek_record(window: _Window, end: int) -> bool:
    """Move to the first record that begins before ``end``."""
    while window.at < end:
        found = window.held.find(GZIP_MAGIC)
        if found >= 0:
            window.drop(found)
            if window.at < end and _begins_record(window):
                return True
            window.drop(1)
        else:
            window.drop(max(0, len(window.held) - 2))
            if not window.more():
                return False
    return False


def read_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records of an archive that begin within a range of its bytes."""
    window = _Window(file, start)
    while _seek_record(window, end):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            parts.append(unpacker.decompress(window.held))
            window.drop(len(window.held) - len(unpacker.unused_data))
            if not unpacker.eof and not window.more():
                raise ValueError(f"the archive ends inside the record before byte {window.at}")
        yield b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    revisit = headers["warc-type"] == "revisit"
    return {
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "record_type": headers["warc-type"],
        "uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_bytes": int(_headers(http).get("content-length", len(payload))) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, folder: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read all records of a folder's ``.warc.gz`` files, several tasks to a large file.

    A revisit record has the size and digest of the payload, not the payload.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    ranges = files.select("path", "length").where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    )
    schema = pa.schema(
        [(k, pa.string()) for k in ("record_id", "record_type", "uri", "refers_to", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = open_store(split["path"])
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for record in read_range(file, split["start"], min(split["start"] + split_bytes, split["length"])):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    # The rows are tiny but stand for much work, so each range is a task; a fixed number keeps them apart.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)
