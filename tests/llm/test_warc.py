from __future__ import annotations

import gzip
import hashlib
import io
import random

from pyspark.sql import functions as F

from tallyhouse.llm.warc import GZIP_MAGIC, read_archives, read_range, write_archives
from tallyhouse.session import new_work_dir


def test_pages_come_back_whole(spark):
    rng = random.Random(3)
    rows = [(i, f"http://made.up/{i}", "".join(rng.choices("<p>añ日 \r\n", k=rng.choice([0, 50, 300, 5000])))) for i in range(300)]
    rows += [(400 + i, "http://made.up/\r\nX: y", rows[7][2] + "c" * 200) for i in range(40)]
    rows += [(500, None, None), (501, "u", "short"), (502, "u", "short"), (None, "u", "n" * 200), (-4, "u", "n" * 200), (503, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int").repartition(3)
    folder = new_work_dir(spark, "archives")
    assert write_archives(pages, folder) == len(rows)
    firsts: dict[str, int] = {}
    for page_id, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        if len((html or "").encode()) >= 100:
            firsts.setdefault(html, page_id)
    want = []
    for page_id, _, html in rows:
        data, first = (html or "").encode(), firsts.get(html, page_id)
        revisit = first != page_id
        want.append((f"urn:page:{'' if page_id is None else page_id}", "revisit" if revisit else "response", f"urn:page:{first}" if revisit else None,
                     hashlib.sha256(data).hexdigest(), len(data), None if revisit else data))
    for split in (700, 32 << 20):
        got = read_archives(spark, folder, split_bytes=split).select("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
        assert sorted(map(repr, ((*r[:5], None if r[5] is None else bytes(r[5])) for r in got.collect()))) == sorted(map(repr, want))
    assert write_archives(pages.limit(0), new_work_dir(spark, "archives")) == 0


def test_magic_inside_a_record_begins_none():
    inner = GZIP_MAGIC + b"\x00" * 20
    records = [b"WARC/1.1\r\n" + inner * 3 + bytes([k]) for k in range(5)]
    members = [gzip.compress(r, 0) for r in records]  # stored, so that the magic shows
    data = b"".join(members)
    found = [r for start in range(0, len(data), 7) for r in read_range(io.BytesIO(data), start, min(start + 7, len(data)))]
    assert found == records


def test_links_use_the_whole_payload(spark):
    pages = spark.range(10).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("x" * 100), (F.col("id") % 2).cast("string")).alias("html"))
    folder = new_work_dir(spark, "archives")
    write_archives(pages, folder)
    assert read_archives(spark, folder).where("record_type = 'response'").count() == 2
