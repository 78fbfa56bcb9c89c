"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm.simhash import fingerprint_links, near_links, simhash_components, text_fingerprint


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], radius: int = 3) -> list[int]:
    """For each fingerprint the first one that it is connected to."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints():
    texts = ["", "   ", "One", "one TWO", "a b c", "a\tb\x0bc  d", "É é x y z \x1f w", "copy " * 70_000 + "end"]
    assert [text_fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_tiles_connect_all_near_prints():
    rng = random.Random(3)
    near = [rng.getrandbits(64)]
    for _ in range(150):  # a chain and a cloud of near fingerprints
        near.append(rng.choice(near[-3:]) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = list(dict.fromkeys(near + [rng.getrandbits(64) for _ in range(50)]))
    rng.shuffle(prints)
    signed = np.array(prints, np.uint64).view(np.int64)
    a, b = near_links(signed[:90], signed[90:], 3)
    assert len(a) < len(prints) and (np.bitwise_count((signed[:90, None] ^ signed[90:]).view(np.uint64)) <= 3).any()
    across = [(i, j) for i in range(90) for j in range(90, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert joined(len(prints), across) == joined(len(prints), [(list(signed).index(x), list(signed).index(y)) for x, y in zip(a, b, strict=True)])


def joined(n: int, links: list[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    for _ in range(n):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return label


def test_components(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 2, 40, 200]))) for _ in range(60)]
    texts += [t + " more" for t in texts[:30]] + ["Twice said"] * 40 + [None, "\t"]
    rows = [(None if i in (61, 95) else 2 * i, t, i) for i, t in enumerate(texts)]
    got = simhash_components(spark.createDataFrame(rows, "doc_id long, text string, component long")).collect()
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    label, least = groups_of(prints), {}
    for (doc_id, _, _), group in zip(rows, label, strict=True):
        if doc_id is not None:
            least[group] = min(doc_id, least.get(group, doc_id))
    want = [(-1 if r[0] is None else r[0], p, least.get(g)) for r, p, g in zip(rows, prints, label, strict=True)]
    found = [(-1 if r.doc_id is None else r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_many_tiles_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.simhash.TILE", 8)
    prints = [0xFFFF ^ (1 << i) ^ (1 << j) for i in range(16) for j in range(i)]  # one cell, all of them near each other
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(prints.index(r.a), prints.index(r.b)) for r in fingerprint_links(df).collect()]
    assert set(joined(len(prints), links)) == {0}
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).where(F.col("component_id").isNotNull()).count() == 0
