"""Phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyhouse.llm.collocations import collocations, phrase_scores

SCHEMA = "text string, lang string, gram string"


def expected(rows, at_least=10, first=2000):
    counts = defaultdict(Counter)
    for text, lang, _ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    want = []
    for lang, f in counts.items():
        n = sum(c for words, c in f.items() if len(words) == 1)
        phrases = {words: a for words, a in f.items() if len(words) > 1 and a >= at_least}
        covered = {part for words, a in phrases.items() if len(words) == 3 for part in (words[:2], words[1:]) if 2 * a >= f[part]}
        scored = []
        for words, a in phrases.items():
            if words not in covered:
                score, _, l, r = min((1_000_000 * a * a // (f[words[:k]] * f[words[k:]]), k, f[words[:k]], f[words[k:]]) for k in range(1, len(words)))
                scored.append((-score, -a, " ".join(words).encode(), l, r))
        want += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:first], 1)]
    return want


def test_phrases_of_odd_texts(spark):
    rng = random.Random(2)
    words = ["the", "The", "of", "new", "york", "city", "é", " ", "a\x0eb", "x"]
    texts = [" ".join(rng.choices(words, weights=range(10, 0, -1), k=rng.randrange(1, 60))) for _ in range(300)]
    texts = [re.sub(" (?=[tx])", rng.choice([" ", "  ", "\t", ", ", "\n", "!"]), t) for t in texts] + [None, "", " ", "..", "ab ab ab " * 3000]
    rows = [(t, rng.choice([None, "und", "en", "en", "en", ""]), "g") for t in texts]
    rows += [("Under the general public license of this work", "en", "g")] * 12
    df = spark.createDataFrame(rows, SCHEMA)
    got = collocations(df).collect()
    assert sorted(tuple(r)[:8] for r in got) == sorted(expected(rows))
    few = collocations(df, at_least=3, first=5).collect()
    assert sorted(tuple(r)[:8] for r in few) == sorted(expected(rows, 3, 5))
    assert {r.passage for r in got if r.phrase == "general public license"} == {"under the general public license of this work"}
    assert all(f" {r.phrase} " in f" {r.passage} " for r in got)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(None, None, None)], SCHEMA)).collect() == []


def test_scores_beyond_64_bits(spark):
    f = [9_000_000_000_000_001, 9_100_000_000_000_003, 9_200_000_000_000_007]
    phrases = spark.createDataFrame([("en", "a b", f[0])], "lang string, gram string, f long")
    counts = spark.createDataFrame([("en", "a", f[1]), ("en", "b", f[2])], "lang string, gram string, f long")
    assert phrase_scores(phrases, counts).select(F.col("score")).first().score == 1_000_000 * f[0] ** 2 // (f[1] * f[2])
