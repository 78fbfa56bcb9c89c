from __future__ import annotations

import random
import re

from tallyhouse.llm.decontamination import (
    benchmark_terms,
    contamination,
    postings,
    proximity_matches,
    without_contaminated,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, items: list[tuple[int | None, str | None]], n: int) -> tuple[int, int, list[str]]:
    """Words, hit words and items, by trying every window at every place."""
    doc, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(n, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == item[i : i + size]:
                    hit.update(range(at, at + size))
                    ids |= {str(item_id)} if item_id is not None else set()
    return len(doc), len(hit), sorted(ids)


def made_up(rng: random.Random):
    vocabulary = ["the", "of", "Und", "É", "é", "x1", "日本", "rare", "a", "b"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(12)]
    items += [(12, None), (13, "..."), (None, "no id but seven words in here"), (3, items[5][1]), items[4], (14, "the the the the the")]
    docs: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, "?!"), (None, "the no id but seven words in here"), (None, "x1")]
    for _ in range(60):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 25)))]
        for _ in range(rng.randint(0, 3)):
            item = words(rng.choice(items)[1])
            cut = rng.randint(0, 3)
            parts += [", ".join(item[cut:]).upper(), rng.choice(vocabulary)]
        docs.append((len(docs), "\n".join(parts)))
    return items, [*docs, docs[-1], (len(docs), "the " * 20_000)]


def test_agrees_with_trying_every_window(spark):
    for seed, n in ((1, 5), (2, 13)):
        items, rows = made_up(random.Random(seed))
        docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, pos int")
        got = contamination(docs, spark.createDataFrame(items, "item_id long, text string"), window=n).collect()
        want = [(i, *expected(t, items, n)) for i, t in rows]
        assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r.item_ids) for r in got) == sorted((i or -1, *x) for i, *x in want)
        assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in got)


def test_stage_keeps_clean_documents_and_takes_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    rows = [(1, "zero one two three four five"), (2, "one two three four"), (3, None), (None, "x"), (None, "one two three four five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.text or "") for r in without_contaminated(docs, items).collect()) == [
        (-1, "x"), (2, "one two three four"), (3, "")]
    assert without_contaminated(docs, items.limit(0)).count() == 5
    assert without_contaminated(docs.limit(0), items).count() == 0


def test_words_of_an_item_close_together(spark):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a blue x red y green"), (2, "red green a b c d blue"), (3, "red green")], "doc_id long, text string")
    terms = benchmark_terms(items)
    index = postings(docs, terms.select("term").distinct())
    assert [(r.doc.doc_id, r.item_id, r.pos) for r in proximity_matches(index, terms, span=5).collect()] == [(1, "1", 1)]
