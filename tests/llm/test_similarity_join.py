from __future__ import annotations

import random
import re

import numpy as np

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.similarity_join import one_of_each_class, prefix_depth, similar_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngrams(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Classes and links by comparing every pair."""
    sets = {i: ngrams(text) for i, text in rows}
    near = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    found = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        found[i] = (min(seen), len(near[i]))
    return found


def made_up_texts(rng: random.Random) -> list[tuple[int, str | None]]:
    words = [f"w{i}" for i in range(400)] + ["Éa", "ñu", "日本"]
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "... !"), (3, "one"), (4, "One."), (5, "two words"), (6, "...!")]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", ", ", "\n"]).join(copy)))
    rows.append((len(rows), "x" * 300_000 + " end"))
    rng.shuffle(rows)
    return rows


def test_agrees_with_every_pair_compared(spark):
    rows = made_up_texts(random.Random(5))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs).collect()}
    assert got == expected(rows)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.similarity_join.BLOCK_TEXTS", 5)
    rows = made_up_texts(random.Random(6))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(docs).collect()}
    assert got == expected(rows)


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (2, text.upper()), (9, text + " more"), (7, "clean text"), (None, text), (None, None), (8, "")]
    kept = one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, -1, 2, 7, 8]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert one_of_each_class(empty).count() == 0


def test_rows_that_repeat_an_id_stay_once(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(2, text, "a")] * 50 + [(3, text, "a")] * 9 + [(7, "clean text", "a"), (7, "clean text", "b"), (8, None, "a"), (8, None, "a"), (9, "alone", "a")]
    kept = one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert kept.columns == ["doc_id", "text", "source"]
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, text), (7, "clean text"), (8, None), (9, "alone")]


def test_components_of_a_long_path_and_a_star(spark):
    rng = np.random.default_rng(1)
    names = rng.permutation(60)
    path = [(int(names[i]), int(names[i + 1])) for i in range(59)]
    star = [(100, i) for i in range(101, 140)]
    got = connected_components(spark.createDataFrame([*path, *star, (5, 5), (None, 3)], "a long, b long")).collect()
    assert sorted((r.vertex, r.component) for r in got) == [(i, 0) for i in range(60)] + [(i, 100) for i in range(100, 140)]


def test_prefix_is_shortened_until_the_recall_is_met():
    assert prefix_depth(0.8, 20, 8, 0.999) == 5
    assert prefix_depth(0.8, 20, 8, 0.9) == 8
    assert prefix_depth(0.8, 1, 8, 0.999) == 1
