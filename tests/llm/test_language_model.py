from __future__ import annotations

import glob
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language_model
from tallyhouse.llm.language_model import discounts, score_texts, train
from tallyhouse.session import new_work_dir


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def plain_model(texts: list[str | None]):
    """The same model from dictionaries: a function from a text to its scores."""
    words, pairs, triples = Counter(), Counter(), Counter()
    for text in texts:
        own = tokens(text)
        words.update(own)
        pairs[None, own[0]] += 1
        triples.update(zip([None, *own], own, own[1:]))
    pairs.update((second, third) for _, second, third in triples)
    seconds = Counter(second for _, second in pairs)
    after = defaultdict(list)
    for gram, n in [*pairs.items(), *triples.items()]:
        after[gram[:-1]].append(n)
    kinds = lambda counts: [sum(n == k for n in counts) for k in (1, 2, 3, 4)]
    offs = {2: discounts(kinds(pairs.values())), 3: discounts(kinds(triples.values()))}
    alone_off = discounts(kinds(seconds.values()))
    rest = sum(alone_off[min(n, 3)] for n in seconds.values()) / len(pairs)

    def score(text):
        base = paired = 0.0
        own = tokens(text)
        for at, word in enumerate(own):
            base += math.log10((words[word] + 1) / (sum(words.values()) + len(words) + 1))
            alone = seconds[word]
            chance = (alone - alone_off[min(alone, 3)]) / len(pairs) + rest / (len(words) + 1)
            for size, counts in ((2, pairs), (3, triples)):
                gram = tuple([None, *own][max(at + 2 - size, 0) : at + 2])
                if len(gram) == size and (found := after.get(gram[:-1])):
                    n, off = counts[gram], offs[size]
                    chance = (n - off[min(n, 3)] + sum(off[min(k, 3)] for k in found) * chance) / sum(found)
            paired += math.log10(chance)
        return len(own), sum(words[t] > 0 for t in own), sum(words.values()), base, paired

    return score


def test_agrees_with_a_model_in_dictionaries(spark, sf0001, monkeypatch):
    monkeypatch.setattr(language_model, "RUN_TOKENS", 3000)
    monkeypatch.setattr(language_model, "RANGE_TOKENS", 5000)
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(90).collect()]
    texts += [None, "", " \x0b\n", "É é ABC abc", "the of " * 3000, texts[0], "never-seen words-only here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train(docs.where("doc_id % 3 != 0"))
    want = plain_model([t for i, t in enumerate(texts) if i % 3])
    got = {r.doc_id: r for r in score_texts(docs, model).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(want(text), rel=1e-9), text
        assert r.perplexity == pytest.approx(10 ** (-r.score / r.n_tokens))


def test_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("a b a c",), ("a b b",), ("c a b d a b",)], "text string")
    model = train(docs).open()
    ids = np.arange(model.vocabulary + 1)
    start = model.vocabulary + 1
    keys = model.keys_of_pairs(np.arange(model.text_start)).astype(np.int64)
    contexts = [(int(key) % 2**32, pair) for pair, key in enumerate(keys)] + [(start, model.text_start), (0, model.text_start + 1)]
    for before, context in contexts:
        logs = model.log_probabilities(ids, np.full(len(ids), before), np.full(len(ids), context))
        assert (10.0**logs).sum() == pytest.approx(1)


def test_model_of_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = score_texts(docs, train(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)


def test_counts_beyond_32_bits_stay_whole(spark):
    keys, counts = np.array([5, 9, 2**63], np.uint64), np.array([2**32 - 1, 3, 2**40])
    batch = language_model.run_batch(keys, counts, np.zeros(3, np.int64))
    runs = spark.createDataFrame(batch.to_pylist() * 2, language_model.RUNS)
    folder = new_work_dir(spark, "large-counts")

    def write(at, keys, counts):
        language_model._write_range(folder, at, keys, counts[:, 0])
        yield pa.RecordBatch.from_pylist([{"total": int(counts.sum())}])

    assert language_model.merged_ranges(runs, 1, write, "total long").first().total == 2 * counts.sum()
    found = language_model.SortedRanges(folder, 1).find(np.array([5, 7, 9, 2**63], np.uint64))[2]
    assert found.tolist() == [2 * (2**32 - 1), 0, 6, 2**41]


def test_more_words_than_ids_are_an_error():
    language_model.require_room(2**32 - 2, 2**32 - 2)
    for words, pairs in ((2**32 - 1, 0), (2**32 - 2, 2**32 - 1)):
        with pytest.raises(OverflowError):
            language_model.require_room(words, pairs)


def test_model_takes_few_bytes_for_each_word_pair(spark):
    rng = np.random.default_rng(1)
    texts = [(" ".join(map(str, rng.integers(0, 3000, 500))),) for _ in range(100)]
    model = train(spark.createDataFrame(texts, "text string"))
    sizes = {name: sum(os.path.getsize(f) for f in glob.glob(f"{model.folder.removeprefix('file:')}/{name}/[0-9]*")) for name in ("pairs", "pair-stats")}
    assert model.text_start > 40_000
    assert sizes["pairs"] < 9.1 * model.text_start
    assert sizes["pair-stats"] < 5.1 * model.text_start


def test_large_counts_stand_apart_from_small_ones(tmp_path):
    rows = np.array([[1, 0], [254, 255], [0, 2**40], [3, 4]])
    with open(tmp_path / "counts", "wb") as out:
        language_model.Counts.write(out, rows)
    table = language_model.Counts(np.fromfile(tmp_path / "counts", np.uint8), 2)
    assert table.rows(slice(None)).tolist() == rows.tolist()
    assert table.rows(np.array([2, 0, 1, 2])).tolist() == rows[[2, 0, 1, 2]].tolist()


def test_packed_keys_stay_whole():
    for keys in ([7], [0, 2**64 - 1], [3, 3, 4, 300], sorted({0, 1, 2**63, 2**63 + 1})):
        assert language_model.unpacked(language_model.packed(np.array(keys, np.uint64))).tolist() == keys
