from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.mixing import MOST_BLOCKS, block_size, block_slots, in_mixed_order, mix_sources, stretches


HOT = {"hot": 2_000_000**0.7} | {f"s{k}": 210_526**0.7 for k in range(19)}


@pytest.mark.parametrize(
    "weights",
    [{"a": 1, "b": 1, "c": 1}, {"a": 0.61, "b": 0.3, "c": 0.08, "d": 0.01}, {k: k + 1 for k in range(20)}, {"a": 0.7, "b": 0.2999, "c": 0.0001}, HOT],
)
def test_no_source_is_ever_a_block_away_from_its_weight(weights):
    slots = block_slots({k: int(60_000 * w / sum(weights.values())) + 1 for k, w in weights.items()}, weights)
    length = sum(map(len, slots.values()))
    assert length > 50_000 and sorted(np.concatenate(list(slots.values()))) == list(range(length))
    for name, taken in slots.items():
        seen = np.cumsum(np.bincount(taken, minlength=length))
        target = np.arange(1, length + 1) * (weights[name] / sum(weights.values()))
        assert np.abs(seen - target).max() < 1 + 1e-6


def test_ten_billion_rows_take_a_bounded_plan():
    rows = {"hot": 3_400_000_000} | {f"s{k}": 330_000_000 + k for k in range(20)}
    weights = {k: n**0.7 for k, n in rows.items()}
    size = block_size(sum(rows.values()), 16)
    plan = list(stretches(rows, weights, size))
    assert sum(len(s.begins) for s in plan) <= MOST_BLOCKS + len(rows)
    for name, n in rows.items():
        assert sum(s.end - s.first for s in plan if s.source == name) == -(-n // size)
    first = [s for s in plan if s.first == 0]
    for s in first:
        # before its nth block begins, a source has had n blocks, less than one off its share
        assert np.abs(s.begins / size * s.weight - np.arange(s.end)).max() < 1 + 1e-6
    assert block_size(16_000_000, 16) == 16


def test_a_source_runs_over_several_pieces_of_the_plan(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.mixing.PIECE_BLOCKS", 7)
    docs = spark.range(900).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'a', 'b') AS source")
    got = sorted(mix_sources(docs, {"a": 0.5, "b": 0.5}, block_rows=2).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(900))
    assert Counter(r.source for r in got[:400]) == {"a": 200, "b": 200}


def test_every_row_has_its_own_place_and_shares_hold(spark):
    sizes = {"big": 2000, "mid": 700, None: 90, "one": 1}
    rows = [(len(str(k)) * 10_000 + i, k, 0) for k, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position int")
    weights = {"big": 0.5, "mid": 0.3, None: 0.1, "one": 0.1}
    got = sorted(mix_sources(docs, weights, block_rows=4).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(len(rows)))
    assert Counter(r.doc.doc_id for r in got) == Counter(r[0] for r in rows)
    for s in stretches(sizes, weights, 4):
        here = [r.source for r in got if s.source == r.source and r.weight == s.weight]
        assert len(here) <= (s.end - s.first) * 4
    early = Counter(r.source for r in got[100:900])
    assert abs(early["big"] / 800 - 0.5 / 0.9) < 0.02 and abs(early["mid"] / 800 - 0.3 / 0.9) < 0.02
    ordered = [r.doc_id for r in in_mixed_order(docs, weights=weights, block_rows=4).collect()]
    assert ordered == [r.doc.doc_id for r in got]
    assert mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="without a weight"):
        mix_sources(docs, {"big": 1})
