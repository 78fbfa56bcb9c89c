from __future__ import annotations

from collections import Counter, defaultdict

from tallyhouse.llm.sharding import assign_slots, read_slot_map, shard_documents
from tallyhouse.session import new_work_dir


def test_shards_are_whole_even_and_gapless(spark):
    rows = [(i, "x" * (i % 97) * 3, "clash") for i in range(3000)] + [(None, None, None), (None, ""), (5, "x" * 15), (5000, "é" * 9000)]
    rows = [(*r, None)[:3] for r in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_documents(docs, 7, new_work_dir(spark, "map")).collect()
    assert Counter((r.doc.doc_id, r.doc.text) for r in got) == Counter(r[:2] for r in rows)
    assert all(r["size"] == len((r.doc.text or "").encode()) + 8 for r in got)
    places, loads = defaultdict(list), Counter()
    for r in got:
        places[r.shard].append(r.place)
        loads[r.shard] += r["size"]
    assert all(sorted(x) == list(range(len(x))) for x in places.values()) and set(places) == set(range(7))
    assert max(loads.values()) - min(loads.values()) <= 300
    assert shard_documents(docs.limit(0), 7, new_work_dir(spark, "map")).count() == 0


def test_places_follow_a_given_order(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.sharding.ORDER_ROWS", 100)
    docs = spark.range(2000).selectExpr("id AS doc_id", "'text' AS text", "id * 7 % 2000 AS turn")
    shards = defaultdict(list)
    for r in shard_documents(docs, 3, new_work_dir(spark, "map"), order_col="turn").collect():
        shards[r.shard].append((r.place, r.doc.turn))
    for placed in shards.values():
        placed.sort()
        assert [p for p, _ in placed] == list(range(len(placed))) and placed == sorted(placed, key=lambda x: x[1])
    assert sum(map(len, shards.values())) == 2000


def test_rebalancing_edits_few_slots(spark):
    sizes = {slot: 50 + slot * 7 % 100 for slot in range(2000)}
    first = assign_slots(sizes, 10)
    assert assign_slots(sizes, 10, first) == first
    grown = assign_slots(sizes, 11, first)
    moved = {slot for slot in sizes if grown[slot] != first[slot]}
    assert len(moved) < 2000 / 11 * 1.2
    loads = Counter()
    for slot, shard in grown.items():
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) < 400
    docs = spark.createDataFrame([(i, "text") for i in range(500)], "doc_id long, text string")
    path = new_work_dir(spark, "map")
    shard_documents(docs, 3, path, slots=64)
    shard_documents(docs, 4, path, version=2, slots=64)
    old, new = read_slot_map(spark, path, 1), read_slot_map(spark, path, 2)
    assert set(new.values()) == {0, 1, 2, 3} and sum(old[k] != new[k] for k in old) < 25
