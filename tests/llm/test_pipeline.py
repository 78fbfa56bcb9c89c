from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline
from tallyhouse.llm.work_tables import saved
from tallyhouse.session import new_work_dir


def test_each_stage_acts_and_clean_documents_stay(spark, sf0001):
    rng = random.Random(8)
    source = spark.read.parquet(f"{sf0001}/documents.parquet")
    passage = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    # prose of the corpus in a new order, and letters at random; both are made up for the test
    words = " ".join(r.text for r in source.where("lang = 'en' AND length(text) > 500").orderBy("doc_id").limit(20).collect()).split()
    clean = " ".join(rng.sample(words, 300))
    gibberish = " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(200))
    added = [
        (9001, clean, "en", "new", 0, "x"),
        (9002, clean.upper() + " once more", "en", "new", 0, "x"),
        (9003, "1234 ... 5678", "en", "new", 0, "x"),
        (9004, None, None, None, None, None),
        (9005, passage, "en", "new", 0, "x"),
        (9006, gibberish, None, "new", 0, "x"),
        (9001, clean, "en", "new", 0, "x"),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, shard string"
    extra = spark.createDataFrame(added, schema)
    tables = new_work_dir(spark, "tables")
    source.selectExpr("*", "'old' AS shard").unionByName(extra).write.parquet(f"{tables}/documents.parquet")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{tables}/benchmark.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "place"]
    rows = result.collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(got)
    assert 9001 in got and not {9002, 9003, 9004, 9005, 9006} & set(got)
    texts = {r.doc_id: r.text for r in source.collect()}
    assert len(got) > 0.6 * len(texts)
    assert all(r.text == texts[i] for i, r in got.items() if i in texts)
    assert max(Counter(r.text for r in got.values()).values()) == 1
    places = defaultdict(list)
    for r in got.values():
        places[r.shard].append(r.place)
    assert all(sorted(x) == list(range(len(x))) for x in places.values())


def test_the_beginning_of_each_shard_follows_the_mix(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "repeat('x', 40) AS text", "IF(id < 6000, 'hot', 's' || id % 10) AS source")
    mixed = saved(corpus_pipeline.mixed_by_source(spark, docs, ""), "mixed")
    rows = corpus_pipeline.in_shards(spark, mixed, "").collect()
    sizes = Counter(r.shard for r in rows)
    early = Counter(r.source for r in rows if r.place < 0.4 * sizes[r.shard])
    weight = 6000**0.7 / (6000**0.7 + 10 * 600**0.7)
    assert abs(early["hot"] / early.total() - weight) < 0.03 and weight < 0.35


def test_an_empty_table_goes_through(spark, sf0001):
    tables = new_work_dir(spark, "tables")
    spark.read.parquet(f"{sf0001}/documents.parquet").limit(0).write.parquet(f"{tables}/documents.parquet")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{tables}/benchmark.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
