"""Language identification and quality: held-out accuracy and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import identify_languages, letters, train_languages
from tallyhouse.llm.language_model import hash_fold
from tallyhouse.llm.quality import fit_curve, score_quality, train_quality

ODD = [(-1, None, "x"), (-2, "", "x"), (-3, "12 ... !?", "x"), (-4, "日本語のテキストです。これは学習にない言語です。" * 20, "x")]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    models = train_languages(docs.where(hash_fold("doc_id", 4) != 2), "doc_id", "text", "lang")
    asked = docs.where(hash_fold("doc_id", 4) == 2).unionByName(spark.createDataFrame(ODD, docs.schema))
    got = {r.doc.doc_id: r for r in identify_languages(asked, models).collect()}
    held = [r for i, r in got.items() if i >= 0]
    assert np.mean([r.language == r.doc.lang for r in held]) > 0.97
    assert np.mean([r.rejected for r in held]) < 0.01 and all(0 <= r.score <= 1 for r in held)
    assert [(got[i].language, got[i].score) for i in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert all(got[i].rejected for i in (-1, -2, -3, -4))


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_a_language_that_was_not_learned_is_rejected(spark, sf001, unlearned):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").where("length(text) > 300")
    models = train_languages(docs.where(F.col("lang") != unlearned), "doc_id", "text", "lang")
    got = identify_languages(docs, models).select("doc.lang", "rejected").toPandas()
    assert got.rejected[got.lang == unlearned].mean() > 0.85
    assert got.rejected[got.lang != unlearned].mean() < 0.01


def test_nothing_to_learn_languages_from(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, language string")
    models = train_languages(docs.limit(0), "doc_id", "text", "language")
    assert {r.language for r in identify_languages(docs, models).collect()} == {"und"}


def test_letters_of_a_text_do_not_depend_on_its_neighbours():
    alone, _ = letters(["Ab, c1É"])
    codes, begins = letters(["zz", "", "Ab, c1É"])
    assert "".join(map(chr, alone)) == "  ab c é" and np.array_equal(codes[begins[2] :], alone)


def test_quality_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = hash_fold("doc_id", 5) == 0
    model = train_quality(docs.where(~held), labels)
    got = score_quality(docs.where(held), model).select("doc.doc_id", "score").join(labels, "doc_id").toPandas()
    good, bad = got.score[got.quality == 1].to_numpy(), got.score[got.quality == 0].to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.98
    assert (bad < 0.3).mean() > 0.9 and (good < 0.3).mean() < 0.02


def test_quality_of_documents_that_were_learned(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    learned = docs.where(hash_fold("doc_id", 5) != 0)
    got = score_quality(docs, train_quality(learned.unionByName(learned), labels)).select("doc.doc_id", "score").join(labels, "doc_id").toPandas()
    assert ((got.score >= 0.3) == (got.quality == 1)).mean() > 0.9


def test_a_repeated_row_counts_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").where("length(text) < 3000")
    one = docs.where("lang = 'de'").orderBy("doc_id").limit(1)
    many = docs.unionByName(one.crossJoin(spark.range(2000)).drop("id"))
    plain, repeated = (train_languages(df, "doc_id", "text", "lang") for df in (docs, many))
    assert np.allclose(plain.limit, repeated.limit) and np.allclose(plain.usual, repeated.usual)


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(-4, 1), (-3, None), (7, 0)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5] * 4
    assert score_quality(docs.limit(0), model).count() == 0


def test_curve_fits_known_chances():
    rng = np.random.default_rng(4)
    x = rng.normal(0, 0.01, 20_000)
    other = rng.normal(5, 1, 20_000)
    slopes, offset = fit_curve(np.stack([x, other], axis=1), rng.random(20_000) < 1 / (1 + np.exp(-(150 * x - other + 6))))
    assert abs(slopes[0] - 150) < 10 and abs(slopes[1] + 1) < 0.1 and abs(offset - 6) < 0.5
