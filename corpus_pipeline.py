"""Prepare a training corpus: clean, deduplicate, mix and shard the documents.

Each stage takes the documents that the one before it kept. ``run`` writes what
a stage returns to the session's shared work folder and hands the next stage a
scan of it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import without_contaminated
from tallyhouse.llm.language_id import identify_languages, train_languages
from tallyhouse.llm.mixing import in_mixed_order
from tallyhouse.llm.sharding import shard_documents
from tallyhouse.llm.similarity_join import one_of_each_class
from tallyhouse.llm.work_tables import saved
from tallyhouse.session import new_work_dir


def in_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the corpus."""
    models = train_languages(docs, "doc_id", "text", "lang")
    return identify_languages(docs, models).where("NOT rejected").select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return one_of_each_class(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return without_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in the order of a mix in which large sources weigh less than their size.

    Adds each document's ``mix_position``, which the shards follow.
    """
    return in_mixed_order(docs, position_col="mix_position")


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents to shards of near equal bytes, each in the order of the mix.

    Adds ``shard`` and the ``place`` in it, which replace columns of those names.
    """
    dealt = shard_documents(docs, jobs.SHARDS, new_work_dir(spark, "slot-map"), order_col="mix_position")
    computed = ("shard", "place", "mix_position")
    kept = [dealt["doc"][name].alias(name) for name in docs.columns if name.lower() not in computed]
    return dealt.select(*kept, "shard", "place")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language identification", in_known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixing", mixed_by_source),
    ("sharding", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
