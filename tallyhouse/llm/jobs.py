"""The corpus operators applied to whole tables: each job takes a session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.collocations import collocations
from tallyhouse.llm.decontamination import contamination
from tallyhouse.llm.language_id import identify_languages, train_languages
from tallyhouse.llm.language_model import hash_fold, score_texts, train
from tallyhouse.llm.manifest import build_manifest, folded_root, inclusion_proofs, record_digest, siblings_digest
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import score_quality, train_quality
from tallyhouse.llm.sharding import shard_documents
from tallyhouse.llm.similarity_join import similar_documents
from tallyhouse.llm.simhash import simhash_components
from tallyhouse.llm.token_files import read_documents, write_token_blocks
from tallyhouse.llm.vector_search import top_k
from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.session import new_work_dir

SHARDS = 24
END_OF_TEXT = 2
GOOD_FROM = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; a fifth of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = hash_fold("doc_id", 5) == 0
    model = train_quality(docs.where(~held_out), table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc.doc_id",
        (hash_fold("doc.doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document and its place there; the shards' bytes are near equal."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    dealt = shard_documents(docs, SHARDS, new_work_dir(spark, "slot-map"))
    return dealt.select(
        "doc.doc_id",
        "size",
        F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in a packed file of the whole corpus, read back from it."""
    path = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_blocks(table(spark, tables_dir, "documents"), path, tokenizer, END_OF_TEXT)
    return read_documents(spark, path, with_ids=False)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product with every hundredth one."""
    return top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    models = train_languages(docs.where(hash_fold("doc_id", 4) != 2), "doc_id", "text", "lang")
    return identify_languages(docs.select("doc_id", "text"), models).select(
        "doc.doc_id",
        (hash_fold("doc.doc_id", 4) == 2).alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "rejected",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in a mix in which large sources weigh less than their size."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix_sources(docs).select("doc.doc_id", "source", "weight", "position")


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read their records back."""
    folder = new_work_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), folder)
    page_id = F.regexp_extract("record_id", r"(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, folder).select(
        page_id.alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", r"(-?\d+)$", 1).try_cast("long").alias("refers_to"),
    )


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document under a model of six sevenths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs.where(hash_fold("doc_id", 7) != 2))
    return score_texts(docs, model).withColumn("held_out", hash_fold("doc_id", 7) == 2)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of each document among copies and near copies."""
    return similar_documents(table(spark, tables_dir, "documents"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of each document in a manifest of all, checked against a copy in which a seventh was altered.

    The altered documents claim one character more than they have.
    """
    docs = table(spark, tables_dir, "documents")
    altered = F.when(hash_fold("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    digests = [record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text")) for n in (F.col("n_chars"), altered)]
    records = docs.select("doc_id", "lang", digests[0].alias("digest"), digests[1].alias("found"))
    proofs = inclusion_proofs(build_manifest(records, "doc_id", "lang"))
    return proofs.withColumn("folded_root", folded_root(F.col("found"), F.col("path"))).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def fingerprint_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and the group that near fingerprints connect it to."""
    return simhash_components(table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, tables_dir, "documents"))
