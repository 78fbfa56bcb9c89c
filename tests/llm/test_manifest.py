"""Manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tallyhouse.llm.manifest import build_manifest, dataset_root, folded_root, inclusion_proofs, record_digest

SCHEMA = "id long, part string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def manifest_of(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return build_manifest(df.select("id", "part", record_digest(*map(F.col, df.columns)).alias("digest")), "id", "part")


def test_roots_and_proofs(spark):
    sizes = {None: 3, "": 1, "a": 600, "b": 257, "z": 5, "é": 256}
    rows = [(i, part, random.Random(i).choice([None, "", "text", "löng " * 50])) for part, size in sizes.items() for i in range(size)]
    rows += [(7, "a", "text")] * 20 + [(None, "b", "no id")]  # rows and ids that repeat
    random.Random(1).shuffle(rows)
    manifest = manifest_of(spark, rows)
    leaves = {part: [leaf(r) for r in sorted((r for r in rows if r[1] == part), key=lambda r: (r[0] is not None, r[0], leaf(r)))] for part in sizes}
    subroots = {part: root_of(nodes) for part, nodes in leaves.items()}
    root = root_of(list(subroots.values()))
    assert dataset_root(manifest) == root
    proofs = inclusion_proofs(manifest).select("*", folded_root(F.col("leaf"), F.col("path")).alias("found")).collect()
    assert sorted((r.part or "-", r.leaf) for r in proofs) == sorted((part or "-", x) for part, own in leaves.items() for x in own)
    for r in proofs:
        assert r.subroot == subroots[r.part] and r.root == r.found == root
        assert len(r.path) == (len(leaves[r.part]) - 1).bit_length() + 3


def test_altered_records_fail(spark):
    proofs = inclusion_proofs(manifest_of(spark, [(i, "a", str(i)) for i in range(300)]))
    text = F.when(F.col("id") == 5, "six").otherwise(F.col("id").cast("string"))
    found = proofs.select("id", "root", folded_root(record_digest(F.col("id"), F.col("part"), text), F.col("path")).alias("found"))
    assert [r.id for r in found.where("found != root").collect()] == [5]


def test_empty_dataset(spark):
    manifest = manifest_of(spark, [])
    assert dataset_root(manifest) is None
    assert inclusion_proofs(manifest).collect() == []
    one = manifest_of(spark, [(1, None, None)])
    assert dataset_root(one) == leaf((1, None, None)) and inclusion_proofs(one).first().path == []
