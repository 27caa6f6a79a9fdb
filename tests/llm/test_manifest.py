"""The dataset manifest against a tree built node by node, on small made-up records."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rivulet.llm import manifest
from tests.conftest import spark


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings on every level."""
    siblings, owners, level = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(level) > 1:
        above, above_owners = [], []
        for start in range(0, len(level), 16):
            run = level[start:start + 16]
            for k in range(len(run)):
                for leaf in owners[start + k]:
                    siblings[leaf] += run[:k] + run[k + 1:]
            above.append(digest(*run))
            above_owners.append([leaf for own in owners[start:start + 16] for leaf in own])
        level, owners = above, above_owners
    return level[0], siblings


def plain_proofs(records):
    """(source, doc_id, leaf) -> (subroot, root, hash of the siblings), for distinct records."""
    by_source = {}
    for source, doc_id, leaf in sorted(records, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        by_source.setdefault(source, []).append((doc_id, leaf))
    trees = {source: plain_tree([leaf for _, leaf in own]) for source, own in by_source.items()}
    root, tops = plain_tree([subroot for subroot, _ in trees.values()])
    return {(source, *record): (trees[source][0], root, digest(*own, *top))
            for (source, records), top in zip(by_source.items(), tops)
            for record, own in zip(records, trees[source][1])}


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17], [5000, 1, 16, 257, 3], [1] * 40, [4097, 300], []])
def test_proofs_match_a_tree_built_node_by_node(spark, sizes):
    names = [None, "é", "z", "Z", "a"] + [f"s{k}" for k in range(40)]
    records = [(names[k], doc_id, digest(f"{k} {doc_id}")) for k, size in enumerate(sizes) for doc_id in range(size)]
    leaves = spark.createDataFrame(records, "source string, doc_id long, leaf string").withColumn("size", F.lit("own"))
    found = manifest.inclusion_proofs(leaves.repartition(5)).withColumn("digest", manifest.proof_hash(F.col("proof")))
    rows = found.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "forged", manifest.folded_root(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert {(r.source, r.doc_id, r.leaf): (r.subroot, r.root, r.digest) for r in rows} == (
        plain_proofs(records) if records else {})
    assert len(rows) == len(records)
    assert all(r.folded == r.root != r.forged and r.size == "own" for r in rows)


def test_repeated_and_null_records_are_leaves_of_their_own(spark):
    rows = [(None, None, "x"), ("s", 1, "é"), ("s", 1, "é"), ("s", 1, None), ("s", None, "")]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    leaves = docs.withColumn("leaf", manifest.record_hash(F.col("doc_id"), F.col("text")))
    found = manifest.inclusion_proofs(leaves).collect()
    assert sorted(r.leaf for r in found) == sorted(map(digest, ["-1:x", "1:12:é", "1:12:é", "1:1-", "-0:"]))
    own = sorted((r.doc_id is not None, r.doc_id or 0, r.leaf) for r in found if r.source == "s")
    subroot = digest(*[leaf for *_, leaf in own])
    assert {r.root for r in found} == {digest(digest("-1:x"), subroot)}
