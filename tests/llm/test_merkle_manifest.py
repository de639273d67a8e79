"""The Merkle manifest against a plain tree built in Python. All records are made up for the tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from anemolog.llm import merkle_manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, tree string, place string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """Root of some nodes, and for each node the (left, right) siblings up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            start = place - place % 16
            paths[k].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])))
            at[k] = place // 16
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(records):
    trees = {}
    for r in records:
        trees.setdefault(r[1], []).append(r)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: climb([leaf_of(*r) for r in sorted(trees[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r)))]) for s in order}
    root, tops = climb([built[s][0] for s in order])
    out = []
    for s, top in zip(order, tops):
        for r, path in zip(sorted(trees[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r))), built[s][1]):
            changed = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[4] is not None
            digest = leaf_of(*r[:4], "".join(c.lower() if c.isascii() else c for c in r[4])) if changed else leaf_of(*r)
            for left, right in path + top:
                digest = sha(left + digest + right)
            proof = sha("".join(left + right for left, right in path + top))
            out.append((r[0], leaf_of(*r), built[s][0], root, proof, digest, digest == root))
    return sorted(out, key=repr)


def records():
    rows = [(k, "web", "en", k % 7, f"Text {k} É") for k in range(300)] + [(1000 + k, None, None, None, "lower" if k % 2 else "UPPER") for k in range(17)]
    rows += [(2000, "", "de", 0, ""), (2001, "é", "de", 0, None), (None, "z", "de", 3, "No Id"), (5, "z", "de", 3, "again"), (5, "z", "de", 3, "again")]
    return rows + [(3000 + k, f"s{k:02}", "fr", 1, "X" * k) for k in range(20)]


def manifest(spark, folder, rows):
    docs = [(i, t, lang, source, n, "clash", "clash", "clash") for i, source, lang, n, t in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return merkle_manifest.document_manifest(spark, folder)


def test_manifest_matches_a_plain_tree(spark, scratch):
    got = manifest(spark, scratch, records())
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(records())


@pytest.mark.parametrize("run_levels", [1, 2])
def test_trees_of_several_tiers(spark, run_levels):
    docs = spark.createDataFrame([(i, source, sha(str((i, t))))
                                  for i, source, _, _, t in records()], "id int, of string, digest string")
    short, whole = (merkle_manifest.build_manifest(docs, "of", "id", "digest", run_levels=k).collect() for k in (run_levels, 3))
    assert sorted(short, key=repr) == sorted(whole, key=repr)
    assert all(r.folded_root == r.root for r in short)


def test_small_and_empty_tables(spark, scratch):
    one = [(7, "web", "en", 1, "a")]
    assert [tuple(r) for r in manifest(spark, f"{scratch}/one", one).collect()] == expected(one)
    assert manifest(spark, f"{scratch}/none", []).count() == 0


def test_proofs_show_that_a_record_belongs(spark):
    rows = spark.range(40).select("id", F.lit("a").alias("part"), merkle_manifest.record_digest(F.col("id")).alias("digest"))
    for r in merkle_manifest.build_manifest(rows, "part", "id", "digest").collect():
        assert r.folded_root == r.root == r.subroot
        assert len(r.proof) == 64 * (7 + 2 if r.id >= 32 else 15 + 2)
