"""Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

Each group of rows (a source, say) is a tree of its own, whose root is a leaf of the tree
over all groups. Up to sixteen neighbours make one parent: the SHA-256 of their digests,
one after another. While a parent is hashed, a copy of the hash state is kept before each
child. To fold a changed row up to the root, a parent resumes the state before that child,
takes the new digest and the siblings on its right, and never hashes those on its left again.

Rows are sorted once and cut into runs of 4096 neighbours, three levels of their tree, each
built within one task. The digests of the runs form the next tier, a four-thousandth as large,
until one is left. Hash states can't leave their process, so a run makes those of the parents
above it once, from their left siblings, and all its rows share them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from anemolog.llm.text import fold_of, materialise
from anemolog.sources.tables import load_table

FANOUT = 16
RUN_LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order, each led by its length in bytes so that no two records read alike; null is ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
             for f in fields]
    return F.sha2(F.concat(*parts), 256)


def _placed(nodes: DataFrame, group: Column, *order: str) -> DataFrame:
    """``nodes`` with their tree, their place in it from 0, and its number of leaves; trees are numbered in group order."""
    rows = materialise(nodes.withColumn("group", F.struct(group)).orderBy("group", *order)
                       .withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    tree = W.partitionBy("group")
    spans = rows.groupBy("part", "group").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "part", "group", F.min("first").over(tree).alias("tree"), F.sum("rows").over(tree).alias("size"),
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    return rows.join(spans, ["part", "group"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "group", "row", "shift")


def _levels(size: int) -> int:
    """Levels of parents over ``size`` leaves."""
    levels = 0
    while FANOUT ** levels < size:
        levels += 1
    return levels


def build_run(nodes: list[bytes], levels: int) -> tuple[list, bytes]:
    """Hash neighbouring nodes up to one digest.

    Also returns, for each level from the bottom, its nodes and the parent's hash state before each of them.
    """
    built = []
    for _ in range(levels):
        states, parents = [], []
        for start in range(0, len(nodes), FANOUT):
            state = hashlib.sha256()
            for node in nodes[start:start + FANOUT]:
                states.append(state.copy())
                state.update(node)
            parents.append(state.hexdigest().encode())
        built.append((nodes, states))
        nodes = parents
    return built, nodes[0]


def _siblings(nodes: list[bytes], place: int) -> tuple[bytes, bytes]:
    """Digests on the left and on the right of a node below its parent."""
    start = place - place % FANOUT
    return b"".join(nodes[start:place]), b"".join(nodes[place + 1:start + FANOUT])


def _sorted_run(table: pa.Table, most_levels: int) -> tuple[pa.Table, list, bytes]:
    table = table.sort_by("place")
    levels = min(most_levels, _levels(table.column("size")[0].as_py()))
    return table, *build_run([d.encode() for d in table.column("digest").to_pylist()], levels)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The next tier: one node for each run of ``nodes``."""
    def build(table: pa.Table) -> pa.Table:
        table, _, top = _sorted_run(table, levels)
        tree, place, size = (table.column(c)[0].as_py() for c in ("tree", "place", "size"))
        return pa.table({"tree": [tree], "place": [place // FANOUT ** levels], "size": [-(-size // FANOUT ** levels)], "digest": [top.decode()]})

    return nodes.select("tree", "place", "size", "digest", _run(levels)).groupBy("tree", "run").applyInArrow(
        build, "tree bigint, place bigint, size bigint, digest string")


def _run(levels: int) -> Column:
    return F.floor(F.col("place") / FANOUT ** levels).alias("run")


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Siblings of each node at every level up to the root, given those of the runs' own digests ``above``."""
    def extend(table: pa.Table, top: pa.Table) -> pa.Table:
        table, built, _ = _sorted_run(table, levels)
        before, after = [], []
        for place in range(len(table)):
            sides = [_siblings(level, place // FANOUT ** k) for k, (level, _) in enumerate(built)]
            before.append([left.decode() for left, _ in sides] + top.column("before")[0].as_py())
            after.append([right.decode() for _, right in sides] + top.column("after")[0].as_py())
        same = {c: pa.repeat(top.column(c)[0], len(table)) for c in ("subroot", "root")}
        return pa.table({"tree": table.column("tree"), "place": table.column("place"), "before": pa.array(before, pa.list_(pa.string())),
                         "after": pa.array(after, pa.list_(pa.string())), **same})

    return nodes.select("tree", "place", "size", "digest", _run(levels)).groupBy("tree", "run").cogroup(
        above.withColumnRenamed("place", "run").groupBy("tree", "run")).applyInArrow(
        extend, "tree bigint, place bigint, before array<string>, after array<string>, subroot string, root string")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and all tiers above them; the last has one node for each tree."""
    tiers = [nodes]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        tiers.append(materialise(_tops(tiers[-1], levels)))
        most = -(-most // FANOUT ** levels)
    return tiers


def build_manifest(records: DataFrame, group: str, order: str, digest: str, claimed: str | None = None,
                   run_levels: int = RUN_LEVELS) -> DataFrame:
    """Place every record in the Merkle tree of its group and of the whole dataset.

    ``digest`` names the column with a record's hex digest, such as ``record_digest`` gives, and
    ``claimed`` one with the digest of the record as it is found now (the same if not given).

    Returns ``order`` and, as hex text, leaf, subroot (of the group), root (of all groups), proof
    (the siblings on the way to the root, left to right) and folded_root (the root that ``claimed``
    leads to: equal to root only if nothing changed).

    Groups ascend by value, null first, and records by ``order``; where that ties, by digest.
    Repeated records are leaves of their own. A group of one record has its leaf for subroot. An
    empty table gives an empty result.
    """
    hashed = materialise(records.select(F.col(order).alias("id"), F.col(group).alias("of"), F.col(digest).alias("digest"),
                                        F.col(claimed or digest).alias("claimed")))
    leaves = _placed(hashed, F.col("of"), "id", "digest").drop("of")
    tiers = _climb(leaves, run_levels)
    subroots = tiers[-1].select(F.col("tree").alias("below"), "digest")
    groups = _placed(subroots, F.lit(0), "below")
    group_tiers = _climb(groups, run_levels)
    none = F.array().cast("array<string>")
    above = group_tiers[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for tier in group_tiers[-2::-1]:
        above = _paths(tier, above, run_levels)
    above = above.drop("subroot").join(groups.select("tree", "place", "below", F.col("digest").alias("subroot")), ["tree", "place"]).select(
        F.col("below").alias("tree"), F.lit(0).cast("bigint").alias("place"), "before", "after", "subroot", "root")
    for tier in tiers[-2:0:-1]:
        above = _paths(tier, above, run_levels)
    return _fold(leaves, materialise(above), run_levels).withColumnRenamed("id", order)


def _fold(leaves: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Proof of each leaf and the root that its claimed digest leads to."""
    def fold(table: pa.Table, top: pa.Table) -> pa.Table:
        table, built, _ = _sorted_run(table, levels)
        before, after = ([side.encode() for side in top.column(c)[0].as_py()] for c in ("before", "after"))
        upper = [(hashlib.sha256(left), right) for left, right in zip(before, after)]
        upper_proof = b"".join(left + right for left, right in zip(before, after))
        proofs, roots = [], []
        for place, digest in enumerate(table.column("claimed").to_pylist()):
            digest, proof = digest.encode(), []
            for nodes, states in built:
                left, right = _siblings(nodes, place)
                proof += [left, right]
                digest = _resume(states[place], digest, right)
                place //= FANOUT
            for state, right in upper:
                digest = _resume(state, digest, right)
            proofs.append(b"".join(proof) + upper_proof)
            roots.append(digest)
        same = {c: pa.repeat(top.column(c)[0], len(table)) for c in ("subroot", "root")}
        return pa.table({"id": table.column("id"), "leaf": table.column("digest"), **same,
                         "proof": pa.array(proofs, pa.binary()).cast(pa.string()), "folded_root": pa.array(roots, pa.binary()).cast(pa.string())})

    id_type = leaves.schema["id"].dataType.simpleString()
    return leaves.select("id", "tree", "place", "size", "digest", "claimed", _run(levels)).groupBy("tree", "run").cogroup(
        above.withColumnRenamed("place", "run").groupBy("tree", "run")).applyInArrow(
        fold, f"id {id_type}, leaf string, subroot string, root string, proof string, folded_root string")


def _resume(state, digest: bytes, right: bytes) -> bytes:
    """Hash of a parent from its state before one child, that child's digest and the siblings on its right."""
    state = state.copy()
    state.update(digest)
    state.update(right)
    return state.hexdigest().encode()


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents by source, checked against a copy in which one text in five lost its capitals."""
    fields = {name: F.col(name) for name in FIELDS}
    changed = record_digest(*(fields | {"text": F.translate("text", UPPER, LOWER)}).values())
    records = load_table(spark, tables_dir, "documents").withColumn("leaf", record_digest(*fields.values())).withColumn(
        "claimed", F.when(fold_of("doc_id", 5) == 0, changed).otherwise(F.col("leaf")))
    return build_manifest(records, "source", "doc_id", "leaf", "claimed").select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
