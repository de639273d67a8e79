"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets form a class,
and one of each class goes on. A sketch of minwise tokens stands for each set, and
several independent trees branch the documents: the root of a tree splits them by
one token, so similar sets mostly stay together. Nodes of moderate size are compared
exhaustively on the sketches; larger ones branch again by further tokens, about one
over the similarity threshold of them, which keeps similar pairs together in some
branch without growing the tree. A node that stays large after some levels holds
sets that no token separates; it is compared in blocks, spread over many tasks.

Documents whose sketches are close form candidate groups, and there the full sets
decide. A comparison returns the members of each linked group, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.llm.graph import connected_components
from anemolog.llm.text import materialise
from anemolog.llm.word_codes import random_odd, shingle_set
from anemolog.sources.tables import load_table

TOKENS = 64
TREES = 10
NODE_SIZE = 2_000
DEPTH = 6
SHINGLE_WORDS = 5
LEAST_PERCENT = 80
MOST_BROADCAST_IDS = 1_000_000


_TOKEN = random_odd(5, TOKENS, np.uint32)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``TOKENS`` hash functions."""
    low = np.full(TOKENS, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 8192):
        low = np.minimum(low, (short[start:start + 8192] * _TOKEN[:, None]).min(axis=1))
    return low


def _sketches(docs: DataFrame, id_type: str, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, tokens = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                shingles = shingle_set(text or b"", words)
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                tokens.append(minwise_tokens(shingles).view(np.int32))
            flat = pa.array(np.concatenate([*tokens, np.zeros(0, np.int32)]))
            ends = pa.array(np.arange(len(sizes) + 1) * TOKENS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                ["id", "n_shingles", "set_name", "tokens"])

    return docs.mapInArrow(run, f"id {id_type}, n_shingles bigint, set_name binary, tokens array<int>")


def _groups(linked: np.ndarray) -> np.ndarray:
    """Smallest member that each row can reach through a symmetric link matrix."""
    reach = np.arange(len(linked))
    while True:
        best = np.where(linked, reach, len(linked)).min(axis=1)
        best = np.minimum(reach, best)
        best = best[best]
        if (best == reach).all():
            return reach
        reach = best


def _close_sketches(tokens: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Which sets may be similar enough, by their sketches and sizes."""
    agree = np.zeros((len(tokens), len(tokens)), np.uint8)
    for column in tokens.T:
        agree += column[:, None] == column
    # Four standard deviations below the threshold, so that hardly any similar pair is missed.
    enough = TOKENS * least - 4 * np.sqrt(TOKENS * least * (1 - least))
    return (agree >= enough) & (np.minimum(sizes, sizes[:, None]) >= least * np.maximum(sizes, sizes[:, None]))


def _links_in_nodes(nodes: DataFrame, id_type: str, least: float) -> DataFrame:
    """Compare the members of each node on their sketches; rows (a, b) join each member to its group's first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            node = held.column("node").to_numpy()
            last = int(np.searchsorted(node, node[-1]))  # where the last node begins; it may go on in the next batch
            if last:
                yield compare(held.slice(0, last))
                held = held.slice(last)
        if held is not None:
            yield compare(held)

    def compare(table: pa.Table) -> pa.RecordBatch:
        node, ids, sizes = (table.column(c).to_numpy() for c in ("node", "id", "n_shingles"))
        tokens = table.column("tokens").combine_chunks().flatten().to_numpy().reshape(len(node), TOKENS)
        starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        counts = np.diff(np.append(starts, len(node)))
        a, b = [], []
        pairs = starts[counts == 2]
        agree = (tokens[pairs] == tokens[pairs + 1]).sum(axis=1)
        close = agree >= TOKENS * least - 4 * np.sqrt(TOKENS * least * (1 - least))
        a.append(ids[pairs[close] + 1])
        b.append(ids[pairs[close]])
        for start, count in zip(starts[counts > 2], counts[counts > 2]):
            rows = slice(start, start + count)
            first = _groups(_close_sketches(tokens[rows], sizes[rows], least))
            joined = np.flatnonzero(first != np.arange(count))
            a.append(ids[rows][joined])
            b.append(ids[rows][first[joined]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return nodes.repartition("node").sortWithinPartitions("node").select("node", "id", "n_shingles", "tokens").mapInArrow(
        run, f"a {id_type}, b {id_type}")


def _tree_nodes(sets: DataFrame, trees: int, node_size: int, depth: int, least: float) -> DataFrame:
    """Rows (node, id) of all nodes that are to be compared exhaustively."""
    tree = F.sequence(F.lit(1), F.lit(trees))
    members = sets.select("id", F.explode(F.transform(tree, lambda t: F.xxhash64(t, F.element_at("tokens", t)))).alias("node"))
    ready = []
    for level in range(depth + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
        inside = materialise(members.join(sizes, "node"))
        ready.append(inside.where(F.col("members") <= node_size).select("node", "id"))
        large = inside.where(F.col("members") > node_size)
        if large.isEmpty():
            break
        if level == depth:
            ready.append(_blocks(large, node_size))
            break
        # One token in most nodes and one more in some: 1 / least on average.
        code = lambda k: F.pmod(F.xxhash64("node", F.lit(level), F.lit(k)), F.lit(TOKENS)).cast("int") + 1
        second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(1000)) < 1000 * (1 / least - 1)
        branch = lambda k: F.xxhash64("node", code(k), F.element_at("tokens", code(k)))
        members = large.join(sets.select("id", "tokens"), "id").select(
            "id", F.explode(F.array_distinct(F.when(second, F.array(branch(0), branch(1))).otherwise(F.array(branch(0))))).alias("node"))
    out = ready[0]
    for more in ready[1:]:
        out = out.unionAll(more)
    return out


def _blocks(large: DataFrame, node_size: int) -> DataFrame:
    """Split each node into blocks of about a third of ``node_size`` and pair every two blocks in a node of their own."""
    blocks = F.ceil(3 * F.col("members") / node_size).cast("int")
    own = large.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return own.select("id", "node", "own", other.alias("other")).select(
        F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id")


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is linked with, over any number of links of at least ``percent`` similarity."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    codes, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    place = np.cumsum(seen > 1) - 1
    owner, column = owner[shared], place[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(64, 8_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        rows = slice(*np.searchsorted(column, [start, start + width]))
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        part[owner[rows], column[rows] - start] = 1
        common += part @ part.T
    sizes = np.array([len(s) for s in sets])
    return _groups(100 * common >= percent * (sizes[:, None] + sizes - common))


def _confirmed(texts: DataFrame, id_type: str, words: int, percent: int) -> DataFrame:
    """Links (a, b) among the texts of each group, decided on full shingle sets."""
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = table.column("text").cast(pa.binary()).to_pylist()
        first = linked_rows([shingle_set(texts[k] or b"", words) for k in order], percent)
        joined = np.flatnonzero(first != np.arange(len(order)))
        return pa.table({"a": ids[order][joined], "b": ids[order][first[joined]]})

    return texts.groupBy("node").applyInArrow(compare, f"a {id_type}, b {id_type}")


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                         percent: int = LEAST_PERCENT, trees: int = TREES, node_size: int = NODE_SIZE, depth: int = DEPTH) -> DataFrame:
    """Find groups of documents linked by similar word shingles; one row per document.

    Two documents are linked if their shingle sets have at least ``percent`` of their
    union in common. Returns ``id_col`` (an integer), n_shingles, component_id
    (smallest id reachable over links, the own one included) and kept (true for that
    smallest one).

    A text with fewer than ``words`` words is one shingle. Null and blank texts have
    none and are linked with nothing. Rows that share an id count as linked. The
    order of ids decides all ties.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = materialise(_sketches(rows, id_type, words))
    sets = materialise(sketched.where("n_shingles > 0").groupBy("set_name", "n_shingles").agg(
        F.min("id").alias("id"), F.first("tokens").alias("tokens")))
    nodes = _tree_nodes(sets, trees, node_size, depth, percent / 100)
    near = _links_in_nodes(nodes.join(sets, "id"), id_type, percent / 100).distinct()
    candidates = materialise(connected_components(near))
    sizes = candidates.groupBy("component").agg(F.count("*").alias("members"))
    grouped = materialise(candidates.join(sizes, "component"))
    groups = grouped.where(F.col("members") <= node_size).select(F.col("vertex").alias("id"), F.col("component").alias("node"))
    crowded = grouped.where(F.col("members") > node_size).select(F.col("vertex").alias("id"))
    in_one_group = crowded.isEmpty()
    if not in_one_group:
        # Too many for one comparison: their full sets meet in the nodes of the trees instead.
        groups = groups.unionAll(nodes.join(crowded, "id", "left_semi").select("id", "node"))
    found = grouped.select(F.col("vertex").alias("id"))
    few = found.count() <= MOST_BROADCAST_IDS
    texts = rows.join(F.broadcast(found) if few else found, "id", "left_semi").dropDuplicates(["id"])
    links = materialise(_confirmed(texts.join(groups, "id").select("node", "id", "text"), id_type, words, percent))
    labels = links.select(F.col("a").alias("id"), F.col("b").alias("component")) if in_one_group else connected_components(
        links).withColumnRenamed("vertex", "id")
    reached = sets.select("set_name", "id").join(labels, "id", "left").select("set_name", F.coalesce("component", "id").alias("component"))
    blank = F.when(F.col("n_shingles") > 0, F.col("set_name")).otherwise(F.col("id").cast("string").cast("binary"))
    component = F.coalesce("component", "id")
    return sketched.drop("tokens").withColumn("set_name", blank).join(reached, "set_name", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    dropped = link_near_duplicates(docs, id_col, text_col, **options).where("NOT kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose four-word shingles agree to four fifths."""
    return link_near_duplicates(load_table(spark, tables_dir, "documents"), words=4)
