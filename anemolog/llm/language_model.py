"""Language model score of whole texts: hashed maximum entropy with a class-factored softmax.

A token's probability is that of its class after the words before it, times that of
the token within its class. Words are put in classes of equal frequency; the rare and
the unknown share the last one. The class follows from a softmax over hashed features
of the history: the word before, the one before that, and both together.

Within a class the word follows from a second softmax over the same history, computed
along a binary tree: each node halves the counts of the words below it and has weights
of its own for every history. A word costs a few decisions, not one score for each word
of its class. Without weights the tree gives smoothed counts. Rare words share leaves by
their codes, and counts divide a leaf among them; the unknown word is spread over these
leaves. Together the probabilities of all tokens add up to one.

Training makes one pass over the corpus in a few rounds. In each, tasks add up the
gradient over their share of the documents, and one update follows. The tables of history
weights grow with the square root of the corpus, about as its contexts do, and so does the
number of tasks: what they send for an update stays in proportion to the corpus. Counts of
frequent words travel to the tasks in a table of fixed size; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.llm.text import fold_of, materialise
from anemolog.llm.word_codes import word_codes
from anemolog.sources.tables import load_table

CLASSES = 32
LEAST_ROWS = 256
INNER_PER_ROW = 32
ROWS_PER_TASK = 1500
RARE_LEAVES = 1 << 14
TABLE_BITS = 20
TABLE_WORDS = 1 << 18
ROUNDS = 4
END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)


def text_tokens(text: bytes) -> np.ndarray:
    """Codes of a text's words, A-Z taken as a-z, and of its end."""
    return np.append(word_codes(text), END)


@dataclass(frozen=True)
class Model:
    """Frequent words by leaf (code, class, log10 of count plus one), class sizes and softmax weights.

    ``leaves`` has the leaf of each slot, and rare words take those from ``first_rare`` on. The
    path to leaf k is ``steps[ends[k]:ends[k + 1]]``, each step twice its node plus one for the right
    side. ``shares`` has the right side's part of each node's counts, ``inner`` the weights of histories at nodes.
    """

    codes: np.ndarray
    classes: np.ndarray
    log_counts: np.ndarray
    log_sizes: np.ndarray
    weights: np.ndarray
    leaves: np.ndarray
    first_rare: int
    steps: np.ndarray
    ends: np.ndarray
    shares: np.ndarray
    inner: np.ndarray


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def word_trees(mass: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps, ends and shares of one binary tree for each class; the leaves of a class lie side by side."""
    total = np.concatenate([[0.0], np.cumsum(mass)])
    leaf, shares, found = np.arange(len(mass)), np.zeros(len(mass), np.float32), []
    low, high = np.searchsorted(classes, classes), np.searchsorted(classes, classes, "right")
    while (several := high - low > 1).any():
        leaf, low, high = leaf[several], low[several], high[several]
        # The border between two leaves names the node that parts them.
        node = np.clip(np.searchsorted(total, (total[low] + total[high]) / 2), low + 1, high - 1)
        right = leaf >= node
        shares[node] = (total[high] - total[node]) / (total[high] - total[low])
        found.append((leaf, 2 * node + right))
        low, high = np.where(right, node, low), np.where(right, high, node)
    owner, steps = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(mass)))])
    return steps[np.argsort(owner, kind="stable")].astype(np.int32), ends, shares


def _rare_leaf(tokens: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf of a rare word among ``leaves``, a power of two: the first bits of its code, mixed anew."""
    return ((tokens * np.uint64(0x94D049BB133111EB)) >> np.uint64(32)).astype(np.int64) * leaves >> 32


def feature_rows(total: int) -> int:
    """Hashed contexts that each history feature tells apart, for a corpus of ``total`` tokens."""
    return max(LEAST_ROWS, isqrt(total))


def make_table(codes: np.ndarray, counts: np.ndarray, total: int, distinct: int, by_leaf: np.ndarray | None = None) -> Model:
    """Model without history, from the most frequent words in falling order of count.

    Of words that meet in a slot the most frequent stays; the others count as rare.
    ``by_leaf`` has the sum of count plus one over all words whose codes begin with each
    of ``RARE_LEAVES`` values; without it all rare words share one leaf.
    """
    slots = _slots(codes)
    order = np.sort(np.unique(slots, return_index=True)[1])
    codes, counts, slots = codes[order], counts[order], slots[order]
    mass = np.cumsum(counts)
    classes = np.minimum((mass - counts) * (CLASSES - 1) // max(1, total), CLASSES - 2).astype(np.uint8)
    sizes = np.bincount(classes, counts + 1, minlength=CLASSES).astype(float)
    sizes[-1] = total + distinct + 1 - sizes.sum()
    rare = sizes[-1:]
    if by_leaf is not None:
        rare = by_leaf - np.bincount(_rare_leaf(codes, RARE_LEAVES), counts + 1, minlength=RARE_LEAVES)
        # Enough rare words in each leaf that none is left to the unknown word alone.
        leaves = 1 << max(0, min(RARE_LEAVES, (distinct - len(codes)) // 16).bit_length() - 1)
        rare = rare.reshape(leaves, -1).sum(axis=1) + 1 / leaves
    none = np.zeros(len(rare))
    classes = np.concatenate([classes, np.full(len(rare), CLASSES - 1, np.uint8)])
    steps, ends, shares = word_trees(np.concatenate([counts + 1, rare]), classes)
    leaves = np.full(1 << TABLE_BITS, len(codes), np.int32)
    leaves[slots] = np.arange(len(codes))
    model = Model(np.concatenate([codes, none.astype(np.uint64)]), classes, np.concatenate([np.log10(counts + 1), none]),
                  np.log10(np.maximum(sizes, 1)), np.zeros((3 * feature_rows(total) + 1, CLASSES), np.float32),
                  leaves, len(codes), steps, ends, shares, np.zeros(3 * INNER_PER_ROW * feature_rows(total), np.float32))
    with np.errstate(divide="ignore"):
        model.weights[-1] = np.maximum(np.log(sizes / sizes.sum()), -30)
    return model


def leaves_of(model: Model, tokens: np.ndarray) -> np.ndarray:
    leaf = model.leaves[_slots(tokens)]
    rare = model.first_rare + _rare_leaf(tokens, len(model.codes) - model.first_rare)
    return np.where(model.codes[leaf] == tokens, leaf, rare)


def look_up(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each token, its log count, and whether the table holds it."""
    leaf = leaves_of(model, tokens)
    return model.classes[leaf], model.log_counts[leaf], leaf < model.first_rare


def histories(tokens: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Codes of the word before each token, of the one before that, and of both; texts begin at ``starts``."""
    before = np.concatenate([[START], tokens[:-1]])
    before[starts] = START
    earlier = np.concatenate([[START], before[:-1]])
    earlier[starts] = START
    both = before * np.uint64(0x9E3779B97F4A7C15) + earlier
    return [part * np.uint64(0xBF58476D1CE4E5B9) for part in (before, earlier, both)]


def _row_of(codes: np.ndarray, rows: int) -> np.ndarray:
    """Row of a hash table with ``rows`` rows for each code, by its first 32 bits."""
    return (codes >> np.uint64(32)).view(np.int64) * rows >> 32


def features(tokens: np.ndarray, starts: np.ndarray, rows: int) -> list[np.ndarray]:
    """Weight rows that the history of each token switches on, with ``rows`` for each feature."""
    return [_row_of(part, rows) + k * rows for k, part in enumerate(histories(tokens, starts))]


def decisions(model: Model, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """All steps from the class of each token down to its leaf.

    Returns the number of steps of each token and, for each step, whether it goes right, the
    places of its weights, the probability of going right, and the log10 of how many times
    likelier than by counts alone the history makes the side taken.
    """
    leaf = leaves_of(model, tokens)
    begin = model.ends[leaf]
    lengths = model.ends[leaf + 1] - begin
    steps = model.steps[np.arange(lengths.sum()) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)]
    node, right = steps >> 1, (steps & 1).astype(bool)
    mixed = node.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    rows = len(model.inner) // 3
    places = [_row_of(np.repeat(part, lengths) + mixed, rows) + k * rows for k, part in enumerate(histories(tokens, starts))]
    lift = np.exp(model.inner[places[0]] + model.inner[places[1]] + model.inner[places[2]])
    share = model.shares[node]
    whole = 1 - share + share * lift
    return lengths, right, places, share * lift / whole, np.log10(np.where(right, lift, 1) / whole)


def class_probabilities(weights: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    scores = weights[rows[0]] + weights[-1]
    for more in rows[1:]:
        scores += weights[more]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _token_blocks(texts: list[bytes | None], size: int = 200_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Tokens of consecutive texts, some 200,000 at a time: first text, tokens, and where each text begins."""
    first, block, length = 0, [], 0
    for k, text in enumerate(texts):
        block.append(text_tokens(text or b""))
        length += len(block[-1])
        if length >= size or k == len(texts) - 1:
            yield first, np.concatenate(block), np.cumsum([0] + [len(t) for t in block[:-1]])
            first, block, length = k + 1, [], 0


def _token_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            tokens = [text_tokens(t or b"") for t in texts]
            codes, counts = np.unique(np.concatenate([*tokens, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["code", "seen"])

    return texts.mapInArrow(run, "code bigint, seen bigint").groupBy("code").agg(F.sum("seen").alias("seen"))


def _leaf_sums(counts: DataFrame) -> DataFrame:
    """Sum of count plus one over all words of each rare leaf, were all words rare."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(RARE_LEAVES)
        for batch in batches:
            leaf = _rare_leaf(batch.column(0).to_numpy().view(np.uint64), RARE_LEAVES)
            sums += np.bincount(leaf, batch.column(1).to_numpy() + 1, minlength=RARE_LEAVES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(RARE_LEAVES)), pa.array(sums)], ["leaf", "mass"])

    return counts.select("code", "seen").mapInArrow(run, "leaf bigint, mass double").groupBy("leaf").agg(F.sum("mass"))


def _share_words(spark: SparkSession, model: Model) -> Broadcast:
    """Send out once what stays the same while the weights are learned."""
    return spark.sparkContext.broadcast({name: value for name, value in vars(model).items() if name not in ("weights", "inner")})


def _gradient(texts: DataFrame, model: Model, words: Broadcast) -> np.ndarray:
    """Sums over all texts for every weight: a row has those of 32 weights twice.

    First come the class weights, with observed and expected counts; then the weights at
    tree nodes, with the error of the probability to go right and its variance.
    """
    learned = texts.sparkSession.sparkContext.broadcast((model.weights, model.inner))
    size = len(model.weights)
    each = size // 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, inner = learned.value
        table = Model(**words.value, weights=weights, inner=inner)
        seen, expected = np.zeros(size * CLASSES), np.zeros((CLASSES, size))
        error, variance = np.zeros(len(table.inner)), np.zeros(len(table.inner))
        for batch in batches:
            for _, tokens, starts in _token_blocks(batch.column(0).cast(pa.binary()).to_pylist()):
                target = look_up(table, tokens)[0].astype(np.int64)
                rows = features(tokens, starts, each)
                likely = np.ascontiguousarray(class_probabilities(table.weights, rows).T)
                for k, part in enumerate(rows):
                    seen += np.bincount(part * CLASSES + target, minlength=len(seen))
                    for own, chances in zip(expected, likely):
                        own[k * each:(k + 1) * each] += np.bincount(part - k * each, chances, minlength=each)
                _, right, places, chance, _ = decisions(table, tokens, starts)
                for place in places:
                    error += np.bincount(place, right - chance, minlength=len(error))
                    variance += np.bincount(place, chance * (1 - chance), minlength=len(error))
        both = np.vstack([np.hstack([seen.reshape(size, CLASSES), expected.T]),
                          np.hstack([error.reshape(-1, CLASSES), variance.reshape(-1, CLASSES)])]).astype(np.float32)
        used = np.flatnonzero(both.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, both[used].T)], ["part", *names])

    names = [f"c{k}" for k in range(2 * CLASSES)]
    # Every task sends sums for most weights, however few its texts: tasks grow with the tables, not with the partitions.
    sums = texts.coalesce(max(1, each // ROWS_PER_TASK)).mapInArrow(run, "part bigint, " + ", ".join(f"{n} float" for n in names)).groupBy("part").agg(
        *[F.sum(n).cast("float").alias(n) for n in names]).toArrow()
    out = np.zeros((size + len(model.inner) // CLASSES, 2 * CLASSES), np.float32)
    for k, name in enumerate(names):
        out[sums.column("part").to_numpy(), k] = sums.column(name).to_numpy()
    return out


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """Up to ``most`` words in falling order of count, cut between two steps of a logarithmic scale."""
    step = F.floor(16 * F.log2("seen"))
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    fits = np.cumsum([r["count"] for r in steps]) <= most
    least = min([r["step"] for r, fit in zip(steps, fits) if fit], default=None)
    top = counts.where(F.lit(False) if least is None else step >= least).toArrow().to_pandas()
    return top.sort_values(["seen", "code"], ascending=[False, True])


def fit(texts: DataFrame, counts: DataFrame, total: int, distinct: int, part: str = "part", rounds: int = ROUNDS) -> tuple[Model, Broadcast]:
    """Train on ``texts`` (text, part); round k takes the rows whose part is k."""
    top = most_frequent(counts, TABLE_WORDS)
    by_leaf = np.zeros(RARE_LEAVES)
    for leaf, mass in _leaf_sums(counts).collect():
        by_leaf[leaf] += mass
    model = make_table(top["code"].to_numpy(np.int64).view(np.uint64), top["seen"].to_numpy(np.int64), total, distinct, by_leaf)
    words = _share_words(texts.sparkSession, model)
    for k in range(rounds):
        both = _gradient(texts.where(F.col(part) == k).select("text"), model, words)
        seen, expected = np.split(both[:len(model.weights)], 2, axis=1)
        error, variance = np.split(both[len(model.weights):], 2, axis=1)
        # The gradient over its own scale: a Newton step for each weight alone, shared among the three features.
        step = (seen - expected) / (np.maximum(seen, expected) + 20)
        inner = model.inner + 0.6 * (error / (variance + 5)).ravel()
        model = replace(model, weights=(model.weights + 0.6 * step).astype(np.float32), inner=inner.astype(np.float32))
    return model, words


def _scored(rows: DataFrame, model: Model, words: Broadcast) -> DataFrame:
    learned = rows.sparkSession.sparkContext.broadcast((model.weights, model.inner))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, inner = learned.value
        table = Model(**words.value, weights=weights, inner=inner)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            sums, rare = [np.zeros((0, 4))], []
            for _, tokens, starts in _token_blocks(texts):
                target, log_counts, held = look_up(table, tokens)
                likely = class_probabilities(table.weights, features(tokens, starts, len(table.weights) // 3))[np.arange(len(tokens)), target]
                lengths, *_, gains = decisions(table, tokens, starts)
                within = np.bincount(np.repeat(np.arange(len(tokens)), lengths), gains, minlength=len(tokens))
                ahead = np.log10(np.maximum(likely, 1e-30).astype(float)) - table.log_sizes[target] + within
                sums.append(np.stack([np.add.reduceat(v.astype(float), starts) for v in (np.ones(len(tokens)), held, log_counts, ahead)], axis=1))
                rare += [part[~known].view(np.int64) for part, known in zip(np.split(tokens, starts[1:]), np.split(held, starts[1:]))]
            sums = np.concatenate(sums)
            ends = pa.array(np.cumsum([0] + [len(r) for r in rare]), pa.int32())
            others = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*rare, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1].astype(np.int64)), pa.array(sums[:, 2]), pa.array(sums[:, 3]), others],
                ["id", "n_tokens", "held", "log_counts", "ahead", "rare"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text").mapInArrow(run, f"id {id_type}, n_tokens bigint, held bigint, log_counts double, ahead double, rare array<bigint>")


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every text under a model learned from ``training``.

    Tokens are words, A-Z in lower case, and one end. Returns ``id_col``, n_tokens,
    n_known (tokens that occur in training), train_tokens, base_score (smoothed word
    counts alone) and score (the model). Null texts count as empty: just an end.
    Repeated rows each count and each get a row. Without training texts every token
    is unknown and has probability one.
    """
    texts = training.select(F.col(text_col).alias("text"), (F.crc32(F.col(id_col).cast("string").cast("binary")) % 1009 % rounds).alias("part"))
    counts = materialise(_token_counts(texts.select("text")))
    total, distinct = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    model, words = fit(texts, counts, total, distinct, rounds=rounds)
    scored = materialise(_scored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), model, words)
                         .withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("code")).join(counts, "code").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("seen") + 1)).alias("more_log"))
    log_counts = F.col("log_counts") + F.coalesce("more_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("held") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (log_counts + F.col("ahead")).alias("score"))


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold of seven stays out of training."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = fold_of("doc_id", 7) == 2
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


LANGUAGE_BASE_SQL = r"""
WITH t AS (
  SELECT doc_id, unnest(list_append(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x20\x09-\x0D]+'), ' ')) AS token FROM documents),
c AS (SELECT token, count(*) AS seen FROM t WHERE doc_id NOT IN (SELECT doc_id FROM held_out) GROUP BY 1),
n AS (SELECT sum(seen) AS total, count(*) AS words FROM c)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, any_value(total)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (total + words + 1))) AS base_score
FROM t LEFT JOIN c USING (token), n GROUP BY 1
"""
