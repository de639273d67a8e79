"""Toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

From labelled documents the learner counts in how many toxic and clean texts each
character n-gram occurs, keeps the n-grams that tell the two apart best and gives
each its log-count ratio. A logistic regression on the presence of those n-grams,
scaled by their ratios, then sets the final weights. Scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.llm.text import fold_of, sample_ids
from anemolog.sources.tables import load_table

LENGTHS = (4, 5, 6)
TOXIC_FROM = 0.5
_SIEVE_BITS = 20


def ngram_codes(text: bytes) -> Iterator[np.ndarray]:
    """64-bit codes of all character n-grams of a text in UTF-8, one array per length.

    ASCII letters are lower-cased, and white space and marks count as one blank, so
    an n-gram sees where words begin and end.
    """
    chars = np.frombuffer((b" " + text + b" ").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    plain = np.where(chars < 128, _FOLDED[np.minimum(chars, 127)], chars).astype(np.uint64)
    code = np.zeros(len(plain), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        if len(plain) < n:
            return
        code = code[:len(plain) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + plain[n - 1:] + np.uint64(1)
        if n in LENGTHS:
            yield code ^ (code >> np.uint64(31))


_FOLDED = np.array([ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)], np.uint32)


class NgramWeights:
    """Weights of selected n-grams, with a small sieve that passes few others."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray, bias: float):
        order = np.argsort(codes)
        self.codes, self.weights, self.bias = codes[order], weights[order], bias
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self._slot(codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)

    def present(self, text: bytes) -> np.ndarray:
        """Places of the selected n-grams that occur in a text."""
        found = [codes[self.sieve[self._slot(codes)]] for codes in ngram_codes(text)]
        found = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        if not len(self.codes) or not len(found):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.codes, found), len(self.codes) - 1)
        return at[self.codes[at] == found]

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.present(text)].sum(), -40, 40))))


def _labelled(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most_rows: int) -> DataFrame:
    """Up to ``most_rows`` toxic and as many clean documents with their label."""
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias("label"))
    chosen = sample_ids(marked.where("label = 1"), id_col, most_rows).unionAll(
        sample_ids(marked.where("label = 0"), id_col, most_rows)).join(marked, id_col)
    return docs.join(F.broadcast(chosen), id_col).select(F.col(text_col).cast("binary").alias("text"), "label")


def _document_counts(rows: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each n-gram occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                texts = [t or b"" for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if y == label]
                for start in range(0, len(texts), 250):
                    seen = [np.unique(np.concatenate([*ngram_codes(t), np.zeros(0, np.uint64)])) for t in texts[start:start + 250]]
                    codes, hits = np.unique(np.concatenate(seen), return_counts=True)
                    none = np.zeros(len(hits), np.int64)
                    pair = (none, hits) if label else (hits, none)
                    yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *map(pa.array, pair)], ["code", "clean", "toxic"])

    return rows.mapInArrow(count, "code bigint, clean bigint, toxic bigint").groupBy("code").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 most_rows: int = 3_000, most_ngrams: int = 2_000, least_texts: int = 5) -> NgramWeights:
    """Fit on at most ``most_rows`` documents of each label.

    ``most_ngrams`` n-grams that occur in ``least_texts`` of them or more are kept,
    those first whose shares among toxic and clean texts differ most for their
    frequency. An id labelled both ways counts as toxic.
    """
    rows = _labelled(docs, labels, id_col, text_col, label_col, most_rows)
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return NgramWeights(np.zeros(0, np.uint64), np.zeros(0), 0.0 if toxic == clean else np.log((toxic + 1) / (clean + 1)))
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    apart = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1 - share) + 1e-4)
    best = (_document_counts(rows).where(F.col("toxic") + F.col("clean") >= least_texts)
            .orderBy(apart.desc(), "code").limit(most_ngrams).toArrow().to_pandas())
    ratio = np.log((best["toxic"].to_numpy() + 1) / (toxic + 2)) - np.log((best["clean"].to_numpy() + 1) / (clean + 2))
    found = NgramWeights(best["code"].to_numpy(np.int64).view(np.uint64), ratio, 0.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [found.present(t or b"").tolist() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.list_(pa.int64())), batch.column(1)], ["places", "label"])

    sample = rows.mapInArrow(describe, "places array<bigint>, label int").toArrow().to_pandas()
    x = np.zeros((len(sample), len(found.codes) + 1), np.float32)
    for row, places in enumerate(sample["places"]):
        x[row, np.asarray(places, np.int64)] = 1
    x[:, :-1] *= found.weights
    x[:, -1] = 1
    y = sample["label"].to_numpy(float)
    weights = _logistic(x, y)
    return NgramWeights(found.codes, weights[:-1] * found.weights, float(weights[-1]))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.02, decay: float = 2e-3) -> np.ndarray:
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for step in range(1, steps + 1):
        g = x.T @ (share * (1 / (1 + np.exp(-np.clip(x @ w, -40, 40))) - y)) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def score_toxicity(docs: DataFrame, model: NgramWeights, id_col: str = "doc_id", text_col: str = "text",
                   toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``id_col``, score (0 to 1, higher is more toxic) and predicted (1 from ``toxic_from`` on) for every row.

    Null texts count as empty, and an empty text scores as one without any selected
    n-gram. Repeated rows each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    scored = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold of five stays out of training to measure accuracy."""
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    held_out = fold_of("doc_id", 5) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
