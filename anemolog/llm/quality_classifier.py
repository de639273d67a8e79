"""Quality classifier learned from trusted positives and unlabelled text.

Only documents marked good serve as examples; everything else is a mixture of
good and poor text. The classifier minimises the non-negative unbiased risk of
positive-unlabelled learning: the loss on the mixture, less what the good part of
the mixture accounts for, and never below zero. The share of good text in the
mixture is estimated first, from the score range where the mixture holds the
fewest extra documents.

Features describe the whole text at any length: how often one kind of character
follows another, and how much its words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.llm.text import fold_of, sample_ids
from anemolog.sources.tables import load_table

KINDS = 16
KEEP_FROM = 0.7


def _kinds() -> np.ndarray:
    """Kind of each UTF-8 byte: letters, digits, spaces, common marks, rare marks, other."""
    kind = np.zeros(256, np.uint8)
    kind[65:91], kind[97:123], kind[48:58] = 1, 2, 3
    for k, marks in enumerate((b" ", b"\n\r\t\x0b\x0c", b".", b",", b"!?", b"'\"()[]", b"-:;/", b"|<>{}", b"$%&#*", b"@_+=^~`\\"), 4):
        kind[list(marks)] = k
    kind[0x80:0xC0], kind[0xC0:] = 14, 15
    return kind


_KIND_OF = _kinds()


def describe(text: bytes) -> np.ndarray:
    """Feature vector of a text in UTF-8."""
    out = np.zeros(KINDS * KINDS + 3, np.float32)
    if len(text) > 1:
        kind = _KIND_OF[np.frombuffer(text, np.uint8)]
        pairs = np.bincount(kind[:-1] * np.uint8(KINDS) + kind[1:], minlength=KINDS * KINDS)
        out[:KINDS * KINDS] = np.log1p(200 * pairs / (len(text) - 1))
    words = text.split()
    if words:
        codes = np.fromiter(map(hash, words), np.int64, len(words))
        counts = np.sort(np.unique(codes, return_counts=True)[1])
        # Under about 50 words a text repeats little by chance, and beyond it the ratio to a power levels out.
        out[-3:] = len(counts) / len(words) ** 0.9, counts[-1] / len(words), float((codes[1:] == codes[:-1]).mean()) if len(words) > 1 else 0
    return out


def _fit(x: np.ndarray, risk_gradient, steps: int, rate: float = 0.05, decay: float = 0.03) -> np.ndarray:
    """Minimise a risk over linear scores with Adam; ``risk_gradient`` maps scores to their gradient."""
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        g = x.T @ risk_gradient(x @ w) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def estimate_prior(positive: np.ndarray, mixture: np.ndarray, least_share: float = 0.6) -> float:
    """Share of positives in a mixture, from the scores of known positives and of the mixture.

    Above any score the mixture holds at least its share of positives, so the
    smallest ratio of the two tails bounds that share.
    """
    cuts = np.quantile(positive, np.linspace(0, 1 - least_share, 50))
    mixed, known = np.sort(mixture), np.sort(positive)
    tail = lambda rows: 1 - np.searchsorted(rows, cuts) / len(rows)
    return float(np.clip((tail(mixed) / tail(known)).min(), 0.05, 0.99))


class PositiveUnlabelledModel:
    """Linear classifier fitted on feature vectors of positives and of a mixture."""

    def __init__(self, positive: np.ndarray, mixture: np.ndarray, steps: int = 400):
        self.centre, self.spread = mixture.mean(0), mixture.std(0) + 0.02
        x = self._scaled(np.concatenate([positive, mixture]))
        known = np.arange(len(x)) < len(positive)
        share = np.where(known, 1 / len(positive), 1 / len(mixture))
        # Rows are scored by a model fitted on the other half, for known positives look too good to their own.
        apart = np.zeros(len(x))
        half = np.arange(len(x)) % 2 == 0
        for part in (half, ~half):
            apart[~part] = x[~part] @ _fit(x[part], lambda z, part=part: 2 * share[part] * (_sigmoid(z) - known[part]), steps // 2)
        self.prior = estimate_prior(apart[known], apart[~known])

        def gradient(z: np.ndarray) -> np.ndarray:
            s = _sigmoid(z)
            loss = np.logaddexp(0, np.clip(z, -40, 40))  # of calling a row negative
            extra = loss[~known].mean() - self.prior * loss[known].mean()
            as_positive = np.where(known, self.prior * share * (s - 1), 0)
            as_negative = np.where(known, -self.prior, 1) * share * s
            # Below zero the unlabelled risk is overfitted: step back instead of further down.
            return as_positive + as_negative if extra >= 0 else -as_negative

        self.weights = _fit(x, gradient, steps)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.centre) / self.spread, -3, 3), np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._scaled(x) @ self.weights)


def _described(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(t or b"").tobytes() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], [id_col, "features"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, features binary")


def _vectors(rows: list) -> np.ndarray:
    return np.frombuffer(b"".join(r[0] for r in rows), np.float32).reshape(len(rows), KINDS * KINDS + 3).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most_rows: int = 8_000) -> PositiveUnlabelledModel | None:
    """Fit on at most ``most_rows`` documents labelled 1 and as many of any kind; None without positives."""
    good = sample_ids(labels.where(F.col(label_col) == 1), id_col, most_rows)
    positive = _vectors(_described(docs.join(F.broadcast(good), id_col, "left_semi"), id_col, text_col).select("features").collect())
    mixed = sample_ids(docs, id_col, most_rows)
    mixture = _vectors(_described(docs.join(F.broadcast(mixed), id_col, "left_semi"), id_col, text_col).select("features").collect())
    return PositiveUnlabelledModel(positive, mixture) if len(positive) and len(mixture) else None


def score_quality(docs: DataFrame, model: PositiveUnlabelledModel | None, id_col: str = "doc_id", text_col: str = "text",
                  keep_from: float = KEEP_FROM) -> DataFrame:
    """``id_col``, score (0 to 1, higher is better) and predicted (1 from ``keep_from`` on) for every row.

    Null texts count as empty, and empty texts are scored like others. Without a
    model every score is 0.5. Repeated rows each get a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            scores = np.full(len(texts), 0.5)
            if model is not None and texts:
                scores = model.score(np.stack([describe(t or b"") for t in texts]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [id_col, "score"])

    scored = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows the classifier rejects; without examples to learn from it rejects none."""
    model = fit_quality(docs, labels, id_col, text_col)
    if model is None:
        return docs
    verdicts = score_quality(docs, model, id_col, text_col)
    rejected = verdicts.where("predicted = 0").select(F.col(id_col).alias("rejected_id")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return rows.join(rejected, F.col("doc")[id_col].eqNullSafe(F.col("rejected_id")), "left_anti").select("doc.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold of four stays out of training to measure accuracy."""
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    held_out = fold_of("doc_id", 4) == 2
    model = fit_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
