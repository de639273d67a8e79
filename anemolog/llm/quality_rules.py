"""Quality rules: decision lists learned by sequential covering.

Each document is described by a few counts over its whole text. From labelled
documents the learner grows one rule at a time, a conjunction of thresholds that
singles out poor documents, prunes it on rows it has not seen, sets the covered
rows aside and goes on with the rest. The list is short enough to read, and it
runs as one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anemolog.llm.text import materialise, sample_ids
from anemolog.sources.tables import load_table

WINDOW = 8
MIN_WORDS = 20
MOST_REPEATED_PERCENT = 30
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
          "n_marks", "n_digits", "n_distinct_words", "n_top_word"]
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"), "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "word_chars"), "digit_share": ("n_digits", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"), "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"), "top_word_share": ("n_top_word", "n_words"),
    "word_length": ("word_chars", "n_words"),
}
_SYMBOLS = list(b"#*$%&|<>")
_SPACES = [9, 10, 11, 12, 13, 32]
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words that lie in a ``window``-word run found more than once."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    edges = np.zeros(len(words) + 1, np.int64)
    edges[np.unique(starts)] += 1
    np.subtract.at(edges, np.unique(starts) + window, 1)
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text in UTF-8."""
    words = text.split()
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.split()]
    codes = np.fromiter(map(hash, words), np.int64, len(words))
    repeats = np.unique(codes, return_counts=True)[1]
    return (len(words), int(len(text) - bytes_of[0x80:0xC0].sum() - bytes_of[_SPACES].sum()),
            int(bytes_of[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words), len(lines),
            int(bytes_of[65:91].sum()), int(bytes_of[_MARKS].sum()), int(bytes_of[48:58].sum()),
            len(repeats), int(repeats.max()) if words else 0)


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the counts of ``COUNTS`` for every row; null text counts as empty.

    word_chars are the code points in words, n_symbols the characters of
    ``#*$%&|<>``, n_dup_lines the lines with a word that equal an earlier line, and
    n_repeat_words the words in 8-word windows found twice or more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            counts = np.array([count_text(t or b"") for t in texts], np.int64).reshape(len(texts), len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T)], [id_col, *COUNTS])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add the ratios the rules are written in; a ratio to nothing is 0."""
    return counts.withColumns({name: F.coalesce(F.try_divide(top, under), F.lit(0.0)) for name, (top, under) in SHARES.items()})


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.measure] > self.threshold if self.above else values[self.measure] <= self.threshold

    def column(self) -> Column:
        return F.col(self.measure) > self.threshold if self.above else F.col(self.measure) <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    covered = np.ones(size, bool)
    for condition in rule:
        covered &= condition.holds(values)
    return covered


def _grow(values: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the threshold with the best information gain until only poor rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while (~poor[inside]).any() and len(rule) < 4:
        p0, best = poor[inside].mean(), (0.0, None)
        for name, column in values.items():
            x, y = column[inside], poor[inside]
            order = np.argsort(x, kind="stable")
            x, hits = x[order], np.cumsum(y[order])
            cuts = np.flatnonzero(x[1:] > x[:-1])
            below, total = cuts + 1, hits[-1]
            for above, p, n in ((False, hits[cuts], below), (True, total - hits[cuts], len(x) - below)):
                gain = np.where(p > 0, p * np.log2(np.maximum(p, 1) / n / p0), 0)
                if len(gain) and gain.max() > best[0]:
                    k = cuts[gain.argmax()]
                    best = (gain.max(), Condition(name, above, float((x[k] + x[k + 1]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, least_precision: float = 0.8, least_covered: int = 5,
                most_rules: int = 16) -> list[Rule]:
    """Ordered rules that mark poor rows, from measures and a boolean mark per row.

    Every third row only prunes: a grown rule loses trailing conditions as long as
    that helps there, and the list ends with the first rule that covers fewer than
    ``least_covered`` of those rows or is right on less than ``least_precision``.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    prune = np.arange(len(poor)) % 3 == 2
    while len(rules) < most_rules:
        grow = left & ~prune
        if not poor[grow].any():
            break
        rule = _grow({k: v[grow] for k, v in values.items()}, poor[grow])
        held = left & prune
        seen, marks = {k: v[held] for k, v in values.items()}, poor[held]

        def worth(candidate: Rule, seen=seen, marks=marks) -> float:
            covered = marks[_covers(candidate, seen, len(marks))]
            return 2 * covered.mean() - 1 if len(covered) else -1.0

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        if not rule or (worth(rule) + 1) / 2 < least_precision or _covers(rule, seen, len(marks)).sum() < least_covered:
            break
        rules.append(rule)
        left &= ~_covers(rule, values, len(poor))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for rows that no rule marks, as one conditional expression in the order of the list."""
    out = None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", most_labelled: int = 20_000) -> DataFrame:
    """Counts, base rule and learned verdict for every document.

    Returns ``id_col``, the counts and shares, base_failed (under 20 words, or more
    than 30 % of the words repeated in 8-word windows) and kept (neither the base
    rule nor a learned one objects). Rules are learned from at most
    ``most_labelled`` documents whose label is 0 or 1; an id with several labels
    counts as poor if any of them is 0. Without labels only the base rule speaks.
    Empty and null texts fail; repeated rows each get a row.
    """
    rows = materialise(with_shares(text_counts(docs, id_col, text_col)))
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("label"))
    known = sample_ids(marked, id_col, most_labelled).join(marked, id_col)
    measures = ["n_words", *SHARES]
    sample = rows.join(F.broadcast(known), id_col).select("label", *measures).toArrow().to_pandas()
    rules = learn_rules({m: sample[m].to_numpy(float) for m in measures}, sample["label"].to_numpy() == 0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the base rule and rules learned from the quality labels."""
    judged = apply_quality_rules(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
