"""How text filters interact: what each removes, and what others would have removed anyway.

A filter's failures are kept as sorted posting lists of row places, one for each part of the
corpus and each range of places, so that a range never outgrows a task. What a filter removes
after others is the difference between its list and the union of theirs. Unions and differences
come from merges that gallop: the shorter list is searched in the longer one, each search going
on where the last one stopped. Ranges share no row, so their sizes simply add up, and those of
all filter orders follow from one number for each filter and set of earlier filters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from anemolog.llm.text import materialise
from anemolog.sources.tables import load_table

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
RANGE_ROWS = 1 << 16
_SYMBOL = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(65, 91))

FILTER_AUDIT_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
                  regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
f AS (
  SELECT t.part, coalesce(l.quality, 0) = 1 AS good, coalesce(l.toxic, 0) = 1 AS toxic,
         [len(words) < 100, 100 * len(list_distinct(words)) < 80 * len(words),
          100 * (length(text) - length(regexp_replace(text, '[A-Z]', '', 'g'))) > 10 * length(text),
          regexp_matches(text, '[#$%&*|]'), doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
  FROM t LEFT JOIN labels l USING (doc_id)),
g AS (SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM f GROUP BY ALL),
c AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
o AS (SELECT a.x || b.x || c3.x || d.x || e.x AS filter_order FROM c a, c b, c c3, c d, c e
      WHERE len(list_distinct([a.x, b.x, c3.x, d.x, e.x])) = 5),
s AS (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM o),
k AS (SELECT *, ascii(filter_order[step]) - 64 AS own,
             list_transform(range(1, step), lambda j: ascii(filter_order[j]) - 64) AS earlier FROM s),
r AS (
  SELECT part, filter_order, step::INTEGER AS step, own, g.n, g.good, g.toxic, fails[own] AS failed,
         len(list_filter(earlier, lambda j: fails[j])) > 0 AS gone, len(list_filter(fails, lambda v: v)) = 1 AS alone
  FROM g, k)
SELECT part, filter_order, step, coalesce(sum(n) FILTER (NOT gone AND NOT failed), 0)::BIGINT AS kept,
       coalesce(sum(n) FILTER (failed AND NOT gone), 0)::BIGINT AS removed,
       coalesce(sum(n) FILTER (failed AND gone), 0)::BIGINT AS redundant,
       coalesce(sum(n) FILTER (failed AND alone), 0)::BIGINT AS unique_fails,
       coalesce(sum(good) FILTER (failed AND NOT gone), 0)::BIGINT AS good_lost,
       coalesce(sum(toxic) FILTER (failed AND NOT gone), 0)::BIGINT AS toxic_lost,
       (sum(coalesce(sum(n) FILTER (failed AND NOT gone), 0)) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM r GROUP BY part, filter_order, step, own
"""


def _places(longer: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each entry of one sorted list belongs in another, and whether it is there."""
    # Sorted needles let searchsorted start each search from the last one's place.
    place = np.searchsorted(longer, shorter)
    return place, longer[np.minimum(place, len(longer) - 1)] == shorter if len(longer) else np.zeros(len(shorter), bool)


def union(*lists: np.ndarray) -> np.ndarray:
    """All entries of several sorted lists, once each and in order."""
    merged, *others = sorted(lists, key=len, reverse=True)
    for other in others:
        place, there = _places(merged, other)
        merged = np.insert(merged, place[~there], other[~there])
    return merged


def difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Entries of one sorted list that another lacks."""
    if len(left) <= len(right):
        return left[~_places(right, left)[1]]
    place, there = _places(left, right)
    return np.delete(left, place[there])


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """How many entries two sorted lists share."""
    shorter, longer = sorted((left, right), key=len)
    return int(_places(longer, shorter)[1].sum())


def posting_lists(rows: DataFrame, part: str, order: str, marks: list[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """For each part and range of rows, their number and the sorted places of the rows that each mark is true for."""
    sorted_rows = materialise(rows.select(part, order, *marks).orderBy(part, order).withColumn("place", F.monotonically_increasing_id()))
    lists = [F.sort_array(F.collect_list(F.when(F.col(m), F.col("place")))).alias(m) for m in marks]
    return sorted_rows.groupBy(part, F.floor(F.col("place") / range_rows).alias("range")).agg(F.count("*").alias("rows"), *lists)


def _sizes(lists: DataFrame, part: str, filters: str, lost: list[str]) -> DataFrame:
    """What each filter removes after every set of others, by range; ``earlier`` has the others' letters in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in names}
            for k, rows in enumerate(batch.column("rows").to_pylist()):
                marked = {m: batch.column(m)[k].values.to_numpy() for m in [*filters, *lost]}
                gone = {"".join(some): union(*(marked[f] for f in some)) if some else np.zeros(0, np.int64)
                        for size in range(len(filters)) for some in combinations(filters, size)}
                for earlier, removed_before in gone.items():
                    for own in filters:
                        if own not in earlier:
                            removed = difference(marked[own], removed_before)
                            values = [k, earlier, own, rows - len(removed_before) - len(removed), len(removed), len(marked[own]) - len(removed),
                                      *(overlap(removed, marked[m]) for m in lost)]
                            for name, value in zip(names, values):
                                out[name].append(value)
            out["row"] = batch.column(part).take(pa.array(out["row"], pa.int64()))
            kinds = [pa.string()] * 3 + [pa.int64()] * (len(names) - 3)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) if isinstance(v, list) else v for v, t in zip(out.values(), kinds)], columns)

    names = ["row", "earlier", "own", "kept", "removed", "redundant", *(f"{m}_lost" for m in lost)]
    columns = [part, *names[1:]]
    counts = names[3:]
    return lists.mapInArrow(run, f"{part} string, earlier string, own string, " + ", ".join(f"{c} bigint" for c in counts)).groupBy(
        part, "earlier", "own").agg(*[F.sum(c).alias(c) for c in counts])


def audit_filters(rows: DataFrame, part: str, order: str, filters: str, lost: list[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """Apply filters in every possible order and count what each step does, within each part.

    ``rows`` has, for each letter of ``filters``, a boolean column of that name that is true where
    the row fails the filter, and boolean columns ``lost`` for kinds of rows whose loss matters. Null
    counts as false. ``part`` is text; rows of null part form a part of their own.

    Returns part, filter_order, step, kept, removed, redundant (fails this filter, removed earlier),
    unique_fails (fails no other), one ``<kind>_lost`` for each kind, and shapley: what the filter
    removes in all orders together. Repeated rows each count. An empty table gives an empty result.
    """
    lists = posting_lists(rows, part, order, [*filters, *lost], range_rows)
    sizes = materialise(_sizes(lists, part, filters, lost))
    steps = [("".join(o), k + 1, "".join(sorted(o[:k])), o[k]) for o in permutations(filters) for k in range(len(filters))]
    orders = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier string, own string")
    last = sizes.where(F.length("earlier") == len(filters) - 1).select(F.struct(part).alias("of"), "own", F.col("removed").alias("unique_fails"))
    # One row for each order and step, whatever the corpus: always small enough to broadcast.
    return sizes.withColumn("of", F.struct(part)).join(last, ["of", "own"]).join(F.broadcast(orders), ["earlier", "own"]).select(
        part, "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in lost),
        F.sum("removed").over(W.partitionBy("of", "own")).alias("shapley"))


def text_checks(docs: DataFrame, *keep: Column) -> DataFrame:
    """Columns ``keep``, the SHA-256 of each whole text, and whether it fails the filters A to D; null text is empty.

    A: few words. B: few distinct words. C: many capitals. D: a symbol of markup or code.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, fails = [], []
            chars = pc.utf8_length(batch.column("checked_text")).to_pylist()
            for text, length in zip(batch.column("checked_text").cast(pa.binary()).to_pylist(), chars):
                words = text.split()
                digests.append(hashlib.sha256(text).digest())
                fails.append((len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
                              100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS_PERCENT * length,
                              _SYMBOL.search(text) is not None))
            columns = [pa.array(f, pa.bool_()) for f in (zip(*fails) if fails else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(digests, pa.binary()), *columns], names)

    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("checked_text"))
    names = [*rows.columns[:-1], "digest", *"ABCD"]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(run, f"{kept}, digest binary, A boolean, B boolean, C boolean, D boolean")


def document_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit five filters over all documents, by language: those of ``text_checks``, and E for a text that a smaller id has."""
    docs = load_table(spark, tables_dir, "documents")
    checked = materialise(text_checks(docs, F.col("doc_id"), F.coalesce("lang", F.lit("")).alias("part")))
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(False).alias("later"))
    marks = load_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Joined on the id as well, so that a text with very many copies spreads over all tasks.
    rows = checked.join(first, ["doc_id", "digest"], "left").withColumn("E", F.col("later").isNull() & F.col("doc_id").isNotNull()).join(marks, "doc_id", "left")
    return audit_filters(rows, "part", "doc_id", FILTERS, ["good", "toxic"])
