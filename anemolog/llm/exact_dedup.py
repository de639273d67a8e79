"""Exact deduplication by deterministic block naming.

A text is cut into fixed-size blocks. All distinct blocks of the corpus are
sorted, and a block's place in that order is its integer name. Adjacent names
are then paired and the distinct pairs named the same way, so every pass halves
a document until one name is left. Equal names mean equal texts: contents that
share a 64-bit sort key are told apart by the contents themselves, so no two
different texts ever meet.

Only the first pass moves text, once, and copies of a block merge before they
move. All later passes move three integers a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from anemolog.llm.text import SPACE, materialise
from anemolog.sources.tables import load_table

BLOCK_CHARS = 4096

EXACT_DEDUP_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""


def _sort_key(*content: str) -> Column:
    return F.xxhash64(*content)


def name_contents(parts: DataFrame, content: list[str], sort_key=_sort_key) -> DataFrame:
    """``parts`` with the columns ``content`` replaced by one integer ``name``.

    Rows get the same name exactly if they agree in every content column (nulls
    agree). ``sort_key`` orders the contents; its values may collide, and then
    the contents themselves decide.
    """
    keyed = parts.withColumn("sort_key", sort_key(*content))
    distinct = keyed.select("sort_key", *content).distinct()
    names = materialise(
        distinct.groupBy("sort_key").agg(F.count("*").alias("contents"))
        .select("sort_key", F.explode(F.sequence(F.lit(1), F.col("contents").cast("int"))).alias("place"))
        .orderBy("sort_key", "place")
        .withColumn("name", F.monotonically_increasing_id()))
    shared = names.where("place = 2").select("sort_key")
    if shared.isEmpty():
        placed = keyed.withColumn("place", F.lit(1))
    else:
        order = W.partitionBy("sort_key").orderBy(*content)
        places = (distinct.join(shared, "sort_key", "left_semi").withColumn("place", F.row_number().over(order))
                  .withColumnsRenamed({c: f"{c}_named" for c in content} | {"sort_key": "shared_key"}))
        same = F.col("sort_key") == F.col("shared_key")
        for c in content:
            same = same & F.col(c).eqNullSafe(F.col(f"{c}_named"))
        placed = keyed.join(places, same, "left").withColumn("place", F.coalesce("place", F.lit(1)))
    kept = [c for c in parts.columns if c not in content]
    return placed.select(*kept, "sort_key", "place").join(names, ["sort_key", "place"]).select(*kept, "name")


def name_texts(docs: DataFrame, key: str, text: str, block_chars: int = BLOCK_CHARS, sort_key=_sort_key) -> DataFrame:
    """One row (key, depth, name) per document; equal (depth, name) means equal text.

    ``depth`` is the number of pairings, in which texts of different length may differ.
    """
    blocks = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    parts = docs.select(key, F.posexplode(F.when(F.col(text) == "", F.array(F.lit(""))).otherwise(blocks))
                        .alias("pos", "block"))
    content, depth, done = ["block"], 0, []
    while True:
        named = materialise(name_contents(parts, content, sort_key))
        ends = named.groupBy(key).agg(F.max("pos").alias("last"), F.min("name").alias("name"))
        done.append(ends.where("last = 0").select(key, F.lit(depth).alias("depth"), "name"))
        open_parts = named.join(ends.where("last > 0").select(key), key, "left_semi")
        if not (named.agg(F.max("pos")).first()[0] or 0):
            break
        left = F.col("pos") % 2 == 0
        parts = open_parts.groupBy(key, F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.max(F.when(left, F.col("name"))).alias("left_name"),
            F.max(F.when(~left, F.col("name"))).alias("right_name"))
        content, depth = ["left_name", "right_name"], depth + 1
    out = done[0]
    for finished in done[1:]:
        out = out.unionAll(finished)
    return out


def _with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with its normalised text and a key that tells rows of one id apart by their text."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE, " ")
    return docs.withColumn("block_text", text).withColumn(
        "block_key", F.struct(F.col(id_col).alias("id"), F.sha2("block_text", 256).alias("text_sha256")))


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block_chars: int = BLOCK_CHARS, sort_key=_sort_key) -> DataFrame:
    """Mark every document with the group of equal texts it belongs to.

    Texts are equal if identical after each run of ASCII white space becomes one
    space; null counts as empty. Returns ``id_col``, keep_id (smallest id of the
    group), group_size, kept (true for the document that stays) and text_sha256
    (of the normalised text).

    Rows that repeat both id and text count as one document and give one row. An
    id that comes with different texts gives a row for each text. A null id stays
    only if no other id has the text. An empty table gives an empty result; other
    columns of ``docs`` are ignored.
    """
    keyed = _with_key(docs.select(id_col, text_col), id_col, text_col)
    names = name_texts(keyed, "block_key", "block_text", block_chars, sort_key)
    groups = names.groupBy("depth", "name").agg(F.min("block_key.id").alias("keep_id"), F.count("*").alias("group_size"))
    # Joining on one struct deals both sides out anew, so that Spark can split a group with very many copies.
    whole = F.struct("depth", "name").alias("whole_name")
    return names.select("block_key", whole).join(groups.select("keep_id", "group_size", whole), "whole_name").select(
        F.col("block_key.id").alias(id_col), "keep_id", "group_size",
        F.col("block_key.id").eqNullSafe(F.col("keep_id")).alias("kept"), "block_key.text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row has, down to one row for each text."""
    stays = group_equal_texts(docs, id_col, text_col).where("kept").select(
        F.struct(F.col(id_col).alias("id"), "text_sha256").alias("block_key"))
    # The rows travel as one struct, so that none of their columns can clash with the key's.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    return (_with_key(rows, "id", "text").select("doc", "block_key").join(stays, "block_key", "left_semi")
            .dropDuplicates(["block_key"]).select("doc.*"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents with equal text; one row per document."""
    return group_equal_texts(load_table(spark, tables_dir, "documents"))
