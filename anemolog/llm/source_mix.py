"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a target number of words. A target above the source's own size
takes every document once for each complete epoch; the rest of the target is a
weighted sample: each document draws an exponential key divided by its quality
weight, documents are taken in the order of their keys, and a running total of
their sizes stops at the budget. The document on which the budget ends is taken
in part, so a source meets its target to the word.

Running totals are built in two levels. A source's keys are cut into ranges, the
small table of range sizes gives each range its start, and only rows of one range
are ordered together. A source with a third of all rows becomes a thousand groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from anemolog.llm.text import word_count
from anemolog.sources.tables import load_table

KEY_RANGES = 1024
BUDGET_SHARE = 1.5
MOST_EPOCHS = 2
WEIGHT_CYCLE = (3, 1, 2)


def quality_weight(text: str) -> Column:
    """Weight 0.1 to 1 of a text: the share of its characters that are letters, digits or spaces."""
    plain = F.length(F.regexp_replace(F.col(text), r"[\p{P}\p{S}]+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.try_divide(plain, F.length(text)), F.lit(0.1)))


def key_range(draw: Column, ranges: int) -> Column:
    """Number of the range of keys that holds ``draw``, ascending with it.

    Ranges are even for equal numbers of documents of every weight 0.1, 0.2 ... 1. If all
    documents weigh the same, whatever it is, a range holds at most ten times its even share.
    """
    passed = sum((1 - F.exp(-draw * w / 10) for w in range(1, 11)), F.lit(0.0)) / 10
    return F.least(F.floor(passed * ranges), F.lit(ranges - 1)).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHT_CYCLE, budget_share: float = BUDGET_SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to one row (source, source_size) per source.

    Sources in code point order, null last, take ``weights`` in turn. They share
    ``budget_share`` of all sizes by weight; no target passes ``most_epochs`` times
    its source's size, and what it leaves is shared again by weight. Sorted by
    size per weight the full sources come first, and the share of a unit of weight
    is the largest that any cut between full and open sources would give.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    by_fill = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_fill.rowsBetween(W.unboundedPreceding, -1), by_fill.rowsBetween(0, W.unboundedFollowing)
    everything = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    return (ranked.withColumn("most", most_epochs * F.col("source_size"))
            .withColumn("budget", F.least(budget_share * F.sum("source_size").over(everything), F.sum("most").over(everything)))
            .withColumn("left_over", F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            .withColumn("open_weight", F.sum("weight").over(onward))
            .withColumn("level", F.max(F.col("left_over") / F.col("open_weight")).over(everything))
            .withColumn("target", F.least(F.col("most"), F.col("weight") * F.col("level")))
            .select("source", "source_size", F.col("target").cast("double")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHT_CYCLE, budget_share: float = BUDGET_SHARE,
                most_epochs: float = MOST_EPOCHS, seed: int = 17, key_ranges: int = KEY_RANGES) -> DataFrame:
    """How many words of every document a mix takes; one row per document.

    Returns ``id_col``, ``source_col``, size (words), source_size, target (of the
    source) and taken. ``taken`` counts repeats: size for each complete epoch, and
    for the sample another size, or the first words that still fit the budget.

    Draws depend on the id and ``seed`` alone, so reruns agree; documents with equal
    keys follow by id. Null and empty texts have size 0 and give nothing. A null
    source is a source of its own. Repeated rows draw alike and each counts.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(2**53)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        (-F.log(uniform) / quality_weight(text_col)).alias("draw"))
    rows = rows.withColumn("key_range", key_range(F.col("draw"), key_ranges))
    ranges = rows.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights,
                             budget_share, most_epochs)
    earlier = W.partitionBy("source").orderBy("key_range").rowsBetween(W.unboundedPreceding, -1)
    starts = (ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
              .select(F.col("source").alias("range_source"), F.col("key_range").alias("range_no"), "range_start",
                      "source_size", "target"))
    within = W.partitionBy("source", "key_range").orderBy("draw", "id").rowsBetween(W.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    epochs = F.floor(F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)))
    sample = F.round(F.col("target") - epochs * F.col("source_size")) - F.col("range_start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), sample))
    return placed.join(starts, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("key_range") == F.col("range_no"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        taken.cast("bigint").alias("taken"))


def draw_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixed documents themselves, whole, with the columns of ``docs``.

    A document appears once for each time the mix takes it. The one on which a source's
    budget ends is taken or left, whichever comes nearer to the target.
    """
    plan = mix_sources(docs, id_col, text_col, **options).where("taken > 0").select(
        F.col(id_col).alias("id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    plan = plan.where("copies > 0").dropDuplicates(["id"])
    # The rows travel as one struct, so that none of their columns can clash with the plan's.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    drawn = rows.join(plan, F.col("doc")[id_col].eqNullSafe(F.col("id")))
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to weights 3, 1, 2 with one and a half times their words in total."""
    mix = mix_sources(load_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
