"""From raw documents to packed training sequences, one operator after another.

Each stage reads what the one before it wrote, so a lost executor costs at most one
stage, and every stage but the last keeps the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from anemolog.llm.exact_dedup import drop_exact_duplicates
from anemolog.llm.near_dedup import drop_near_duplicates
from anemolog.llm.packing import pack_with_default_vocabulary
from anemolog.llm.quality_classifier import keep_good_documents
from anemolog.llm.source_mix import draw_mix
from anemolog.session import checkpoint_root
from anemolog.sources.tables import load_table


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return keep_good_documents(docs, load_table(spark, sf_dir, "labels"))


def dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target weights of their sources, repeats included."""
    return draw_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences."""
    return pack_with_default_vocabulary(docs)


STAGES = [("quality classifier", classify), ("exact dedup", dedup), ("near dedup", near_dedup), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the last one's table is the result."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = load_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
