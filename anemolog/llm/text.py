"""What the text operators share: word splitting, folds and materialised tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemolog.session import checkpoint_root

# A word is a run of characters other than ASCII white space. ``bytes.split()``
# without arguments cuts UTF-8 text in the same places.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words of a text column as bigint; null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def fold_of(id_col: str, folds: int) -> Column:
    """Stable fold of a row: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def materialise(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into the shared checkpoint folder and read it from there.

    Later steps neither repeat the work nor lose it with an executor.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def sample_ids(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` distinct ids of ``rows``, the same ones each time."""
    return rows.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(most)
