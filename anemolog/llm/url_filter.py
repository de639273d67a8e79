"""URL filter: a blocked Bloom filter in front of an exact hash join.

A list names single pages and rules name a host and the start of a path. A page is
looked up once by its own address, and under its parent domains and folders as far
as any rule reaches. Nearly all of those keys are in neither table, and a Bloom filter
of the listed addresses and the rules removes them where the pages are read. What
passes is joined with the entries themselves, so a false positive of the filter never
decides anything.

The filter is cut into blocks of 512 bits and each key sets eight bits of one
block. Its size has an upper bound; beyond it more keys pass to the join, and the
verdicts stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MOST_BLOCKS = 1 << 18
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_replace(path, r"[^/]*$", "")


def _address_key(host: Column, path: Column) -> Column:
    """Key of a single page. No host holds a question mark, so it equals no key of a rule."""
    return F.concat(F.lit("?"), host, path)


def _rule_reach(rules: DataFrame) -> tuple[int, int]:
    """The most host labels and the most slashes in a path that any rule has."""
    reach = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.regexp_count("path", F.lit("/")))).first()
    return reach[0] or 0, reach[1] or 0


def _lookup_keys(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """The address itself, then host and folder of every rule that could fit it.

    Domains have at most ``labels`` labels and folders at most ``slashes`` slashes, so
    the number of keys does not depend on the address's length.
    """
    domains = [F.substring_index(host, ".", -k) for k in range(1, labels + 1)]
    # Text before the k-th slash; a path with fewer slashes comes back whole and has no such folder.
    starts = [F.substring_index(path, "/", k) for k in range(1, slashes + 1)]
    folders = [F.lit(""), *[F.when(start != path, F.concat(start, F.lit("/"))) for start in starts]]
    return F.array_distinct(F.array_compact(F.array(_address_key(host, path), *[F.concat(d, f) for d in domains for f in folders])))


def _block_and_words(codes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each 64-bit code, and the eight words it sets there, one bit each."""
    spread = codes.astype(np.int64, copy=False).view(np.uint64)
    mixed = spread * np.uint64(0x9E3779B97F4A7C15)
    bit = (mixed[:, None] >> np.arange(8, dtype=np.uint64) * np.uint64(6)) & np.uint64(63)
    return ((spread >> np.uint64(1)) % np.uint64(blocks)).astype(np.int64), np.uint64(1) << bit


def may_hold(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each code whether the filter may hold it; never false for one that it holds."""
    block, words = _block_and_words(codes, len(bits))
    return ((bits[block] & words) == words).all(axis=1)


def build_filter(keys: DataFrame, most_blocks: int = MOST_BLOCKS) -> np.ndarray:
    """Filter of the bigint column ``code``, one row of eight words per block.

    Tasks set the bits, and equal blocks are merged before they travel.
    """
    blocks = int(min(most_blocks, max(1, keys.count() * BITS_PER_KEY // 512 + 1)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, words = _block_and_words(batch.column(0).to_numpy(zero_copy_only=False), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(place), *map(pa.array, words.view(np.int64).T)], ["place", *names])

    names = [f"word{k}" for k in range(8)]
    marked = keys.select("code").mapInArrow(mark, ", ".join(f"{n} bigint" for n in ["place", *names]))
    rows = marked.groupBy("place").agg(*[F.bit_or(n).alias(n) for n in names]).toArrow().to_pandas().to_numpy(np.int64).reshape(-1, 9)
    bits = np.zeros((blocks, 8), np.uint64)
    bits[rows[:, 0]] = np.ascontiguousarray(rows[:, 1:]).view(np.uint64)
    return bits


def filter_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url",
                most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Judge every page address; one row per page.

    ``rules`` has rows (host, path, verdict). A rule fits its host and all subdomains
    if the address's path starts with the rule's; of several the longest wins.
    ``listed`` has addresses (url) to block where no rule fits; they are compared by
    host and path. All other pages are allowed.

    Returns ``id_col``, host, path, rule (host and path, or null) and verdict. A null
    address, or one without ``://``, has an empty host and path. Equal rules with
    different verdicts block. Repeated pages each get a row.
    """
    entries = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.concat("host", _folder(F.col("path"))).alias("key"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("says"))
    if listed is not None:
        single = listed.select(host_of("url").alias("host"), path_of("url").alias("path")).where("host <> ''").distinct()
        entries = entries.unionByName(single.select(
            _address_key(F.col("host"), F.col("path")).alias("key"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
            F.lit(None).cast("string").alias("rule"), F.lit("block").alias("says")))
    bloom = pages.sparkSession.sparkContext.broadcast(build_filter(entries.select(F.xxhash64("key").alias("code")).distinct(), most_blocks))

    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, codes = batch.column("keys"), batch.column("codes")
            passed = may_hold(bloom.value, codes.flatten().to_numpy(zero_copy_only=False))
            ends = np.cumsum(np.concatenate([[0], passed]))[np.cumsum(np.concatenate([[0], keys.value_lengths().to_numpy()]))]
            kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys.flatten().filter(pa.array(passed)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("row", "id", "host", "path")], kept], ["row", "id", "host", "path", "keys"])

    addressed = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), host_of(url_col).alias("host"), path_of(url_col).alias("path"))
    looked_up = addressed.withColumn("keys", _lookup_keys(F.col("host"), F.col("path"), *_rule_reach(rules))).withColumn("codes", F.transform("keys", lambda k: F.xxhash64(k)))
    id_type = pages.schema[id_col].dataType.simpleString()
    possible = looked_up.mapInArrow(sieve, f"row bigint, id {id_type}, host string, path string, keys array<string>")
    # A page without possible entries keeps one key of its own, which no entry has.
    own_key = F.array(F.concat(F.lit("#"), F.col("row").cast("string")))
    tried = possible.withColumn("key", F.explode(F.when(F.size("keys") > 0, F.col("keys")).otherwise(own_key))).drop("keys")
    in_domain = (F.col("host") == F.col("rule_host")) | F.endswith("host", F.concat(F.lit("."), F.col("rule_host")))
    by_rule = F.when(F.col("rule").isNotNull() & in_domain & F.startswith("path", "rule_path"),
                     F.struct(F.length("rule").alias("length"), F.col("says"), F.col("rule")))
    by_list = F.col("rule").isNull() & (F.col("host") == F.col("rule_host")) & (F.col("path") == F.col("rule_path"))
    found = tried.join(entries, "key", "left").groupBy("row", "id", "host", "path").agg(
        F.max(by_rule).alias("best"), F.coalesce(F.bool_or(by_list), F.lit(False)).alias("is_listed"))
    return found.select(F.col("id").alias(id_col), "host", "path", "best.rule",
                        F.coalesce("best.says", F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"))
