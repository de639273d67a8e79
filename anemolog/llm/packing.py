"""Pack tokenised documents into training sequences by multiway differencing.

The documents of one task are packed together, some hundred sequences at a time.
Karmarkar-Karp differencing starts with one partial packing per document and keeps
merging the two with the largest imbalance, fullest window against emptiest, until
one packing is left whose windows are nearly equal. A window that exceeds the
capacity passes its excess to windows with room; when none has room the number of
windows rises. The extra windows get power-of-two lengths, which need no padding.

Text never leaves the task that reads it, and each group holds a bounded number of
tokens.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from anemolog.sources.tables import load_table

CAPACITY = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
# Punctuation that the vocabulary keeps apart from the letters before it.
MARKS = b",.;:!?#$%&*()"

Piece = tuple[int, int, int]  # document, start, length


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` groups of nearly equal total by Karmarkar-Karp differencing.

    Returns the item numbers of each group.
    """
    order = count()
    heap = []
    for item, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[-1] = size
        heap.append((-size, next(order), loads, {windows - 1: [item]}))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, loads, members = heapq.heappop(heap)
        _, _, other, theirs = heapq.heappop(heap)
        merged = loads + other[::-1]
        places = np.argsort(merged, kind="stable")
        rank = np.empty(windows, np.int64)
        rank[places] = np.arange(windows)
        joined: dict[int, list[int]] = {int(rank[k]): items for k, items in members.items()}
        for k, items in theirs.items():
            at = int(rank[windows - 1 - k])
            held = joined.get(at)
            if held is None:
                joined[at] = items
            elif len(held) >= len(items):
                held.extend(items)
            else:
                items.extend(held)
                joined[at] = items
        merged = merged[places]
        merged -= merged[0]
        heapq.heappush(heap, (-int(merged[-1]), next(order), merged, joined))
    return [heap[0][3].get(k, []) for k in range(windows)] if heap else [[] for _ in range(windows)]


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of every document exactly once.

    No sequence passes ``capacity``; those below it have a power-of-two length.
    """
    sequences: list[list[Piece]] = []
    rest: list[Piece] = []
    for doc, length in enumerate(lengths):
        full = length // capacity
        sequences += [[(doc, k * capacity, capacity)] for k in range(full)]
        if length % capacity:
            rest.append((doc, full * capacity, length % capacity))
    total = sum(p[2] for p in rest)
    windows = total // capacity
    if windows:
        groups = [[rest[i] for i in items] for items in difference([p[2] for p in rest], windows)]
    else:
        groups, excess = [], rest
    if windows:
        excess = []
        for group in groups:
            over = sum(p[2] for p in group) - capacity
            while over > 0:
                doc, start, length = group.pop()
                cut = min(over, length)
                if cut < length:
                    group.append((doc, start, length - cut))
                excess.append((doc, start + length - cut, cut))
                over -= cut
        for group in groups:
            _fill(group, capacity - sum(p[2] for p in group), excess)
        sequences += groups
    left = total - windows * capacity
    for bit in reversed(range(capacity.bit_length())):
        if left >> bit & 1:
            sequences.append(_fill([], 1 << bit, excess))
    return sequences


def _fill(group: list[Piece], room: int, excess: list[Piece]) -> list[Piece]:
    """Move ``room`` tokens from ``excess`` to ``group``, cutting the last piece if need be."""
    while room > 0:
        doc, start, length = excess.pop()
        if length > room:
            excess.append((doc, start + room, length - room))
            length = room
        group.append((doc, start, length))
        room -= length
    return group


class _Encoder:
    """Token ids of many texts, each distinct word tokenised once.

    The vocabulary must let white space only separate words, ignore the case of A-Z
    outside its special tokens (which hold "<|"), and never join letters with the
    marks after them.
    """

    def __init__(self, vocabulary: bytes, most_words: int = 1_500_000):
        self.tokenizer, self.most_words = Tokenizer.from_buffer(vocabulary), most_words
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.marks: dict[bytes, list[int]] = {b"": []}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int32)

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """The ids of each text, ``end_id`` last."""
        if len(self.places) > self.most_words:
            self._forget()
        texts = texts.cast(pa.string()).fill_null("")
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        self._learn([w for w in distinct if w not in self.places])
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int32, len(distinct))[words.indices.to_numpy()]
        coded = pa.ListArray.from_arrays(pa.array(self.ends), pa.array(self.ids)).take(pa.array(place))
        ids, ends = coded.flatten().to_numpy(), coded.offsets.to_numpy()
        bounds = ends[np.append(0, np.cumsum(split.value_lengths().to_numpy()))]
        return [np.append(ids[a:b], np.uint32(end_id)) for a, b in zip(bounds[:-1], bounds[1:])]

    def _learn(self, words: list[bytes]) -> None:
        if not words:
            return
        coded = [self._simple(w) for w in words]
        hard = [k for k, ids in enumerate(coded) if ids is None]
        texts = [words[k].decode("utf-8", "replace") for k in hard]
        for k, word in zip(hard, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            coded[k] = word.ids
        self.places.update(zip(words, count(len(self.places))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(coded), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(c) for c in coded], dtype=np.int32)])

    def _simple(self, word: bytes) -> list[int] | None:
        """Ids of a-z letters and the marks after them, straight from the model; None for other words."""
        letters = word.rstrip(MARKS)
        if not (letters.isalpha() and letters.islower()):  # for bytes, both mean ASCII
            return None
        marks = word[len(letters):]
        if marks not in self.marks:
            self.marks[marks] = self.tokenizer.encode(marks.decode(), add_special_tokens=False).ids
        return [t.id for t in self.model.tokenize(letters.decode())] + self.marks[marks]


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                   end_id: int = END_ID, group_tokens: int = 1_000_000) -> DataFrame:
    """Pack every document; one row per piece.

    ``vocabulary`` is the path of a tokenizer file for which white space only
    separates words. A document is its token ids followed by ``end_id``. Returns
    ``id_col``, start (ids of its document before the piece), length, ids_crc32 (of
    the ids as little-endian 32-bit numbers), doc_tokens, sequence_id, and offset in
    the sequence. Null and empty texts are the end id alone. Repeated rows are
    packed each, and null ids are kept.
    """
    with open(vocabulary, "rb") as file:
        content = file.read()
    # A Python worker keeps a broadcast value between tasks, and with it the words it has tokenised.
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": content})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        if "encoder" not in shared.value:
            shared.value["encoder"] = _Encoder(shared.value["vocabulary"])
        encoder = shared.value["encoder"]
        first = TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0
        for doc_id, encoded in encode(batches, encoder):
            ids.append(doc_id)
            tokens.append(encoded)
            size += len(encoded)
            if size >= group_tokens:
                out, used = rows(ids, tokens, first)
                yield out
                ids, tokens, size, first = [], [], 0, first + used
        if ids:
            yield rows(ids, tokens, first)[0]

    def encode(batches: Iterator[pa.RecordBatch], encoder: _Encoder) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                yield from zip(part.column(0).to_pylist(), encoder.encode(part.column(1), end_id))

    def rows(ids: list, tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack([len(t) for t in tokens], capacity)
        out = []
        for k, pieces in enumerate(sequences):
            offset = 0
            for doc, start, length in pieces:
                out.append((ids[doc], start, length, zlib.crc32(tokens[doc][start:start + length].tobytes()), len(tokens[doc]), first + k, offset))
                offset += length
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*out), [id_type, *[pa.int64()] * 6])], names), len(sequences)

    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names[1:])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def pack_with_default_vocabulary(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the word vocabulary.

    ``tokenizer_dir`` holds the tokenizer files; by default the environment variable TOKENIZER_DIR names it.
    """
    return pack_documents(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_with_default_vocabulary(load_table(spark, tables_dir, "documents"))
