"""Token ids in directly addressable codes.

Ids are cut into chunks of eight bits. The first level holds the lowest chunk
of every id, the next level the second chunk of those that have one, and so
on. A bitmap per level marks the ids that go on, and a rank directory counts
the marks, so any id is found with one step per level and without decoding its
neighbours. Small ids take one byte.

A store is a folder of Parquet files. Each row is a segment: some consecutive
documents, where each of them ends, and their codes.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.common import text_batches

END_ID = 1
SEGMENT_TOKENS = 1 << 20
MAGIC = b"DAC1"
# Ids per entry of a rank directory; a multiple of 8.
RANK_EVERY = 512
# Words whose ids a worker remembers.
CACHED_WORDS = 1_500_000
DOCS_AT_ONCE = 500

# A full stop or comma that ends a word after an ASCII letter or digit.
CLOSING = re.compile(rb"[.,](?<=[A-Za-z0-9].)(?![^\x20\x09-\x0D])")

SEGMENTS = "shard int, first_token bigint, doc_ids array<{kind}>, ends array<bigint>, codes binary"


def encode_codes(ids: np.ndarray) -> bytes:
    """Write an array of ids below 2^32 as addressable codes."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        directory = np.concatenate([[0], np.cumsum(np.add.reduceat(
            more, np.arange(0, len(more), RANK_EVERY), dtype=np.uint32))]) if len(more) else np.zeros(1)
        levels.append((len(rest), (rest & 255).astype(np.uint8).tobytes(), bitmap.tobytes(),
                       directory.astype("<u4").tobytes()))
        rest = rest[more] >> 8
    head = MAGIC + struct.pack("<I", len(levels)) + b"".join(struct.pack("<Q", n) for n, *_ in levels)
    return head + b"".join(part for _, *parts in levels for part in parts)


class Codes:
    """Reads addressable codes in place."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        (count,) = struct.unpack_from("<I", data, 4)
        sizes = struct.unpack_from(f"<{count}Q", data, 8)
        at, self.levels = 8 + 8 * count, []
        for n in sizes:
            parts = []
            for kind, length in (("u1", n), ("u1", -(-n // 8)), ("<u4", -(-n // RANK_EVERY) + 1)):
                parts.append(np.frombuffer(data, kind, length, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        """The id at one position: one chunk, one bit and one rank per level."""
        value = shift = 0
        for chunks, bitmap, directory in self.levels:
            value |= int(chunks[at]) << shift
            if not bitmap[at >> 3] >> (at & 7) & 1:
                break
            at, shift = self._rank(bitmap, directory, at), shift + 8
        return value

    @staticmethod
    def _rank(bitmap: np.ndarray, directory: np.ndarray, at: int) -> int:
        block = at // RANK_EVERY
        whole = bitmap[block * RANK_EVERY // 8:at >> 3]
        rest = int(bitmap[at >> 3]) & ((1 << (at & 7)) - 1) if at & 7 else 0
        return int(directory[block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``."""
        out, places = np.zeros(end - start, np.uint32), np.arange(end - start)
        for n, (chunks, bitmap, directory) in enumerate(self.levels):
            if start == end:
                break
            out[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * n)
            more = np.unpackbits(bitmap[start >> 3:-(-end // 8)], bitorder="little")[start & 7:][:end - start]
            places = places[more.astype(bool)]
            start = self._rank(bitmap, directory, start)
            end = start + len(places)
        return out


def split_words(text: bytes) -> list[bytes]:
    """The words of a text, ASCII ones in lower case, and closing marks apart."""
    if text.isascii():
        return CLOSING.sub(rb" \g<0>", text.lower()).split()
    return [w.lower() if w.isascii() else w for w in CLOSING.sub(rb" \g<0>", text).split()]


class WordEncoder:
    """Encodes texts word by word and remembers their ids.

    The vocabularies it is for never join characters across white space, so
    the ids of a text are those of its words in a row. They also fold case and
    keep a full stop or comma after a letter apart, so words are looked up
    without a closing one, and ASCII words in lower case. Other words are looked
    up as written: characters are composed before case is folded, and some
    letters have a composed form in lower case only. Texts that may hold
    special tokens are left to the tokenizer as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for piece, n in self.tokenizer.get_vocab().items():
            self.word_end[n] = bool(suffix) and piece.endswith(suffix)
        self.known: dict[bytes, int] = {}
        self.start = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> None:
        """Remember the ids of new words.

        Words of letters only are encoded in one go, as each of them ends with
        the one piece that is marked as a word end.
        """
        texts = [w.decode() for w in words]
        plain = [n for n, text in enumerate(texts) if text.isalpha()] if self.word_end.any() else []
        ids = np.array(self._encode([" ".join([texts[n] for n in plain])])[0], np.uint32)
        ends = np.flatnonzero(self.word_end[ids]) + 1
        if len(ends) != len(plain):
            plain, ids, ends = [], ids[:0], ends[:0]
        single = set(plain)
        other = [n for n in range(len(words)) if n not in single]
        rest = self._encode([texts[n] for n in other])
        sizes = np.fromiter(map(len, rest), np.int64, len(rest))
        known = range(len(self.known), len(self.known) + len(words))
        self.known.update(zip([words[n] for n in (*plain, *other)], known, strict=True))
        self.start = np.concatenate([self.start, self.start[-1] + ends, self.start[-1] + len(ids) + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids, np.array([i for word in rest for i in word], np.uint32)])

    def _rows(self, words: list[bytes]) -> np.ndarray:
        """Where the ids of each word are kept; new words are learned first."""
        rows = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(rows < 0).tolist()
        if missing:
            new = list(dict.fromkeys([words[n] for n in missing]))
            if len(self.known) + len(new) > CACHED_WORDS and self.known:
                self.known, self.start, self.ids = {}, np.zeros(1, np.int64), np.zeros(0, np.uint32)
                return self._rows(words)
            self._encode_words(new)
            rows[missing] = [self.known[words[n]] for n in missing]
        return rows

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        split, whole = [], {}
        for n, text in enumerate(texts):
            if b"<|" in text:
                whole[n] = self._encode([text.decode()])[0]
                split.append([])
            else:
                split.append(split_words(text))
        rows = self._rows([w for words in split for w in words])
        first = self.start[rows]
        sizes = self.start[rows + 1] - first
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[np.cumsum([0, *map(len, split)])]
        return [np.array(whole[n], np.uint32) if n in whole else ids[a:b]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(definition)


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` in ascending order of ``doc_id`` into a store at ``path``.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored. A NULL text
            is empty and takes only the end id. A NULL ``doc_id`` comes first;
            rows with equal ids are ordered by their texts.
        path: a folder that does not exist yet.
        tokenizer_file: definition of a tokenizer that splits at white space.
        end_id: appended to each document.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def segment(shard, first, doc_ids, parts, id_type):
        ends = np.cumsum([len(p) for p in parts])
        return pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([first], pa.int64()), pa.array([doc_ids], pa.list_(id_type)),
             pa.array([ends], pa.list_(pa.int64())), pa.array([encode_codes(np.concatenate(parts))], pa.binary())],
            ["shard", "first_token", "doc_ids", "ends", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        first = size = shard = 0
        doc_ids, parts, id_type = [], [], None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for start in range(0, len(batch), DOCS_AT_ONCE):
                some = batch.slice(start, DOCS_AT_ONCE)
                shard = some.column("shard")[0].as_py()
                texts = [t or b"" for t in some.column("text").cast(pa.binary()).to_pylist()]
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                    doc_ids.append(doc_id)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    size += len(parts[-1])
                    if size >= SEGMENT_TOKENS:
                        yield segment(shard, first, doc_ids, parts, id_type)
                        first, size, doc_ids, parts = first + size, 0, [], []
        if parts:
            yield segment(shard, first, doc_ids, parts, id_type)

    (text_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("shard", F.spark_partition_id()).mapInArrow(run, SEGMENTS.format(kind=kind))
     .write.option("compression", "uncompressed").option("parquet.enable.dictionary", "false").parquet(path))


def read_documents(segments: DataFrame) -> DataFrame:
    """Describe every document of a store from its codes.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers).
    """
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                codes = Codes(batch.column("codes")[row].as_py())
                ids = codes.slice(0, len(codes)).astype("<u4")
                ends = batch.column("ends")[row].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("shard")[row].as_py()] * len(ends), pa.int32()),
                     batch.column("doc_ids")[row].values,
                     pa.array(starts + batch.column("first_token")[row].as_py()), pa.array(ends - starts),
                     pa.array(sums, pa.int64())], ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    # one row per file of the store
    totals = segments.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("total"))
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    told = segments.mapInArrow(run, f"shard int, doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
    return (told.join(F.broadcast(totals.select("shard", before.alias("before"))), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
