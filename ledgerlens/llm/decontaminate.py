"""Benchmark decontamination with an FM-index per shard of documents.

Benchmark items become phrases of ten consecutive words. Every task indexes
its documents shard by shard, searches all phrases backwards in the index,
locates their occurrences and merges them into spans of words.

Only runs of words that are in some phrase, and long enough for the shortest
phrase, can hold an occurrence, so only they are indexed. The rest of a text
becomes a break.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import staged, text_batches
from ledgerlens.llm.fm_index import FMIndex

PHRASE_WORDS = 10
# Benchmark words whose phrases are sent to the tasks at once, about half a
# kilobyte each; more take another pass.
BLOCK_WORDS = 400_000
# Text that goes into one index, about; a document is never divided.
SHARD_BYTES = 8_000_000
NO_SPANS = "cast(array() as array<struct<first: bigint, end: bigint>>)"

# ASCII letters and digits and everything beyond ASCII make words. All else
# becomes a space, and A-Z lower case.
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
             for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class Phrases:
    """The distinct phrases of a block of benchmark items.

    An item of fewer words than a phrase is one phrase; one without words
    has none.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], size: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            numbers = [self.words.setdefault(w, len(self.words) + 1) for w in words]
            for start in range(max(len(numbers) - size, 0) + 1 if numbers else 0):
                owners.setdefault(tuple(numbers[start:start + size]), set()).update({item} - {None})
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.shortest = int(self.lengths.min(initial=size))
        self.table = np.zeros((len(owners), size), np.int64)
        for row, phrase in enumerate(owners):
            self.table[row, size - len(phrase):] = phrase

    def find(self, texts: list[bytes | None]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text its number of words, the merged word spans that
        phrases cover (end exclusive), and the items that they belong to."""
        numbers, sizes = [], np.zeros(len(texts), np.int64)
        for n, text in enumerate(texts):
            words = words_of(text)
            sizes[n] = len(words)
            numbers.append(np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words)))
            numbers.append(np.zeros(1, np.int64))
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        if len(self.owners) and texts:
            self._search(np.concatenate(numbers), np.cumsum(sizes + 1) - sizes - 1, spans, items)
        for n, size in enumerate(sizes):
            yield int(size), spans.get(n, []), items.get(n, set())

    def _search(self, text: np.ndarray, starts: np.ndarray, spans: dict, items: dict) -> None:
        edges = np.diff(np.concatenate([[False], text > 0]).astype(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = last - first >= self.shortest
        first, sizes = first[long], (last - first)[long] + 1
        if not len(first):
            return
        # indexed position -> position in the text, each run with the break behind it
        origin = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        index = FMIndex(text[origin])
        phrase, low, high = index.search(self.table, self.lengths)
        if not len(phrase):
            return
        hits = high - low
        phrase = np.repeat(phrase, hits)
        suffix = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        begin = origin[index.locate(suffix)]
        depth = np.zeros(len(text) + 1, np.int64)
        np.add.at(depth, begin, 1)
        np.add.at(depth, begin + self.lengths[phrase], -1)
        covered = np.diff(np.concatenate([[False], np.cumsum(depth) > 0]).astype(np.int8))
        for a, b in zip(np.flatnonzero(covered == 1), np.flatnonzero(covered == -1), strict=True):
            n = int(np.searchsorted(starts, a, "right")) - 1
            spans.setdefault(n, []).append((int(a - starts[n]), int(b - starts[n])))
        owner = np.searchsorted(starts, begin, "right") - 1
        for n, p in np.unique(np.stack([owner, phrase]), axis=1).T:
            items.setdefault(int(n), set()).update(self.owners[p])


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(FOLD))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def phrase_blocks(items: DataFrame, size: int) -> Iterator[Phrases]:
    """The phrases of the benchmark, in blocks of a bounded number of words.

    A longer item is divided; its parts overlap, so that no phrase is lost.
    """
    block, held = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), F.encode("text", "UTF-8")).toLocalIterator():
        words, step = words_of(text), max(BLOCK_WORDS - size + 1, 1)
        for start in range(0, max(len(words) - size + 1, 1), step):
            part = words[start:start + step + size - 1]
            if block and held + len(part) > BLOCK_WORDS:
                yield Phrases(block, size)
                block, held = [], 0
            block.append((item, part))
            held += len(part)
    yield Phrases(block, size)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each fit one index."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text").cast(pa.binary())), 0)
        shard = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // SHARD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def contamination(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """What every document shares with a benchmark.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        items: ``item_id`` and ``text`` of the benchmark.
        size: words per phrase.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``spans`` (merged
        word ranges, end exclusive) and ``items`` (ids as strings, sorted).
        NULL and empty texts have no words; repeated rows get equal results;
        an empty benchmark finds nothing. An item without an id marks words
        like any other but is not listed.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = text_batches(docs).select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.expr(NO_SPANS).alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))

    def search(phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in shards(batches):
                sizes, spans, ids = [], [], []
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True)
                for (n, new, names), (old, known) in zip(phrases.value.find(texts), earlier, strict=True):
                    sizes.append(n)
                    spans.append(merged([*new, *pairs(old)]))
                    ids.append(sorted(names.union(known)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(sizes, pa.int64()),
                     span_column(spans),
                     pa.array(ids, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "spans", "items"])
        return run

    for phrases in phrase_blocks(items, size):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        found = found.mapInArrow(search(shared), f"doc_id {kind}, text string, n_words bigint, "
                                 "spans array<struct<first: bigint, end: bigint>>, items array<string>")
    return found.drop("text")


def pairs(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    return [(s["first"], s["end"]) for s in spans]


def span_column(spans: list[list[tuple[int, int]]]) -> pa.Array:
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    return pa.array([[{"first": a, "end": b} for a, b in s] for s in spans], kind)


def replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    at = batch.schema.get_field_index(name)
    return batch.set_column(at, name, column.cast(batch.schema.field(at).type))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _cut_by_blocks(docs: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    """Cut what the phrases of any block cover, again and again.

    The spans of all blocks are collected before a text is cut, so the result
    does not depend on how the items are divided. Texts that were cut take
    another pass, the others are finished.
    """
    marks = "_".join([*docs.columns, "spans"])  # longer than any column's name, so none has it

    def mark(phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in shards(batches):
                found = phrases.value.find(batch.column("text").cast(pa.binary()).to_pylist())
                yield replaced(batch, marks, span_column(
                    [merged([*new, *pairs(old)])
                     for (_, new, _), old in zip(found, batch.column(marks).to_pylist(), strict=True)]))
        return run

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            spans = batch.column(marks).to_pylist()
            yield replaced(batch, "text", pa.array(
                [without_spans(t, pairs(s)) if s else t for t, s in zip(texts, spans, strict=True)], pa.binary()))

    finished, rest = None, docs
    while finished is None or not rest.isEmpty():
        rest = rest.withColumn(marks, F.expr(NO_SPANS))
        schema = rest.schema
        for phrases in blocks:
            rest = rest.mapInArrow(mark(phrases), schema)
        passed = staged(rest.mapInArrow(cut, schema), "decontaminated")
        clean = passed.where(F.size(marks) == 0).drop(marks)
        finished, rest = clean if finished is None else finished.unionByName(clean), passed.where(F.size(marks) > 0)
    return finished


def decontaminated(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts.

    All rows and columns are kept; ``n_chars``, where there is one, follows
    the new text. Texts without a match stay as they are. Cutting is repeated
    on a text until what has been joined holds no phrase either.
    """
    def cut(phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in shards(batches):
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                todo = list(range(len(texts)))
                while todo:
                    hits = [(n, spans) for n, (_, spans, _) in
                            zip(todo, phrases.value.find([texts[n] for n in todo]), strict=True) if spans]
                    for n, spans in hits:
                        texts[n] = without_spans(texts[n], spans)
                    todo = [n for n, _ in hits]
                yield replaced(batch, "text", pa.array(texts, pa.binary()))
        return run

    blocks = [docs.sparkSession.sparkContext.broadcast(phrases) for phrases in phrase_blocks(items, size)]
    if len(blocks) == 1:
        out = text_batches(docs).mapInArrow(cut(blocks[0]), docs.schema)
    else:
        out = _cut_by_blocks(text_batches(docs), blocks)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
