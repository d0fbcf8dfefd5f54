"""Near-duplicate detection on SimHash fingerprints with Golay-code keys.

A fingerprint has 64 bits, cut into three segments. Two fingerprints that
differ in at most two bits agree on at least one whole segment. The segment
after it may differ, so it is looked up by the codewords of the binary
[23, 12] Golay code near it: words at most two bits apart always have a
codeword within four bits of both. The equal segment and one such codeword
index make a join key; every pair that meets is then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import staged, text_batches
from ledgerlens.llm.components import connected_components

SEED = 42
# Bit widths of the segments, from the lowest bit up.
SEGMENTS = (22, 21, 21)
# Generator polynomial of the Golay code, x^11+x^10+x^6+x^5+x^4+x^2+1.
GENERATOR = 0b110001110101
MAX_BITS = 2


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the lower-cased word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (its 64 bits as a long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = [fingerprint(t.as_py(), shingle) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints, pa.int64())],
                ["doc_id", "text_hash", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (text_batches(docs).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(run, f"doc_id {kind}, text_hash bigint, fingerprint bigint"))


def remainder(word: np.ndarray) -> np.ndarray:
    """The 11-bit remainder of 23-bit words divided by the generator."""
    word = word.copy()
    for bit in range(22, 10, -1):
        word ^= np.where(word >> bit & 1, GENERATOR << (bit - 11), 0)
    return word


def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the patterns of up to four bits that produce it.

    Returns a table of 2048 rows of six patterns, and how many are in use:
    six where the nearest codeword is three bits away, otherwise one.
    """
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table, used = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for pattern, r in zip(patterns, remainder(patterns), strict=True):
        table[r, used[r]] = pattern
        used[r] += 1
    return table, used


def lookup_keys(prints: np.ndarray, table: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of the fingerprints, and the row that each key belongs to."""
    parts, low = [], 0
    for width in SEGMENTS:
        parts.append((prints.astype(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1))
        low += width
    keys, rows = [], []
    for i, same in enumerate(parts):
        near = parts[(i + 1) % len(parts)]
        r = remainder(near)
        row = np.repeat(np.arange(len(prints)), used[r])
        nth = np.arange(len(row)) - np.repeat(np.cumsum(used[r]) - used[r], used[r])
        codeword = near[row] ^ table[r[row], nth]
        keys.append((i << 34) | (same[row] << 12) | (codeword >> 11))
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in few bits.

    Args:
        prints: one row per distinct ``fingerprint``.
        max_bits: 0, 1 or 2; the keys promise no more.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    table, used = error_patterns()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = lookup_keys(batch.column("fingerprint").to_numpy(), table, used)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("fingerprint").take(pa.array(rows))], ["key", "fingerprint"])

    keyed = staged(prints.select("fingerprint").mapInArrow(run, "key bigint, fingerprint bigint"), "simhash-keys")
    left, right = keyed.alias("l"), keyed.alias("r")
    close = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= max_bits
    return (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.fingerprint") < F.col("r.fingerprint")) & close)
            .select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")).distinct())


def _first_rows(prints: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The group of every fingerprint, and the first row of every group.

    A group is named by its smallest fingerprint, so it does not depend on
    ids. Rows are ordered by ``doc_id``, NULL last, then by ``text_hash``.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "fingerprint-nodes")
    linked = connected_components(near_links(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(linked, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    return grouped.select("fingerprint", "group"), grouped.groupBy("group").agg(F.min("first").alias("first"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        shingle: words per shingle.
        max_bits: most differing bits of a link.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint`` (long) and
        ``component_id``, the smallest ``doc_id`` of the group. Documents
        without words (NULL, empty or blank texts) share fingerprint 0 and
        so a group. Repeated rows fall into one group. A NULL ``doc_id``
        counts as larger than every other one, so groups in which no row has
        an id have a NULL ``component_id``.

    Copies share a fingerprint and are represented by one node, so a group of
    copies costs no more than a single document in the search for links.
    """
    prints = staged(with_fingerprints(docs, shingle), "fingerprints")
    groups, first = _first_rows(prints, max_bits)
    smallest = groups.join(first, "group").select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return prints.join(smallest, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Returns the columns of ``docs``. Of different texts under one id, or
    without an id, each group keeps its own: the one with the smallest hash.
    Repeated rows of a kept document are reduced to one; rows without an id
    are dropped when their group has one with an id.
    """
    prints = staged(with_fingerprints(docs, shingle), "fingerprints")
    _, first = _first_rows(prints, max_bits)
    keep = staged(first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")),
                  "near-duplicates")

    def chosen(rows: DataFrame, text_hash: Column) -> DataFrame:
        return rows.join(keep, rows["doc_id"].eqNullSafe(keep["kept_id"]) & (text_hash == keep["kept_hash"]), "left_semi")

    kept = chosen(docs, F.xxhash64(docs["text"]))
    repeated = chosen(prints, prints["text_hash"]).count() > keep.count()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept
