"""TF-IDF weights of documents that stay in blocks.

A block holds the words of some documents. It sends out how many of its
documents hold each term, as arrays of short keys, and gets the number of
documents in the whole corpus back in the same order. The (document, term)
rows arise and are weighed inside their block and are never moved.
"""

from __future__ import annotations

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 1 << 23
"""Characters of words in a block, which one task holds in memory."""

# Two different terms share a key and its check once in 2^96 cases.
KEYS = "block int, place int, keys array<bigint>, checks array<int>, held array<int>"


class Terms(NamedTuple):
    """The distinct terms of a block in key order, and the documents' counts of them."""

    names: pa.Array
    keys: np.ndarray
    checks: np.ndarray
    doc: np.ndarray
    term: np.ndarray
    tf: np.ndarray


def block_terms(doc: np.ndarray, words: pa.Array) -> Terms:
    """Words and pairs of adjacent words of each text (words with spaces between them)."""
    lists = pc.split_pattern(words, " ")
    sizes = pc.list_value_length(lists).to_numpy()
    coded = lists.flatten().dictionary_encode()
    known, word, text = coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)
    next_in_text = text[1:] == text[:-1]
    pairs = (word[:-1] + 1) * len(known) + word[1:]
    codes, term = np.unique(np.concatenate([word, pairs[next_in_text]]), return_inverse=True)
    owner = np.concatenate([doc[text], doc[text[1:]][next_in_text]])
    found, tf = np.unique(owner * len(codes) + term, return_counts=True)

    first, last = codes // len(known) - 1, codes % len(known)
    single = np.searchsorted(codes, len(known))
    digests = np.frombuffer(b"".join(blake2b(w.encode(), digest_size=16).digest() for w in known.to_pylist()), "<u8").reshape(-1, 2)
    hashes = digests[last]
    hashes[single:] += digests[first[single:]] * np.uint64(0x9E3779B97F4A7C15)
    names = pa.concat_arrays([known.take(pa.array(last[:single])), pc.binary_join_element_wise(
        known.take(pa.array(first[single:])), known.take(pa.array(last[single:])), " ")])

    keys, checks = hashes[:, 0], (hashes[:, 1] >> np.uint64(32)).astype(np.uint32)
    order = np.lexsort((checks, keys))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return Terms(names.take(pa.array(order)), keys[order], checks[order], found // len(codes), rank[found % len(codes)], tf)


def _terms(table: pa.Table) -> tuple[pa.Array, Terms]:
    ids = table["id"].combine_chunks().dictionary_encode(null_encoding="encode")
    return ids.dictionary, block_terms(ids.indices.to_numpy().astype(np.int64), table["words"].combine_chunks())


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _sent(places: int):
    """What a block sends out: a row for each range of keys."""
    def run(table: pa.Table) -> pa.Table:
        _, terms = _terms(table)
        place = (terms.keys >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)
        cuts = np.searchsorted(place, np.arange(places + 1, dtype=np.uint64))
        held = np.bincount(terms.term, minlength=len(terms.keys)).astype(np.int32)
        return pa.table({"block": pa.array([table["block"][0].as_py()] * places, pa.int32()), "place": pa.array(range(places), pa.int32()),
                         "keys": _lists(cuts, terms.keys.view(np.int64)), "checks": _lists(cuts, terms.checks.view(np.int32)),
                         "held": _lists(cuts, held)})
    return run


def _added_up(table: pa.Table) -> pa.Table:
    """The documents of all blocks that hold each key, in the order of the keys."""
    table = table.combine_chunks()
    keys, checks, held = (pc.list_flatten(table[c]).to_numpy() for c in ("keys", "checks", "held"))
    order = np.lexsort((checks, keys))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)
    df = np.empty(len(order), np.int64)
    if len(order):
        df[order] = np.add.reduceat(held[order].astype(np.int64), np.flatnonzero(new))[np.cumsum(new) - 1]
    cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(table["keys"]).to_numpy())])
    return pa.table({"block": table["block"], "place": table["place"], "df": _lists(cuts, df)})


def _weighed(n_docs: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, terms = _terms(table)
        df = pc.list_flatten(answers.sort_by("place")["df"]).to_numpy()
        idf = (np.log((1 + n_docs) / (1 + df)) + 1)[terms.term]
        weight = terms.tf * idf
        norm = np.sqrt(np.bincount(terms.doc, weight * weight, minlength=len(ids)))
        out = pa.table({"id": ids.take(pa.array(terms.doc)), "term": terms.names.take(pa.array(terms.term)),
                        "tf": terms.tf, "idf": idf, "weight": weight / norm[terms.doc]})
        # in parts, so that the receiving side never holds a block's rows at once
        return pa.Table.from_batches(out.filter(pc.field("id").is_valid()).to_batches(max_chunksize=50_000), out.schema)
    return run


def term_weights(words: DataFrame, id_col: str, words_col: str, n_docs: int, chars: int) -> DataFrame:
    """Smoothed TF-IDF of the words and word pairs in ``words_col`` (one space
    between words), scaled to unit length for each ``id_col``.

    ``chars``, the length of all texts together, sets the number of blocks.
    """
    blocks = chars // BLOCK_CHARS + 1
    kind = words.schema[id_col].dataType.simpleString()
    dealt = words.select(F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"), F.col(id_col).alias("id"),
                         F.col(words_col).alias("words")).where("words != ''")
    by_block = dealt.groupBy("block")
    answers = (by_block.applyInArrow(_sent(blocks // 4 + 1), KEYS)
               .groupBy("place").applyInArrow(_added_up, "block int, place int, df array<bigint>"))
    found = by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _weighed(n_docs), f"id {kind}, term string, tf bigint, idf double, weight double")
    return found.withColumnRenamed("id", id_col)
