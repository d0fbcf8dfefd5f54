"""Token counts under a unigram language model.

A word is split into the vocabulary pieces with the highest total score. The
best score of a prefix does not depend on what follows, so the distinct words
of many documents are sorted into a trie and every shared prefix is scored
once. The count at the end of each word is kept and added up per document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.common import text_batches

# Stands for the space before a word.
WORD_START = "▁"
# How much worse than the worst piece an unknown character is.
UNKNOWN_PENALTY = 10.0
# Longer words are scored one by one.
TRIE_LENGTH = 64
# Different words that a task counts before it hands them on.
WORDS_HELD = 500_000
TRIE_WORDS = 20_000
CACHED_WORDS = 1_500_000
DOCS_AT_ONCE = 2000
BASE = np.uint64(0x9E3779B97F4A7C15)


def learned_scores(docs: DataFrame, model_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece vocabulary.

    Args:
        docs: the texts to learn from, all of them; only ``text`` is read.
        model_file: the vocabulary. Control, unknown and byte pieces are left out.

    The model splits every word of the texts. How often each piece occurs in
    them, and once more, gives its probability. Equal words are counted first
    and split once. Only one number a piece reaches Spark's driver.
    """
    with open(model_file, "rb") as file:
        proto = file.read()
    model = SentencePieceProcessor(model_proto=proto)

    def handed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(text.split())
                if len(counts) > WORDS_HELD:
                    yield handed_on(counts)
                    counts.clear()
        yield handed_on(counts)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = SentencePieceProcessor(model_proto=proto)
        counts = np.zeros(splitter.get_piece_size(), np.int64)
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                for piece in splitter.encode(word):
                    counts[piece] += n
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["piece", "n"])

    words = (text_batches(docs.where("text is not null").select("text")).mapInArrow(tally, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")))
    found = dict(words.mapInArrow(split, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect())
    usual = [n for n in range(model.get_piece_size())
             if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))]
    total = sum(found.get(n, 0) + 1 for n in usual)
    return {model.id_to_piece(n): float(np.log((found.get(n, 0) + 1) / total)) for n in usual}


class PrefixScorer:
    """Counts the pieces of words. Unknown characters take one token per byte."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.longest = max(map(len, scores), default=1)
        self.powers = np.cumprod(np.array([1] + [BASE] * self.longest, np.uint64))
        self.tables = []
        for size in range(1, self.longest + 1):
            pieces = [p for p in scores if len(p) == size]
            hashes = np.zeros(len(pieces), np.uint64)
            for place in range(size):
                hashes = hashes * BASE + np.array([ord(p[place]) for p in pieces], np.uint64)
            order = np.argsort(hashes)
            self.tables.append((hashes[order], np.array([scores[pieces[n]] for n in order])))
        self.known: dict[bytes, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word, by the plain forward recursion."""
        best, counts = [0.0], [0]
        for end in range(1, len(word) + 1):
            score, count = -np.inf, 0
            if word[end - 1] not in self.scores:
                score, count = best[-1] + self.unknown, counts[-1] + len(word[end - 1].encode())
            for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
                option = best[start] + self.scores.get(word[start:end], -np.inf)
                if option > score:
                    score, count = option, counts[start] + 1
            best.append(score)
            counts.append(count)
        return counts[-1]

    def count_trie(self, words: list[str]) -> np.ndarray:
        """Pieces of distinct words in sorted order.

        Row by row, the words are the branches of a trie: a row's nodes up to
        the prefix that it shares with the row above belong to rows above.
        Nodes of one depth are scored together.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max())
        chars = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
        differs = chars[1:] != chars[:-1]
        shared = np.concatenate([[0], np.where(differs.any(axis=1), differs.argmax(axis=1), width)])
        hashes = np.zeros((len(words), width + 1), np.uint64)
        best, counts = np.zeros((len(words), width + 1)), np.zeros((len(words), width + 1), np.int64)
        for depth in range(1, width + 1):
            hashes[:, depth] = hashes[:, depth - 1] * BASE + chars[:, depth - 1]
            own = shared < depth
            rows = np.flatnonzero(own & (sizes >= depth))
            score, count = np.full(len(rows), -np.inf), np.zeros(len(rows), np.int64)
            for size in range(1, min(depth, self.longest) + 1):
                keys, values = self.tables[size - 1]
                before = depth - size
                piece = hashes[rows, depth] - hashes[rows, before] * self.powers[size]
                at = np.minimum(np.searchsorted(keys, piece), max(len(keys) - 1, 0))
                found = keys[at] == piece if len(keys) else np.zeros(len(rows), bool)
                if size == 1:
                    lost = rows[~found]
                    code = chars[lost, depth - 1]
                    score[~found] = best[lost, before] + self.unknown
                    count[~found] = counts[lost, before] + 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                option = np.full(len(rows), -np.inf)
                option[found] = best[rows[found], before] + values[at[found]]
                better = option > score
                score[better], count[better] = option[better], counts[rows[better], before] + 1
            best[rows, depth], counts[rows, depth] = score, count
            # shared nodes take over what the row above has
            owner = np.maximum.accumulate(np.where(own, np.arange(len(words)), 0))
            best[:, depth], counts[:, depth] = best[owner, depth], counts[owner, depth]
        return counts[np.arange(len(words)), sizes]

    def learn(self, words: Iterable[bytes]) -> None:
        new = {w for w in words if w not in self.known}
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, set(words)
        texts = sorted((WORD_START + w.decode(), w) for w in new)
        short = [t for t in texts if len(t[0]) <= TRIE_LENGTH]
        for start in range(0, len(short), TRIE_WORDS):
            part = short[start:start + TRIE_WORDS]
            self.known.update(zip((w for _, w in part), self.count_trie([t for t, _ in part]).tolist(), strict=True))
        self.known.update((w, self.count_word(t)) for t, w in texts if len(t) > TRIE_LENGTH)

    def count(self, texts: list[bytes | None]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [(text or b"").split() for text in texts]
        self.learn({w for words in split for w in words})
        return [(len(words), sum(map(self.known.__getitem__, words))) for words in split]


@lru_cache(maxsize=1)
def _scorer(pieces: tuple[tuple[str, float], ...]) -> PrefixScorer:
    """One scorer per Python worker, kept from task to task."""
    return PrefixScorer(dict(pieces))


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Count the tokens of every text.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        scores: log-probability of each vocabulary piece.

    Returns:
        One row per input row: ``doc_id``, ``n_words`` and ``n_tokens``. NULL,
        empty and blank texts have none; repeated rows get equal counts.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(tuple(scores.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(pieces.value)
        for batch in batches:
            for start in range(0, len(batch), DOCS_AT_ONCE):
                some = batch.slice(start, DOCS_AT_ONCE)
                counts = np.array(scorer.count(some.column("text").cast(pa.binary()).to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                    ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_batches(docs).select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, n_tokens bigint")
