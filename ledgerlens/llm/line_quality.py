"""Document quality from a conditional random field over lines.

Every line is good or bad. A linear-chain model scores a line by its own
features and those of the lines beside it, and by the label of the line
before. Forward-backward sums give each line's probability of being good;
their mean, weighted by the lengths of the lines, is the quality of the
document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import text_batches

# Labelled documents that the model is fitted on, and neighbouring lines of each, at most.
TRAINING_DOCS = 3000
TRAINING_LINES = 200
FOLDS = 5
STEPS = 300
# Bytes that count as symbols, and as the end of a sentence.
SYMBOLS = b"#*$%&|<>{}[]\\^~=_@"
LETTERS = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalpha())
KEEP = {name: bytes(b for b in range(256) if b not in chars) for name, chars in
        (("symbols", SYMBOLS), ("capitals", bytes(range(65, 91))), ("letters", LETTERS), ("digits", b"0123456789"),
         ("marks", b"!?"))}


def line_features(line: bytes, seen: bool) -> list[float]:
    """Numbers that describe one line on its own."""
    words = line.split()
    n, size = len(words), max(len(line), 1)
    count = {name: len(line.translate(None, rest)) for name, rest in KEEP.items()}
    return [
        1.0, np.log1p(n), min(size / max(n, 1), 40) / 10, count["symbols"] / max(n, 1), count["capitals"] / size,
        count["letters"] / size, count["digits"] / size, count["marks"] / max(n, 1), len(set(words)) / max(n, 1),
        sum(map(bytes.__eq__, words, words[1:])) / max(n, 1), float(seen), float(line.endswith((b".", b"?", b"!", b'"')))]


FEATURES = len(line_features(b"", False))


def document_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines that have words.

    Each row holds the features of the line and of its two neighbours, which
    are 0 beyond the ends. A text without words has one line of length 1.
    """
    lines = [line for line in (text or b"").split(b"\n") if line.strip()] or [b""]
    seen: set[bytes] = set()
    own = np.zeros((len(lines) + 2, FEATURES))
    for n, line in enumerate(lines, 1):
        own[n] = line_features(line, line in seen)
        seen.add(line)
    return np.hstack([own[1:-1], own[:-2], own[2:]]), np.array([max(len(line), 1) for line in lines], float)


class LineChain:
    """The model: weights of the features and of neighbouring label pairs."""

    def __init__(self, weights: np.ndarray | None = None, pairs: np.ndarray | None = None):
        self.weights = np.zeros(3 * FEATURES) if weights is None else weights
        self.pairs = np.zeros((2, 2)) if pairs is None else pairs

    def marginals(self, features: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of labels and of label pairs for many documents.

        Args:
            features: the lines of all documents, one after another.
            ends: where each document ends.

        Returns:
            The probability of a good line, and for each line that of the
            four label pairs with the line before (0 at the first line).
        """
        lines = len(features)
        starts = np.concatenate([[0], ends[:-1]])
        local = np.exp(np.stack([np.zeros(lines), np.clip(features @ self.weights, -30, 30)], axis=1))
        step = np.exp(self.pairs)
        # documents from long to short: those that have an n-th line come first
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        forward, backward = np.empty((lines, 2)), np.ones((lines, 2))
        alive = np.searchsorted(-sizes, -np.arange(sizes[0]), "left") if len(sizes) else []
        for n, k in enumerate(alive):
            at = starts[:k] + n
            forward[at] = local[at] * (forward[at - 1] @ step if n else 1)
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        for n in range(len(alive) - 2, -1, -1):
            at = starts[:alive[n + 1]] + n
            backward[at] = (backward[at + 1] * local[at + 1]) @ step.T
            backward[at] /= backward[at].sum(axis=1, keepdims=True)
        good = forward * backward
        good /= good.sum(axis=1, keepdims=True)
        pairs = np.zeros((lines, 2, 2))
        inner = np.ones(lines, bool)
        inner[starts] = False
        inner = np.flatnonzero(inner)
        pairs[inner] = forward[inner - 1, :, None] * step * (local[inner] * backward[inner])[:, None, :]
        pairs[inner] /= pairs[inner].sum(axis=(1, 2), keepdims=True)
        return good[:, 1], pairs

    def fit(self, features: np.ndarray, ends: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> LineChain:
        """Raise the likelihood of the labels of all lines, with a penalty on
        large weights, by gradient steps of adaptive size."""
        inner = np.ones(len(features), bool)
        inner[np.concatenate([[0], ends[:-1]])] = False
        inner = np.flatnonzero(inner)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
        theta = np.concatenate([self.weights, self.pairs.ravel()])
        mean, spread = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            good, pairs = self.marginals(features, ends)
            slope = np.concatenate([features.T @ (labels - good), (seen - pairs.sum(axis=0)).ravel()]) / len(features)
            slope -= 1e-4 * theta
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
            self.weights, self.pairs = theta[:-4], theta[-4:].reshape(2, 2)
        return self

    def quality(self, texts: list[bytes | None]) -> np.ndarray:
        """Share of each text that is good: its lines' probabilities, weighted by length."""
        described = [document_features(text) for text in texts]
        if not described:
            return np.zeros(0)
        ends = np.cumsum([len(f) for f, _ in described])
        good, _ = self.marginals(np.concatenate([f for f, _ in described]), ends)
        lengths, starts = np.concatenate([size for _, size in described]), np.concatenate([[0], ends[:-1]])
        return np.clip(np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts), 0, 1)


def fold_of(doc_id: Column) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; 0 is held out."""
    return F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(FOLDS))


def trained(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCS) -> LineChain:
    """Fit the model on labelled documents outside fold 0.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad; rows
            without a label are left out.
        sample: number of documents at most, taken in the order of a hash of
            their ids. Without any, every document scores 0.5. Of several
            texts under one id, the first in code-point order counts.

    Lines start with the label of their document. Lines of bad documents that
    a first model finds good are then relabelled, and the model is fitted
    again, because junk often stands between ordinary lines.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").where(fold_of(F.col("doc_id")) != 0)
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, quality in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                     batch.column("quality").to_pylist(), strict=True):
                features = document_features(text)[0].astype(np.float32)
                start = zlib.crc32(text or b"") % max(len(features) - TRAINING_LINES + 1, 1)
                features = features[start:start + TRAINING_LINES]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([features.tobytes()], pa.binary()), pa.array([quality], pa.int32())], ["lines", "quality"])

    rows = (text_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", F.col("quality").cast("int").alias("quality")).agg(F.min("text").alias("text"))
            .mapInArrow(run, "lines binary, quality int").orderBy("quality", "lines").collect())
    if not rows:
        return LineChain()
    parts = [np.frombuffer(row["lines"], np.float32).reshape(-1, 3 * FEATURES) for row in rows]
    features, ends = np.concatenate(parts).astype(float), np.cumsum([len(p) for p in parts])
    labels_ = np.repeat([row["quality"] for row in rows], [len(p) for p in parts])
    first, _ = LineChain().fit(features, ends, labels_).marginals(features, ends)
    return LineChain().fit(features, ends, np.where(first > 0.5, 1, labels_))


def quality_scores(docs: DataFrame, model: LineChain) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; only the text is read.

    NULL, empty and blank texts are scored as one empty line.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.slice(start, 1000)
                scores = model.quality(some.column("text").cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_batches(docs).select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
