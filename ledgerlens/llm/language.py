"""Language identification with string kernels.

Two texts are alike if they share many short character sequences. The kernel
of two texts counts the sequences of one to four characters that are present
in both, divided by the geometric mean of their own numbers. A bounded sample
of labelled texts is compared with some of its members, the landmarks, and one
ridge regression per language on these values tells the language from the
rest. Other texts are then compared with the landmarks only, many at a time,
as products of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import text_batches

LENGTHS = 4
# Places that sequences are hashed to.
PLACE_BITS = 15
# Bounds of the fit: languages (the most frequent ones), labelled texts of each
# and landmarks among them.
LANGUAGES = 200
TEXTS = 400
LANDMARKS = 32
RIDGE = 1e-3
# Texts that are compared with the landmarks at once, and characters read at once.
ROWS = 64
PIECE = 1 << 20
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """The lower-case letter of every code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(len(table)):
        if chr(code).isalpha():
            low = chr(code).lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def mark_sequences(text: str | None, present: np.ndarray) -> bool:
    """Set the places of all sequences in ``text``; whether it has a letter.

    Everything between two words counts as one blank, and so do both ends.
    """
    text, found, tail = text or "", False, np.zeros(1, np.uint64)
    for start in range(0, len(text), PIECE):
        codes = letters()[np.frombuffer(text[start:start + PIECE].encode("utf-32-le", "replace"), np.uint32)]
        found |= bool(codes.any())
        codes = np.concatenate([tail, codes, np.zeros(int(start + PIECE >= len(text)), np.uint64)]).astype(np.uint64)
        codes = codes[(codes != 0) | (np.append(1, codes[:-1]) != 0)]
        mixed = np.zeros(len(codes), np.uint64)
        for n in range(min(LENGTHS, len(codes))):
            mixed = mixed[:len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(n + 1)
            present[mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PLACE_BITS)] = 1
        tail = codes[1 - LENGTHS:]
    return found


def kernel(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compare all texts of ``rows`` with all of ``others``; 1 for equal sets of places."""
    sizes = [np.sqrt(np.maximum(r.sum(axis=1), 1)) for r in (rows, others)]
    return rows @ others.T / sizes[0][:, None] / sizes[1]


class KernelModel:
    """Landmarks, and the weight of each for each language."""

    def __init__(self, languages: list[str], landmarks: np.ndarray, weights: np.ndarray):
        self.languages, self.landmarks, self.weights = languages, landmarks, weights

    @classmethod
    def fitted(cls, rows: np.ndarray, labels: list[str]) -> KernelModel:
        """Fit on ``rows`` of places and the language of each.

        The landmarks are the first rows of each language. Their kernel
        matrix gives every text coordinates in which the ridge regression of
        each language against all others has a closed form.
        """
        languages = sorted(set(labels))
        if not languages:
            return cls([], rows[:0], np.zeros((0, 0), np.float32))
        truth = np.array([[label == one for one in languages] for label in labels], float)
        chosen = (truth * np.cumsum(truth, axis=0)).max(axis=1) <= LANDMARKS
        landmarks = rows[chosen]
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
        strong = values > 1e-6 * values[-1]
        root = vectors[:, strong] / np.sqrt(values[strong])
        seen = kernel(rows, landmarks).astype(float) @ root
        balance = (truth / truth.sum(axis=0)).sum(axis=1, keepdims=True) / len(languages)
        inner = seen.T @ (balance * seen) + RIDGE * np.eye(seen.shape[1])
        return cls(languages, landmarks, (root @ np.linalg.solve(inner, seen.T @ (balance * truth))).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how far it is ahead, from 0 to 1."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = np.zeros((len(texts), 1 << PLACE_BITS), np.float32)
        found = np.array([mark_sequences(text, row) for text, row in zip(texts, rows, strict=True)], bool)
        values = kernel(rows, self.landmarks) @ self.weights
        names = [self.languages[n] if ok else UNKNOWN for n, ok in zip(values.argmax(axis=1), found, strict=True)]
        return names, np.where(found, np.clip(values.max(axis=1), 0, 1), 0).astype(float)


def trained(labelled: DataFrame, languages: int = LANGUAGES, texts: int = TEXTS) -> KernelModel:
    """Fit a model on some texts of each language.

    Args:
        labelled: ``text`` and ``lang``; rows without either are left out.
        languages: the most frequent languages are learned, this many at most.
        texts: texts of each language at most, in the order of a hash of the
            text. Texts that are equal count once each.

    Only the places of the chosen texts' sequences reach Spark's driver, four
    kilobytes a text. Without rows, the model knows no language.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    if not sizes:
        return KernelModel.fitted(np.zeros((0, 1 << PLACE_BITS), np.float32), [])
    # a threshold on the hash leaves about twice the rows that are needed, before any is moved
    share = F.create_map(*(F.lit(v) for row in sizes for v in (row["lang"], min(1.0, 2 * texts / row["count"]))))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    near = rows.withColumn("place", place).where(F.col("place") < share[F.col("lang")] * 1_000_003)
    first = (near.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("place", F.xxhash64("text", F.lit(1)))))
             .where(F.col("nth") <= texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, text in enumerate(batch.column("text").to_pylist()):
                bits = np.zeros(1 << PLACE_BITS, np.uint8)
                if mark_sequences(text, bits):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("lang").slice(n, 1), batch.column("nth").slice(n, 1),
                         pa.array([np.packbits(bits).tobytes()], pa.binary())], ["lang", "nth", "bits"])

    sample = text_batches(first).select("lang", "nth", "text").mapInArrow(run, "lang string, nth int, bits binary").collect()
    sample.sort(key=lambda row: (row["lang"], row["nth"]))
    bits = np.frombuffer(b"".join(row["bits"] for row in sample), np.uint8).reshape(len(sample), -1)
    return KernelModel.fitted(np.unpackbits(bits, axis=1).astype(np.float32), [row["lang"] for row in sample])


def with_language(docs: DataFrame, model: KernelModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    Only the text is read, and all of it. Texts without a letter, empty and
    NULL texts get ``und`` and the score 0; so does every text if the model
    was fitted without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                some = batch.slice(start, ROWS)
                names, scores = shared.value.predict(some.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_batches(docs).select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(folds))
