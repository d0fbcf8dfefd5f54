"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A shorter word is cut into two disjoint chunks; one edit leaves at
least one of them whole. The other word has a gram at every position, and an
edit shifts the chunk by one place at most. So near words meet in a join of
chunks and grams, and only such pairs are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import staged, text_batches

LETTER = "[A-Za-zÀ-ÿ]"
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
# Words must have this many letters and occurrences.
SHORTEST, RAREST = 5, 3
# A word replaces a near one that is at most this share as frequent.
RATIO = 2
# Different words that a task counts before it hands them on.
WORDS_HELD = 500_000


def word_counts(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, A-Z in lower case.

    Words are runs of Latin letters. Those with fewer letters than
    ``shortest`` or fewer occurrences than ``rarest`` are left out. NULL and
    empty texts have no words. Tasks add up their own texts first.
    """
    runs = re.compile(f"{LETTER}{{{shortest},}}")

    def handed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                counts.update(runs.findall((text or b"").translate(FOLD).decode(errors="replace")))
                if len(counts) > WORDS_HELD:
                    yield handed_on(counts)
                    counts.clear()
        yield handed_on(counts)

    return (text_batches(docs).select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest))


def _ends(length: Column, part: int) -> tuple[Column, Column]:
    """Where a quarter of a word begins and ends: half of its first or second half."""
    half = F.floor(length / 2)
    first, last = (F.lit(0), half) if part < 2 else (half, length)
    middle = first + F.floor((last - first) / 2)
    return (first, middle) if part % 2 == 0 else (middle, last)


def _around(length: Column, part: int, more: int) -> Column:
    """What is left of a word without one quarter, as a key for the join.

    The key belongs to words of ``length`` letters. ``more`` is 1 for a word
    with one letter more than that: the letter lies in the missing quarter, so
    the chunks behind it are one place further on.
    """
    first, last = _ends(length, part)
    chunks = F.concat_ws(" ", F.substring("word", F.lit(1), first.cast("int")),
                         F.substring("word", (last + 1 + more).cast("int"), F.length("word")))
    return F.struct(length.alias("length"), F.lit(part).alias("part"), chunks.alias("chunks"))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of different words that one edit turns into each other, as ``a`` and ``b``.

    ``words`` holds every word once. Each pair comes once; ``a`` is not the
    longer word.

    The chunks are the halves of the shorter word. Where one half stays whole,
    the other differs by one edit too, so it is cut in two again in the same
    way. Short words have few different halves, and would otherwise meet too
    many others.

    Every word takes part with several chunks and grams, which Spark's size
    estimates do not count. So this join and those below are merge joins: none
    of them sends a table of words through Spark's driver.
    """
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.explode(F.array(*(_around(size, part, 0) for part in range(4)))).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.explode(F.array(
        *(_around(size - more, part, more) for more in (0, 1) for part in range(4)))).alias("key"))
    met = chunks.select("a", "key.*").join(grams.select("b", "key.*").hint("merge"), ["length", "part", "chunks"])
    return (met.where((F.length("b") > F.col("length")) | (F.col("a") < F.col("b")))
            .where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct())


def spelling_forms(words: DataFrame, ratio: float = RATIO) -> DataFrame:
    """The usual spelling of every word.

    Args:
        words: ``word`` and ``n``, every word once.
        ratio: a near word is the usual form if it is this many times as frequent.

    Returns:
        ``word``, ``n``, ``n_near`` (number of near words), ``form`` (the most
        frequent near word, ties to the first in code-point order, if it is
        frequent enough, else NULL), ``form_n`` and ``root`` (the last of the
        forms from ``word`` on). An empty table gives no rows.
    """
    words = staged(words.select("word", "n"), "words")
    pairs = near_pairs(words.select("word"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")).hint("merge"), "b")
            .groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "b")).alias("top")))
    usual = -F.col("top.less") >= ratio * F.col("n")
    found = staged(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("top.b")).alias("form"), F.when(usual, -F.col("top.less")).alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return (found.join(roots.hint("merge"), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))


def last_forms(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` links to their end, twice as far each time.

    Forms get more frequent with every step, so there is no way back.
    """
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = staged(steps.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not steps.where("moved").limit(1).count():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
