"""Removal of repeated runs of lines.

A run of lines with at least ``RUN_WORDS`` words that occurs earlier in the
corpus is found for certain. Hashes of short stretches of lines are winnowed:
of all stretches that start within a window, only the one with the smallest
hash becomes a fingerprint. Equal windows choose equal stretches, so two equal
runs always share a fingerprint. Every fingerprint is compared with its first
occurrence only, and the match is extended in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import staged, whole_text, word_count

# Words of a stretch; no shorter run is removed.
STRETCH_WORDS = 25
# A repeated run of this many words is always found.
RUN_WORDS = 50


def document_key() -> Column:
    return F.xxhash64("doc_id", whole_text())


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``doc`` (a key from id and text) and ``lines``: hash, words
    and place of every line that has a word. Equal rows are reduced to one."""
    lines = F.transform(F.split(whole_text(), "\n"), lambda line, place: F.struct(
        F.xxhash64(line).alias("hash"), word_count(line).cast("int").alias("words"), place.alias("place")))
    parsed = docs.select("doc_id", document_key().alias("doc"), lines.alias("lines"))
    return (parsed.select("doc_id", "doc", F.filter("lines", lambda line: line["words"] > 0).alias("lines"))
            .where(F.size("lines") > 0).dropDuplicates(["doc"]))


def fingerprints(lines: DataFrame) -> DataFrame:
    """Winnowed stretches: ``doc_id``, ``doc``, ``nth`` (first line), ``key`` and
    ``back``, the lines back to the last stretch with this key in the same text.

    A fingerprint has up to three keys: the stretch itself, and the stretch
    with what follows and with what precedes it. The wider ones lead to an
    earlier run that agrees for longer than the first occurrence of the
    stretch alone.
    """
    each = lines.select("doc_id", "doc", F.posexplode("lines").alias("nth", "line")).select(
        "doc_id", "doc", "nth", "line.hash", "line.words")
    so_far = F.sum("words").over(Window.partitionBy("doc").orderBy("nth"))
    placed = each.withColumn("at", so_far - F.col("words"))
    by_words = Window.partitionBy("doc").orderBy("at")

    def stretch(first: int, last: int) -> Column:
        return F.xxhash64(F.lit(last - first), F.collect_list("hash").over(by_words.rangeBetween(first, last)))

    def words(last: int) -> Column:
        return F.sum("words").over(by_words.rangeBetween(0, last))

    short, whole = STRETCH_WORDS - 1, RUN_WORDS - 1
    hashed = placed.select(
        "doc_id", "doc", "nth", "at", words(whole).alias("ahead"),
        F.when(words(short) >= STRETCH_WORDS, F.struct(
            stretch(0, short).alias("key"), "nth", stretch(0, whole).alias("after"),
            stretch(-STRETCH_WORDS, short).alias("around"))).alias("stretch"))
    least = F.min("stretch").over(by_words.rangeBetween(0, RUN_WORDS - STRETCH_WORDS))
    chosen = hashed.select("doc_id", "doc", "ahead", least.alias("s")).where(F.col("ahead") >= RUN_WORDS)
    keyed = (chosen.select("doc_id", "doc", "s").distinct()
             .select("doc_id", "doc", F.col("s.nth").alias("nth"),
                     F.explode(F.array("s.key", "s.after", "s.around")).alias("key")))
    before = F.lag("nth").over(Window.partitionBy("doc", "key").orderBy("nth"))
    return keyed.withColumn("back", F.nullif(F.col("nth") - before, F.lit(0)))


def _equal_runs(shift: Column) -> Column:
    """Runs in which the lines of ``own`` equal those of ``other``, ``shift`` lines back."""
    start = F.greatest(shift, F.lit(0))
    size = F.least(F.size("own") - start, F.size("other") - start + shift)
    same = F.zip_with(F.slice("own.hash", start + 1, size), F.slice("other.hash", start - shift + 1, size),
                      lambda a, b: a == b)
    breaks = F.array_compact(F.transform(same, lambda equal, place: F.when(~equal, place)))
    return F.zip_with(F.concat(F.array(F.lit(-1)), breaks), F.concat(breaks, F.array(size)),
                      lambda a, b: F.struct((a + 1 + start).alias("first"), (b + start).alias("end")))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs of lines that occur earlier in the corpus.

    Documents are ordered by ``doc_id``, then by a hash of the text. Returns
    ``doc`` and ``runs``, an array of the first and last line number of each
    run and its words, for documents that have any.
    """
    lines = staged(lines_of(docs), "line-hashes")
    keyed = staged(fingerprints(lines), "line-fingerprints")
    place = F.struct("doc_id", "doc", "nth")
    first = keyed.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    # a stretch that its own text repeats is compared with the one before it, so
    # lines that recur at equal distances are compared once and not from every place
    within = keyed.where("back is not null").select("doc", F.col("doc").alias("source"), F.col("back").alias("shift"))
    pairs = (keyed.where("back is null").join(first, "key").where(place > F.col("first"))
             .select("doc", F.col("first.doc").alias("source"), (F.col("nth") - F.col("first.nth")).alias("shift"))
             .unionByName(within).distinct())
    both = (pairs.join(lines.select("doc", F.col("lines").alias("own")), "doc")
            .join(lines.select(F.col("doc").alias("source"), F.col("lines").alias("other")), "source"))
    runs = both.select("doc", "own", F.explode(_equal_runs(F.col("shift"))).alias("run")).where("run.end > run.first")
    counted = runs.select(
        "doc", F.element_at("own.place", F.col("run.first") + 1).alias("first"),
        F.element_at("own.place", F.col("run.end")).alias("last"),
        F.aggregate(F.slice("own.words", F.col("run.first") + 1, F.col("run.end") - F.col("run.first")),
                    F.lit(0), lambda total, words: total + words).alias("words"))
    return (counted.where(F.col("words") >= STRETCH_WORDS).groupBy("doc")
            .agg(F.sort_array(F.collect_set(F.struct("first", "last", "words"))).alias("runs")))


def without_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` without the runs of lines that occur earlier in the corpus.

    All rows and columns are kept and ``removed_lines`` is added (or
    replaced). The first occurrence of a run stays. A text of which nothing is
    left becomes empty; texts without a repeated run, and NULL, stay as they
    are. Rows that are equal in id and text count as one document and are
    treated alike.
    """
    runs = repeated_runs(docs)
    kept = F.filter(F.split("row.text", "\n"), lambda line, place: ~F.exists(
        "runs", lambda run: (run["first"] <= place) & (place <= run["last"])))
    rows = docs.select(document_key().alias("doc"), F.struct(*docs.columns).alias("row"))
    cut = rows.join(runs, "doc", "left").select("row", F.when(F.col("runs").isNotNull(), kept).alias("kept"))
    lines = F.size(F.split("row.text", "\n"))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(lines - F.size("kept"))
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c)
               for c in docs.columns if c != "removed_lines"]
    return cut.select(*columns, removed.alias("removed_lines"))
