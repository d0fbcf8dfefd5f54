"""Mixing sources to target weights.

Every document gets a pseudo-random key from a hash. Taking a source's
documents in the order of their keys until a budget of words is reached is a
random draw that any task can repeat: the draw is described by one key per
source, where it ends. That key is found with prefix sums in two levels, over
equal ranges of keys and then over the documents of the one range in which the
budget is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import staged, whole_text, word_count
from ledgerlens.sources.tables import bounded

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Keys have 63 bits; the upper ones number the ranges of the prefix sums.
RANGE_BITS = 12


def shuffle_key(seed: int = 0) -> Column:
    """A pseudo-random number from 0 to 2^63 - 1 for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1)


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Split the total size among the sources by weight.

    Args:
        sizes: ``source`` and ``source_size``, one row per source.
        weights: given to the sources in code point order, NULL last, again
            and again.
        max_repeats: a target stops at this many times the source's size;
            what is left over goes to the other sources by weight.

    Returns:
        ``source``, ``source_size`` and ``target``.

    Ordered by the size per weight, the sources that reach their limit come
    first, so running sums tell who does and what share is left for the rest.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    limits = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_repeats)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(everything) - before) / rest
    shared = limits.withColumn("share", share)
    open_share = F.when(F.col("share") * F.col("weight") < F.col("most"), F.col("share"))
    level = F.max(open_share).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most").cast("double")))
    return shared.select("source", "source_size", target.alias("target"))


def mixing_plan(sized: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often each source is taken whole, and up to which key once more.

    Args:
        sized: ``source``, ``size`` and ``key`` of every document.

    Returns:
        ``source``, ``source_size``, ``target``, ``repeats`` and ``last_key``
        (-1 where nothing more is taken). The document at the cut is taken if
        that brings the source nearer to its target.
    """
    part = F.shiftright("key", 63 - RANGE_BITS)
    ranges = staged(sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size")), "mix-ranges")
    totals = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (source_targets(totals, weights, max_repeats)
               .withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0).cast("int"))
               .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")))
    targets = staged(targets, "mix-targets")

    def of(frame: DataFrame, other: DataFrame) -> Column:
        return frame["source"].eqNullSafe(other["source"])

    upto = F.sum("size").over(Window.partitionBy("source").orderBy("part"))
    running = ranges.withColumn("before", upto - F.col("size"))
    cut = (running.join(bounded(targets), of(running, targets))
           .where("budget > before and budget <= before + size")
           .select(running["source"], "part", "before", "budget"))
    cut = staged(cut, "mix-cuts")
    small = bounded(cut)
    inside = (sized.join(small, of(sized, cut) & (part == cut["part"]))
              .select(sized["source"], "key", "size", "before", "budget"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    ends = (inside.groupBy("source", "key", "before", "budget").agg(F.sum("size").alias("size"))
            .withColumn("upto", upto)
            # taken if its middle lies within the budget
            .groupBy("source", F.col("before")).agg(
                F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("budget"), F.col("key"))).alias("inside"),
                F.min("key").alias("first"))
            # none fits: everything before this range, whose keys are all smaller
            .select("source", F.coalesce("inside", F.col("first") - 1).alias("last_key")))
    return targets.join(ends, of(targets, ends), "left").select(
        targets["source"], "source_size", "target", "repeats", F.coalesce("last_key", F.lit(-1)).alias("last_key"))


def times_taken() -> Column:
    return F.col("repeats") + (F.col("key") <= F.col("last_key")).cast("int")


def mix_decisions(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of every document.

    Returns one row per input row: ``doc_id``, ``size`` (words; 0 for a NULL
    text), ``source_size``, ``target`` (of its source) and ``taken`` (words,
    repeats counted). NULL is a source of its own. Rows that are equal in id
    and text are taken equally often.
    """
    sized = staged(docs.select("doc_id", "source", word_count(whole_text()).alias("size"),
                               shuffle_key(seed).alias("key")), "mix-sizes")
    plan = staged(mixing_plan(sized), "mix-plan")
    return (sized.join(bounded(plan), sized["source"].eqNullSafe(plan["source"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken")))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    Returns the columns of ``docs``. A document of a source without words is
    not taken, as its target is 0.
    """
    whole = docs.select(F.struct(*docs.columns).alias("row"), "source", "doc_id", "text")
    keyed = whole.select("row", "source", shuffle_key(seed).alias("key"), word_count(whole_text()).alias("size"))
    plan = staged(mixing_plan(keyed.select("source", "key", "size")), "mix-plan")
    return (keyed.join(bounded(plan), keyed["source"].eqNullSafe(plan["source"]))
            .where(times_taken() > 0)
            .select(F.explode(F.array_repeat("row", times_taken())).alias("row")).select("row.*"))
