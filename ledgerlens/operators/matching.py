"""Nearest-score matching without pairing every treated row with every control.

Scores are cut into up to ``buckets`` ranges that hold about equally many
distinct control scores, so crowded scores spread over many ranges. Within a bucket, each
treated row finds its nearest lower and upper control with two windows over
(bucket, score). A bucket with no control below or above inherits the
nearest control of the neighbouring non-empty buckets from a per-bucket
summary, which holds at most ``buckets`` rows and is broadcast. The result
equals a brute-force nearest search: the nearest control is either the
largest control score at or below the treated score or the smallest one at
or above it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_match(treated: DataFrame, controls: DataFrame, key: str, score: str,
                  buckets: int = 1024) -> DataFrame:
    """For each treated row, the control with the nearest ``score``.

    Controls may be reused; ties go to the smaller ``key``; rows without a
    score have no match. Returns
    ``key, treated_score, control_key, control_score, distance``.
    """
    # equal control scores: the smallest key represents them
    c = controls.groupBy(F.col(score).alias("s")).agg(F.min(key).alias("id"))
    t = treated.select(F.col(key).alias("id"), F.col(score).alias("s"))
    # at most ``buckets`` numbers; their precision moves the edges, not the matches
    edges = sorted(set(c.approxQuantile("s", [n / buckets for n in range(1, buckets)], 0.25 / buckets))) or [0.0]
    cut = Bucketizer(splits=[float("-inf"), *edges, float("inf")], inputCol="s", outputCol="b", handleInvalid="skip")
    allrows = cut.transform(c.withColumn("kind", F.lit(0)).unionByName(t.withColumn("kind", F.lit(1))))
    ctrl = F.when(F.col("kind") == 0, F.struct("s", "id"))
    below = Window.partitionBy("b").orderBy("s", "kind").rowsBetween(Window.unboundedPreceding, 0)
    above = Window.partitionBy("b").orderBy("s", F.desc("kind")).rowsBetween(0, Window.unboundedFollowing)
    marked = (allrows.withColumn("lo", F.last(ctrl, ignorenulls=True).over(below))
              .withColumn("hi", F.first(ctrl, ignorenulls=True).over(above))
              .where(F.col("kind") == 1))
    # per-bucket extremes of the controls, carried to the treated buckets of
    # strictly later (lower neighbour) or earlier (upper neighbour) rank; the
    # union holds at most two rows per bucket
    summ = allrows.where(F.col("kind") == 0).groupBy("b").agg(
        F.max(F.struct("s", "id")).alias("mx"), F.min(F.struct("s", "id")).alias("mn"))
    tb = marked.select("b").distinct()
    u = (summ.withColumn("k", F.lit(0))
         .unionByName(tb.withColumn("k", F.lit(1)), allowMissingColumns=True))
    cl = F.last("mx", ignorenulls=True).over(
        Window.orderBy("b", F.desc("k")).rowsBetween(Window.unboundedPreceding, 0))
    ch = F.first("mn", ignorenulls=True).over(
        Window.orderBy("b", "k").rowsBetween(0, Window.unboundedFollowing))
    carry = u.select("b", "k", cl.alias("cl"), ch.alias("ch")).where(F.col("k") == 1).drop("k")
    m = marked.join(F.broadcast(carry), "b", "left")
    lo = F.coalesce("lo", "cl")
    hi = F.coalesce("hi", "ch")
    m = m.withColumn("lo", lo).withColumn("hi", hi)
    dl = F.col("s") - F.col("lo.s")
    dh = F.col("hi.s") - F.col("s")
    pick_lo = (F.col("hi").isNull() | (dl < dh) | ((dl == dh) & (F.col("lo.id") <= F.col("hi.id"))))
    best = F.when(F.col("lo").isNull(), F.col("hi")).when(pick_lo, F.col("lo")).otherwise(F.col("hi"))
    return (m.withColumn("best", best).where(F.col("best").isNotNull())
            .select(F.col("id").alias(key), F.col("s").alias("treated_score"),
                    F.col("best.id").alias("control_key"), F.col("best.s").alias("control_score"),
                    F.abs(F.col("s") - F.col("best.s")).alias("distance")))
