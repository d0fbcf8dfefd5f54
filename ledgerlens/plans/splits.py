"""Checkpoint split analysis for timed races (any table of cumulative
checkpoint times): group statistics, each participant's longest segment,
and pace consistency.

Segment arithmetic happens inside each row with array functions
(``zip_with``, ``aggregate``, ``array_max``), so the per-runner work needs no
shuffle; only the group statistics and the top-k selections aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import rnd
from ledgerlens.operators.frames import top_k
from ledgerlens.sources.tables import attach_row


def split_group_stats(df: DataFrame, by: str = "country", finish: str = "official",
                      half: str = "half", min_count: int = 10, k: int = 10) -> DataFrame:
    """Per group with at least ``min_count`` finishers: count, mean and best
    finish time, percent whose second half was faster than the first (a
    missing half split counts as not faster); the ``k`` fastest mean times.
    """
    second = F.col(finish) - F.col(half)
    negative = F.coalesce(second < F.col(half), F.lit(False))
    agg = (df.where(F.col(finish).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("runners"), F.avg(finish).alias("mean_time"),
        F.min(finish).alias("best_time"),
        (100.0 * F.avg(F.when(negative, 1.0).otherwise(0.0))).alias("__pct"))
        .where(F.col("runners") >= min_count))
    agg = agg.select(by, "runners", "mean_time", "best_time", rnd("__pct", 1).alias("pct_negative_split"))
    return top_k(agg, [F.asc("mean_time"), F.asc(by)], k)


def _times(df: DataFrame, key: str, checkpoints: list[str]) -> DataFrame:
    """``key`` and the checkpoint times as one array column ``__t``."""
    return df.select(key, F.array(*[F.col(c).cast("double") for c in checkpoints]).alias("__t"))


def _gaps(times: F.Column, n: int) -> F.Column:
    """Differences between consecutive elements of an ``n``-element array.

    The array is passed to ``zip_with`` as arguments (evaluated once), never
    indexed inside a lambda, which would re-evaluate it for every element.
    """
    return F.zip_with(F.slice(times, 1, n - 1), F.slice(times, 2, n - 1), lambda a, b: b - a)


def segments(checkpoints: list[str]) -> F.Column:
    """Array of (name, position, minutes) for each consecutive checkpoint pair
    of the ``__t`` time array."""
    names = F.array(*[F.lit(f"{a}-{b}") for a, b in zip(checkpoints[:-1], checkpoints[1:])])
    gaps = _gaps(F.col("__t"), len(checkpoints))
    return F.zip_with(names, gaps, lambda name, m: F.struct(name.alias("name"), m.alias("minutes")))


def split_worst_segment(df: DataFrame, key: str, checkpoints: list[str]) -> DataFrame:
    """Each runner's longest segment between consecutive checkpoints (the
    first wins a tie; segments with a missing end are skipped), flagged when
    it is the longest segment overall."""
    segs = _times(df, key, checkpoints).select(key, segments(checkpoints).alias("__s"))
    ranked = F.transform("__s", lambda s, i: F.when(s["minutes"].isNotNull(), F.struct(
        s["minutes"].alias("m"), (-i).alias("p"), s["name"].alias("name"))))
    rows = segs.select(key, F.array_max(ranked).alias("__w")).where(F.col("__w").isNotNull())
    rows = rows.select(key, F.col("__w.name").alias("worst_segment"),
                       F.col("__w.m").alias("worst_segment_minutes"))
    top = rows.agg(F.max("worst_segment_minutes").alias("__top"))
    return attach_row(rows, top).select(
        key, "worst_segment", "worst_segment_minutes",
        (F.col("worst_segment_minutes") == F.col("__top")).alias("is_longest_overall"))


def split_consistency(df: DataFrame, key: str, checkpoints: list[str], distances_km: list[float],
                      k: int = 5) -> DataFrame:
    """For runners with every checkpoint: sample deviation of pace (minutes
    per km) across segments, the first from the start; ``evenness_rank``
    marks the ``k`` most even runners."""
    n = len(checkpoints)
    complete = _times(df.where(F.greatest(*[F.col(c).isNull() for c in checkpoints]) == F.lit(False)),
                      key, checkpoints)
    dists = [0.0] + [float(d) for d in distances_km]
    span = F.array(*[F.lit(dists[i] - dists[i - 1]) for i in range(1, n + 1)])
    gaps = _gaps(F.concat(F.array(F.lit(0.0)), F.col("__t")), n + 1)
    paces = F.zip_with(gaps, span, lambda g, d: g / d)
    stats = F.aggregate(paces, F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("q")),
                        lambda acc, x: F.struct((acc["s"] + x).alias("s"), (acc["q"] + x * x).alias("q")))
    rows = complete.select(key, stats.alias("__m")).select(
        key, F.sqrt(F.greatest((F.col("__m.q") - F.col("__m.s") * F.col("__m.s") / n) / (n - 1), F.lit(0.0))
                    ).alias("pace_std"),
        (F.col("__m.s") / n).alias("mean_pace"))
    best = top_k(rows, [F.asc("pace_std"), F.asc(key)], k, "evenness_rank").select(key, "evenness_rank")
    return rows.join(F.broadcast(best), key, "left")
