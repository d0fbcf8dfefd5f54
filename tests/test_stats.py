"""Statistical operators against worked values, published critical values
and brute-force NumPy computations on small tables built here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import dist


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_tail_probabilities_match_critical_values(spark):
    r = one(spark.range(1).select(
        dist.t_two_sided(F.lit(2.228139), F.lit(10)).alias("t"),
        dist.chi2_upper(F.lit(3.841459), F.lit(1)).alias("c"),
        dist.normal_two_sided(F.lit(1.959964)).alias("z"),
        dist.f_upper(F.lit(4.964603), F.lit(1), F.lit(10)).alias("f"),
        dist.t_quantile(0.975, F.lit(10)).alias("q")))
    for v in (r.t, r.c, r.z, r.f):
        assert v == pytest.approx(0.05, abs=1e-6)
    assert r.q == pytest.approx(2.228139, abs=1e-6)


def test_tails_are_null_for_null_input(spark):
    r = one(spark.range(1).select(dist.t_two_sided(F.lit(None).cast("double"), F.lit(3)).alias("p")))
    assert r.p is None


def _groups(spark, treated, control):
    rows = [(True, float(v)) for v in treated] + [(False, float(v)) for v in control]
    return spark.createDataFrame(rows, "g boolean, v double")


def _rank_sum_brute(a, b):
    pooled = sorted(a + b)
    ranks = {}
    for v in set(pooled):
        first = pooled.index(v) + 1
        last = len(pooled) - pooled[::-1].index(v)
        ranks[v] = (first + last) / 2
    u = sum(ranks[v] for v in a) - len(a) * (len(a) + 1) / 2
    n1, n2, n = len(a), len(b), len(a) + len(b)
    ties = sum(pooled.count(v) ** 3 - pooled.count(v) for v in set(pooled))
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    c = u - n1 * n2 / 2
    z = (c - 0.5 * np.sign(c)) / sigma
    return u, z


def _chi2_brute(table, yates):
    t = np.array(table, dtype=float)
    e = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
    d = np.abs(t - e)
    if yates:
        d = np.maximum(d - 0.5, 0)
    return float((d * d / e).sum())
