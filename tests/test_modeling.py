"""Sampling, matching, propensity, bootstrap and clustering on tables built
here, checked against brute force and exact optima."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.matching import nearest_match
from ledgerlens.plans import modeling


@pytest.mark.parametrize("n,sizes,expected", [
    (10, [5, 5, 5], [4, 3, 3]), (10, [3, 10, 10], [3, 4, 3]), (6, [1, 1, 100], [1, 1, 4]),
    (0, [5, 5], [0, 0]), (10, [2, 100, 100], [2, 4, 4]), (5, [1, 1, 1], [1, 1, 1]), (7, [100, 100, 1], [3, 3, 1])])
def test_class_quotas(spark, n, sizes, expected):
    rows = [(f"c{i}", f"id{i}-{j}") for i, s in enumerate(sizes) for j in range(s)]
    df = spark.createDataFrame(rows, "label string, id string")
    got = {r.label: r.quota for r in modeling.class_quotas(df, "label", n).collect()}
    assert [got[f"c{i}"] for i in range(len(sizes))] == expected
    sample = modeling.balanced_sample(df, "label", "id", n)
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    assert [counts.get(f"c{i}", 0) for i in range(len(sizes))] == expected
    assert sample.select("id").distinct().count() == min(n, len(rows))


def test_nearly_equal_scores_still_find_their_nearest_match(spark):
    # one far score would leave all others in a single range of equal width
    controls = [(f"c{n:03}", 0.5 + n * 1e-9) for n in range(200)] + [("far", 1.0)]
    treated = [(f"t{n:03}", 0.5 + (n + 0.2) * 1e-9) for n in range(200)] + [("none", None)]
    c, t = (spark.createDataFrame(rows, "k string, s double") for rows in (controls, treated))
    found = {r.k: r.control_key for r in nearest_match(t, c, "k", "s", buckets=16).collect()}
    assert found == {f"t{n:03}": f"c{n:03}" for n in range(200)}


def test_nearest_match_equals_brute_force_with_ties(spark):
    rng = random.Random(5)
    controls = [(f"c{i:03d}", round(rng.random(), 2)) for i in range(80)]
    treated = [(f"t{i:03d}", round(rng.random(), 2)) for i in range(60)] + [("tlow", -0.5), ("thigh", 1.5)]
    c = spark.createDataFrame(controls, "k string, s double")
    t = spark.createDataFrame(treated, "k string, s double")
    got = {r.k: (r.control_key, r.distance) for r in nearest_match(t, c, "k", "s", buckets=16).collect()}
    for k, s in treated:
        best = min(controls, key=lambda x: (abs(x[1] - s), x[0]))
        assert got[k] == (best[0], pytest.approx(abs(best[1] - s))), k


def _logistic_optimum(x, y):
    """Newton's method on 1/2 |w|^2 + sum log-loss with an unpenalised intercept."""
    X = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        reg = np.r_[0.0, w[1:]]
        g = X.T @ (p - y) + reg
        h = X.T @ (X * (p * (1 - p))[:, None]) + np.diag(np.r_[0.0, np.ones(X.shape[1] - 1)])
        w -= np.linalg.solve(h, g)
    return 1 / (1 + np.exp(-X @ w))


def test_propensity_scores_reach_the_penalised_optimum(spark):
    rng = np.random.default_rng(4)
    n = 120
    feats = rng.normal(size=(n, 4)) * [60, 0.5, 12, 3] + [500, 3.5, 24, 20]
    y = (rng.random(n) < 1 / (1 + np.exp(-(feats[:, 0] - 500) / 60))).astype(float)
    rows = [(f"a{i}", bool(y[i]), *map(float, feats[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "agent_id string, is_treatment boolean, pre_aht double, pre_csat double, "
                                     "tenure_months double, weekly_volume double")
    got = {r.agent_id: r.propensity for r in modeling.propensity_scores(df).collect()}
    z = (feats - feats.mean(0)) / feats.std(0)
    want = _logistic_optimum(z, y)
    assert max(abs(got[f"a{i}"] - want[i]) for i in range(n)) < 1e-4


def test_bootstrap_interval_close_to_normal_approximation(spark):
    rng = np.random.default_rng(9)
    cells = {(True, False): rng.normal(400, 60, 300), (True, True): rng.normal(370, 60, 300),
             (False, False): rng.normal(410, 60, 300), (False, True): rng.normal(405, 60, 300)}
    rows = [(f"r{i}-{t}-{p}", t, p, float(v)) for (t, p), vs in cells.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "id string, t boolean, p boolean, v double")
    r = modeling.bootstrap_did(df, "t", "p", "v", reps=2000, seed=42).first()
    # rows dealt to other tasks draw the same
    more = modeling.bootstrap_did(df.repartition(7), "t", "p", "v", reps=2000, seed=42).first()
    assert more == r
    m = {k: v.mean() for k, v in cells.items()}
    did = (m[(True, True)] - m[(True, False)]) - (m[(False, True)] - m[(False, False)])
    se = math.sqrt(sum(v.var() / len(v) for v in cells.values()))
    assert r.did_estimate == pytest.approx(did, abs=1e-4)
    assert r.ci_low == pytest.approx(did - 1.96 * se, abs=0.1 * 1.96 * se)
    assert r.ci_high == pytest.approx(did + 1.96 * se, abs=0.1 * 1.96 * se)
    p = math.erfc(abs(did / se) / math.sqrt(2))
    assert r.p_value_centered == pytest.approx(p, abs=0.03)


def test_kmeans_recovers_planted_tiers(spark):
    rng = np.random.default_rng(3)
    centres = [(300, 4.6, 0.9, 900), (500, 4.0, 0.7, 500), (700, 3.4, 0.5, 300), (900, 2.8, 0.3, 100)]
    rows = []
    for ci, (a, c, f, v) in enumerate(centres):
        for j in range(10):
            rows.append((f"acct{ci}-{j}", a + rng.normal(0, 5), c + rng.normal(0, 0.02), f + rng.normal(0, 0.005),
                         int(v + rng.normal(0, 5)), ci))
    df = spark.createDataFrame(rows, "account_id string, avg_aht double, avg_csat double, fcr_rate double, "
                                     "call_volume bigint, planted int")
    out = modeling.segment_kmeans(df, ["avg_aht", "avg_csat", "fcr_rate", "call_volume"])
    tiers = {r.account_id: r.segment_label for r in out.collect()}
    for ci in range(4):
        assert {tiers[f"acct{ci}-{j}"] for j in range(10)} == {f"Tier {ci + 1}"}


def test_repeated_values_draw_what_single_rows_would(spark):
    values = np.array([300.0, 400.0, 650.0])
    rows = [(t, p, float(v)) for t in (True, False) for p in (True, False) for v in np.repeat(values, [2000, 1000, 500])]
    r = modeling.bootstrap_did(spark.createDataFrame(rows, "t boolean, p boolean, v double"), "t", "p", "v").first()
    half = 1.96 * math.sqrt(4 * np.repeat(values, [2000, 1000, 500]).var() / 3500)
    assert r.did_estimate == 0 and r.ci_low == pytest.approx(-half, rel=0.1) and r.ci_high == pytest.approx(half, rel=0.1)


def test_kmeans_of_few_or_equal_rows(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 1.0, 2.0), ("c", 5.0, 1.0)], "id string, avg_csat double, x double")
    found = {r.id: r.segment_label for r in modeling.segment_kmeans(df, ["avg_csat", "x"]).collect()}
    assert found == {"a": "Tier 2", "b": "Tier 2", "c": "Tier 1"}
    assert modeling.segment_kmeans(df.where("false"), ["avg_csat", "x"]).count() == 0


def test_kmeans_features_drop_accounts_with_missing_values(spark):
    conv = spark.createDataFrame([("x1", "a1", "AC", None, None, "phone")],
                                 "conversation_id string, agent_id string, account_id string, "
                                 "started_at timestamp_ntz, ended_at timestamp_ntz, channel string")
    outcomes = spark.createDataFrame([("x1", None, True, 0, False)],
                                     "conversation_id string, csat_score double, resolved boolean, "
                                     "transfer_count int, abandon_flag boolean")
    assert modeling.account_features(conv, outcomes).count() == 0


def test_balanced_sample_returns_everything_when_n_is_large(spark):
    df = spark.range(25).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3).cast("string").alias("g"))
    assert modeling.balanced_sample(df, "g", "id", 1000).count() == 25


def test_propensities_compute_the_features_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for pdf in batches:
            read.add(len(pdf))
            yield pdf

    rows = [(f"A{n}", n % 3 == 0, 1.0 * n, n % 7 / 7, n % 5, 0.5 * (n % 11)) for n in range(90)]
    kind = "agent_id string, is_treatment boolean, pre_aht double, pre_csat double, tenure_months int, weekly_volume double"
    features = spark.createDataFrame(rows, kind).mapInPandas(counted, kind)
    assert modeling.propensity_match(modeling.propensity_scores(features)).count() == 30
    assert read.value == len(rows)
