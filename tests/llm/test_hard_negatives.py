"""Hard negatives against a comparison of all vectors with each other."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score int"


def expected_rows(rows):
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    points = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float))
    found = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        others = order[labels[order] != labels[a]]
        for p in [n for n in order if labels[n] == labels[a] and n != a][:5]:
            fits = others[(50 * scores[p] <= 100 * scores[others]) & (100 * scores[others] <= 95 * scores[p])]
            found += [(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 40])
def test_negatives_equal_a_comparison_of_all_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    points = centres[rng.integers(0, 6, 600)] + 0.3 * rng.normal(size=(600, 8))
    # a group of equal vectors, and one label with few rows
    points[:150] = points[0]
    rows = [(n, p.tolist(), 9 if n > 596 else n % 4, "x", 0) for n, p in enumerate(points)]
    odd = [(None, [1.0] * 8, 1, "x", 0), (1000, None, 1, "x", 0), (1010, [1.0] * 8, None, "x", 0), (1020, [float("nan")] * 8, 1, "x", 0),
           (1030, [None] * 8, 1, "x", 0), (1040, [float("inf")] * 8, 1, "x", 0), (1050, [1.0] * 3, 1, "x", 0), (1060, [], 1, "x", 0)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = hard_negatives.mined(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected_rows(rows)


def test_tables_without_anchors_give_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 1, "x", 0), (1, [1.0, 0.0], 1, "x", 0)], SCHEMA)
    assert hard_negatives.mined(vectors, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mined(vectors.where("false"), F.lit(True)).count() == 0


def test_far_leaves_are_left_out():
    rng = np.random.default_rng(0)
    centres = 20 * np.eye(8)
    points = np.concatenate([c + rng.normal(size=(200, 8)) for c in centres])
    rng.shuffle(points)
    tree = hard_negatives.SplitTree(np.sqrt((points ** 2).sum(axis=1).max()))
    tree.grow(points, 250)
    leaves = tree.descend(points)
    scores = points[:50] @ points.T
    low = np.sort(scores, axis=1)[:, -20]
    visited = tree.visited(points[:50], low, np.full(50, np.inf))
    for n in range(50):
        assert {int(leaf) for leaf in leaves[scores[n] >= low[n]]} <= {leaf for leaf, rows in visited.items() if n in rows}
    assert sum(len(rows) for rows in visited.values()) < 0.5 * 50 * tree.leaves


def test_only_the_list_of_blocks_goes_through_the_driver(spark):
    vectors = spark.range(300).selectExpr("id AS vec_id", "array(float(id), 1f) AS embedding", "int(id % 3) AS label")
    index = hard_negatives.Index(hard_negatives.staged(hard_negatives.usable(vectors, F.col("vec_id") % 10 == 0), "vectors"))
    whole = F.expr("array(named_struct('low', double('-Infinity'), 'high', double('Infinity')))")
    anchors = index.placed.where("is_anchor").withColumn("windows", whole)
    plan = index._compared(anchors, True, 5, False)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 2 and "SortMergeJoin" in joins[0] and "BroadcastHashJoin" in joins[1] and "BuildRight" in joins[1]
