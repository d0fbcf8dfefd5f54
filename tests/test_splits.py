"""Race split operators on made-up checkpoint tables, against NumPy."""

import numpy as np
import pytest

from ledgerlens.plans import splits

CHECKPOINTS = ["5k", "10k", "half", "official"]
KM = [5.0, 10.0, 21.0975, 42.195]


def runners(spark, rows):
    return spark.createDataFrame(rows, "runner_id string, country string, `5k` double, `10k` double, "
                                       "half double, official double")


def test_worst_segment_first_wins_ties_and_skips_missing(spark):
    rows = [("r1", "A", 20.0, 40.0, 90.0, 180.0),     # segments 20, 50, 90 -> half-official
            ("r2", "A", 25.0, 50.0, 75.0, 100.0),     # 25, 25, 25 -> first: 5k-10k
            ("r3", "B", 20.0, None, 95.0, 200.0)]     # 10k missing -> only half-official counts
    out = {r.runner_id: r for r in splits.split_worst_segment(runners(spark, rows), "runner_id", CHECKPOINTS).collect()}
    assert (out["r1"].worst_segment, out["r1"].worst_segment_minutes) == ("half-official", 90.0)
    assert out["r2"].worst_segment == "5k-10k"
    assert out["r3"].worst_segment == "half-official" and out["r3"].is_longest_overall
    assert not out["r1"].is_longest_overall


def test_consistency_matches_numpy(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(12):
        pace = rng.uniform(4, 6, size=4)
        cum = np.cumsum(np.diff([0.0] + KM) * pace)
        rows.append((f"r{i:02d}", "A", *map(float, cum)))
    rows.append(("r99", "A", 20.0, None, 90.0, 180.0))
    out = {r.runner_id: r for r in splits.split_consistency(runners(spark, rows), "runner_id", CHECKPOINTS, KM).collect()}
    assert "r99" not in out
    stds = {}
    for rid, _, *cum in rows[:-1]:
        paces = np.diff([0.0] + cum) / np.diff([0.0] + KM)
        stds[rid] = np.std(paces, ddof=1)
        assert out[rid].pace_std == pytest.approx(stds[rid], rel=1e-9)
    best = sorted(stds, key=lambda r: (stds[r], r))[:5]
    assert [r for r, _ in sorted(((r, o.evenness_rank) for r, o in out.items() if o.evenness_rank),
                                 key=lambda x: x[1])] == best


def test_group_stats_counts_missing_half_as_not_faster(spark):
    rows = [(f"r{i}", "A" if i < 10 else "B", 20.0, 40.0, 90.0 if i % 2 else None, 170.0) for i in range(14)]
    out = {r.country: r for r in splits.split_group_stats(runners(spark, rows), min_count=10).collect()}
    assert set(out) == {"A"}
    assert out["A"].runners == 10 and out["A"].pct_negative_split == 50.0 and out["A"].rank == 1
