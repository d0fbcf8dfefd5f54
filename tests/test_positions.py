"""Positions in a sorted table against a plain sort."""

import random

from ledgerlens.operators.positions import SortedTable


def test_slices_equal_a_plain_sort(spark):
    rng = random.Random(1)
    # a third of the rows share one key, and some are equal throughout
    rows = [(rng.choice([None, 7, 7, *range(20)]), n % 900, "x") for n in range(3000)]
    table = SortedTable(spark.createDataFrame(rows, "a int, b int, _place string").repartition(5).withColumnRenamed("_place", "place"), ["a", "b"])
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [tuple(r) for r in table.numbered("line").orderBy("line").collect()] == [(n, *r) for n, r in enumerate(want, 1)]
    for first, last in ((1, 10), (995, 1005), (2998, 4000), (5, 4), (4000, 5000), (1, 3000)):
        found = table.rows(first, last).orderBy("position").collect()
        assert [tuple(r) for r in found] == [(n, *r) for n, r in enumerate(want, 1) if first <= n <= last]


def test_an_empty_table_has_no_positions(spark):
    table = SortedTable(spark.range(0), ["id"])
    assert table.numbered().count() == 0 and table.rows(1, 5).count() == 0
