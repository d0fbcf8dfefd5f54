"""Positions of rows in a sorted table.

A window over a whole table numbers all rows in one task. Here the rows are
dealt into ranges of the sort order, every task numbers its own range, and the
row counts of the ranges before it say where it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.files import stored

# monotonically_increasing_id keeps the place in a partition in its lower bits
PLACES = (1 << 33) - 1


class SortedTable:
    """``df`` in ascending order of the columns ``order``, NULLs first.

    Rows that are equal in all of ``order`` come in any order, but in one task.
    Where many can be, add a column that tells them apart.
    """

    def __init__(self, df: DataFrame, order: list[str]):
        self.columns = df.columns
        numbers = F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND(PLACES).alias("_place")
        self._rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).select("*", *numbers), "sorted")
        before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
        # one row per range, however many rows the table has
        self._starts = stored(self._rows.groupBy("_range").count().select("_range", "count", before.alias("_start")), "ranges")

    def _numbered(self, rows: DataFrame, name: str) -> DataFrame:
        return (rows.join(F.broadcast(self._starts.select("_range", "_start")), "_range")
                .select((F.col("_start") + F.col("_place") + 1).alias(name), *self.columns))

    def numbered(self, name: str = "position") -> DataFrame:
        """All rows with their position, from 1."""
        return self._numbered(self._rows, name)

    def rows(self, first: int, last: int, name: str = "position") -> DataFrame:
        """The rows at positions ``first`` to ``last``, both included.

        Only the ranges that hold them are read. Positions beyond the table
        have no rows.
        """
        held = self._starts.where((F.col("_start") < last) & (F.col("_start") + F.col("count") >= first))
        low, high = held.agg(F.min("_range"), F.max("_range")).first()
        some = self._rows.where(F.col("_range").between(low, high) if low is not None else F.lit(False))
        return self._numbered(some, name).where(F.col(name).between(first, last))
