"""Hard negatives for contrastive training, found with a tree of split points.

A hard negative is a vector of another label that is almost, but not quite, as
close to an anchor as a vector of the anchor's own label. Vectors are compared
by inner product. One more coordinate gives all of them the same length, which
turns a window of inner products into a ring around the anchor.

Every node of the tree has several split points, and a vector belongs to the
nearest. Each split point also knows the least and the greatest distance to
the vectors of every sibling. A sibling whose range does not meet the ring
around an anchor, seen from any split point, is left out. The vectors of the
leaves that remain are compared exactly, blocks of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import staged

# Components are rounded down to this fraction.
STEPS = 256
# The tree is fitted on this many vectors at most, and each node has so many
# split points at most.
SAMPLE = 10_000
SPLITS = 8
# Vectors, or anchors, that a task compares at once, about.
BLOCK = 4096
ANCHORS = 512
POSITIVES, NEGATIVES = 5, 3
# A negative scores this share of the positive's score.
SHARE = (50, 95)


def usable(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The vectors that can take part: ``row`` (a number of its own), ``vec_id``, ``label``, ``is_anchor`` and ``point``.

    Left out are rows with a NULL id, label or vector, a NULL or non-finite
    component, or another number of components than most vectors have.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(F.coalesce(sound, F.lit(False)))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return (rows.where(F.size("embedding") == (usual["n"] if usual else 0))
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                    F.col("label").cast("long").alias("label"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double")).alias("point")))


class SplitTree:
    """Split points, and the ranges of distances from each to all siblings.

    Distances are those of vectors with one more coordinate, which brings
    them to the common length ``reach``.
    """

    def __init__(self, reach: float):
        self.reach, self.nodes, self.leaves = reach, [], 0

    def distances(self, points: np.ndarray, splits: np.ndarray, lifted: bool = True) -> np.ndarray:
        """From ``points`` to ``splits``; anchors are not ``lifted``, their last coordinate is 0."""
        own, other = (points ** 2).sum(axis=1)[:, None], (splits ** 2).sum(axis=1)
        high = self.reach ** 2
        product = points @ splits.T + (np.sqrt(np.maximum(high - own, 0) * np.maximum(high - other, 0)) if lifted else 0)
        return np.sqrt(np.maximum((high if lifted else own) + high - 2 * product, 0))

    def grow(self, sample: np.ndarray, leaf: int) -> int:
        """Add the nodes for ``sample``, in random order; returns the number of
        the first, or that of a leaf, which is below 0.

        Split points are some of the first vectors, each as far as possible
        from those chosen before it.
        """
        offered = sample[:4 * SPLITS]
        chosen = [0]
        gap = self.distances(offered, offered[:1])[:, 0]
        while len(sample) > leaf and len(chosen) < SPLITS and gap.max() > 1e-3 * self.reach:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, self.distances(offered, offered[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        splits, number = offered[chosen], len(self.nodes)
        self.nodes.append(None)
        nearest = self.distances(sample, splits).argmin(axis=1)
        children = [self.grow(sample[nearest == n], leaf) if (nearest == n).any() else self.grow(splits[n:n + 1], leaf)
                    for n in range(len(splits))]
        self.nodes[number] = (splits, children, np.full((len(splits), len(splits), 2), [np.inf, -np.inf]))
        return number

    def descend(self, points: np.ndarray) -> np.ndarray:
        """The leaf of every point; widens the ranges on the way."""
        found = np.full(len(points), -1)
        todo = [(0, np.arange(len(points)))] if self.nodes and len(points) else []
        while todo:
            number, rows = todo.pop()
            splits, children, ranges = self.nodes[number]
            away = self.distances(points[rows], splits)
            nearest = away.argmin(axis=1)
            for n, child in enumerate(children):
                mine = nearest == n
                if mine.any():
                    ranges[:, n, 0] = np.minimum(ranges[:, n, 0], away[mine].min(axis=0))
                    ranges[:, n, 1] = np.maximum(ranges[:, n, 1], away[mine].max(axis=0))
                    if child < 0:
                        found[rows[mine]] = child
                    else:
                        todo.append((child, rows[mine]))
        return found

    def visited(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict[int, np.ndarray]:
        """The leaves that can hold inner products from ``low`` to ``high``, and the anchors that need each."""
        base = (anchors ** 2).sum(axis=1) + self.reach ** 2
        slack = 1e-6 * self.reach
        near, far = (np.sqrt(np.maximum(base - 2 * bound, 0)) for bound in (high, low))
        leaves, todo = {}, [(0 if self.nodes else -1, np.flatnonzero(low <= high))]
        while todo:
            number, rows = todo.pop()
            if number < 0:
                leaves[number] = rows
                continue
            splits, children, ranges = self.nodes[number]
            away = self.distances(anchors[rows], splits, lifted=False)
            for n, child in enumerate(children):
                least = np.maximum(ranges[:, n, 0] - away, away - ranges[:, n, 1]).max(axis=1)
                most = (away + ranges[:, n, 1]).min(axis=1)
                meets = (least <= far[rows] + slack) & (most >= near[rows] - slack)
                if meets.any():
                    todo.append((child, rows[meets]))
        return leaves


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def planted(points: DataFrame) -> SplitTree:
    """Fit a tree on a bounded sample of ``points``."""
    length = F.aggregate("point", F.lit(0.0), lambda total, x: total + x * x)
    count, reach = points.agg(F.count("*"), F.max(length)).first()
    tree = SplitTree(np.sqrt(reach or 0))
    if count > BLOCK:
        sample = points.select("point").orderBy(F.xxhash64("row"), "row").limit(SAMPLE).collect()
        tree.grow(np.array([r["point"] for r in sample]), max(8, len(sample) * BLOCK // count))
    return tree


class Index:
    """All vectors in blocks by leaf, and the tree that leads to them.

    ``points`` holds ``row``, ``vec_id``, ``label``, ``point`` and further
    columns; ``placed`` is the same with the leaf of each.
    """

    def __init__(self, points: DataFrame):
        spark = points.sparkSession
        tree = planted(points)
        planned = spark.sparkContext.broadcast(tree)

        def to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = planned.value.descend(_matrix(batch.column("point")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int64())], [*batch.schema.names, "leaf"])

        def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                planned.value.descend(_matrix(batch.column("point")))
            for number, (_, _, ranges) in enumerate(planned.value.nodes):
                flat = ranges.reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(flat), number)), pa.array(np.arange(len(flat))),
                                                  pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["node", "place", "low", "high"])

        kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema.fields)
        self.placed = staged(points.mapInArrow(to_leaves, f"{kind}, leaf long"), "leaves")
        for row in (self.placed.select("point").mapInArrow(widen, "node long, place long, low double, high double")
                    .groupBy("node", "place").agg(F.min("low"), F.max("high")).collect()):
            tree.nodes[row[0]][2].reshape(-1, 2)[row[1]] = row[2:]
        self.tree = spark.sparkContext.broadcast(tree)

        def packed(block: pa.Table) -> pa.Table:
            block = block.sort_by([("vec_id", "ascending"), ("row", "ascending")]).combine_chunks()
            parts = [block[name].to_numpy().astype("<i8") for name in ("row", "vec_id", "label")]
            parts.append(_matrix(block["point"].chunk(0)).astype("<f8"))
            return pa.table([block["leaf"].slice(0, 1), block["part"].slice(0, 1), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                            ["leaf", "part", "rows", "ids", "labels", "points"])

        sizes = self.placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        self.blocks = staged(
            self.placed.join(sizes, "leaf").select("leaf", F.pmod("row", "parts").alias("part"), "row", "vec_id", "label", "point")
            .groupBy("leaf", "part")
            .applyInArrow(packed, "leaf long, part long, rows binary, ids binary, labels binary, points binary"), "blocks")

    def search(self, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """The best vectors in windows of scores around anchors.

        Args:
            anchors: rows of ``placed`` with ``windows``, equally long arrays
                of ``low`` and ``high``, the bounds of inner products.
            same_label: look for vectors of the anchor's label, or of all others.
            most: vectors of each window.

        Returns:
            ``row`` of the anchor, ``window`` (from 0), ``nth`` (from 1),
            ``vec_id`` and ``score``; higher scores come first, ties in the
            order of ``vec_id``.

        One block of the anchor's own leaf comes first. What it holds raises
        the lower ends of the windows, before the tree is asked for the rest.
        """
        anchors = anchors.select("row", "label", "point", "leaf", "windows")
        known = (self._compared(anchors, same_label, most, True).where(F.col("nth") == most)
                 .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("known")))
        raised = anchors.join(known, "row", "left").withColumn("windows", F.transform("windows", lambda w, n: F.struct(
            F.greatest(w["low"], F.col("known")[n]).alias("low"), w["high"].alias("high")))).drop("known")
        return self._compared(staged(raised, "anchors"), same_label, most, False)

    def _compared(self, anchors: DataFrame, same_label: bool, most: int, at_home: bool) -> DataFrame:
        tree = self.tree

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), ANCHORS):
                    some = batch.slice(start, ANCHORS)
                    points, windows = _matrix(some.column("point")), _matrix(some.column("windows"))
                    rows, labels, home = (some.column(n).to_numpy() for n in ("row", "label", "leaf"))
                    if at_home:
                        needs = {int(leaf): np.flatnonzero(home == leaf) for leaf in set(home)}
                    else:
                        needs = tree.value.visited(points, windows[:, ::2].min(axis=1), windows[:, 1::2].max(axis=1))
                    for leaf, need in needs.items():
                        parts = (rows[need].astype("<i8"), labels[need].astype("<i8"), points[need], windows[need])
                        yield pa.RecordBatch.from_arrays([pa.array([leaf]), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                                                         ["leaf", "a_rows", "a_labels", "a_points", "windows"])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in batch.to_pylist():
                    yield best_of_block(pair, same_label, most)

        flat = F.flatten(F.transform("windows", lambda w: F.array(w["low"], w["high"])))
        visits = anchors.withColumn("windows", flat).mapInArrow(
            packed, "leaf long, a_rows binary, a_labels binary, a_points binary, windows binary")
        # Spark cannot know how many leaves an anchor visits, so the joins are
        # chosen here: only the list of blocks goes through Spark's driver
        places = self.blocks.select("leaf", "part")
        places = F.broadcast(places.where("part = 0") if at_home else places)
        # every block is one row of this join's right side, so no key gathers many
        pairs = visits.join(places, "leaf").join(self.blocks.hint("merge"), ["leaf", "part"])
        best = pairs.mapInArrow(compare, "row long, window int, vec_id long, score double")
        order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "vec_id")
        return best.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most)


def best_of_block(pair: dict, same_label: bool, most: int) -> pa.RecordBatch:
    """Compare some anchors with a block of vectors, and keep the best of each window."""
    rows, labels, ids, others, kinds = (np.frombuffer(pair[n], "<i8") for n in ("a_rows", "a_labels", "ids", "rows", "labels"))
    points = np.frombuffer(pair["a_points"], "<f8").reshape(len(rows), -1)
    windows = np.frombuffer(pair["windows"], "<f8").reshape(len(rows), -1, 2)
    scores = points @ np.frombuffer(pair["points"], "<f8").reshape(len(ids), -1).T
    at, to = np.nonzero(scores >= windows[:, :, 0].min(axis=1)[:, None])
    fits = ((labels[at] == kinds[to]) == same_label) & (rows[at] != others[to])
    at, to = at[fits], to[fits]
    score = scores[at, to]
    # a block is in the order of its ids, so places break ties
    order = np.lexsort((to, -score, at))
    at, to, score = at[order], to[order], score[order]
    parts = []
    for n in range(windows.shape[1]):
        inside = np.flatnonzero((score >= windows[at, n, 0]) & (score <= windows[at, n, 1]))
        owner = at[inside]
        inside = inside[np.arange(len(owner)) - np.searchsorted(owner, owner) < most]
        parts.append((rows[at[inside]], np.full(len(inside), n, np.int32), ids[to[inside]], score[inside]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)],
                                      ["row", "window", "vec_id", "score"])


def mined(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
          share: tuple[int, int] = SHARE) -> DataFrame:
    """Hard negatives for every anchor and each of its nearest vectors of the same label.

    Args:
        vectors: ``vec_id``, ``embedding`` and ``label``.
        is_anchor: which rows are anchors.
        positives: nearest vectors of the same label, per anchor.
        negatives: vectors of other labels, per anchor and positive.
        share: least and greatest percentage of the positive's score that a
            negative may have.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
        ``positive_score`` and ``negative_score``. Higher scores come first,
        ties in the order of ``vec_id``. An anchor without positives, and a
        positive without negatives in its window, give no rows. Repeated rows
        count as vectors of their own. An empty table gives no rows.
    """
    index = Index(staged(usable(vectors, is_anchor), "vectors"))
    anchors = index.placed.where("is_anchor")

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    whole = F.array(window(F.lit("-Infinity"), F.lit("Infinity")))
    near = staged(index.search(anchors.withColumn("windows", whole), True, positives).select(
        "row", (F.col("nth") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
        F.col("score").cast("long").alias("positive_score")), "positives")
    # windows that an anchor with fewer positives lacks are empty
    scores = F.map_from_entries(F.collect_list(F.struct("window", "positive_score")))
    score = F.col("scores")
    rings = F.array(*(window(F.coalesce(F.ceil(score[n] * share[0] / 100).cast("double"), F.lit(float("inf"))),
                             F.coalesce(F.floor(score[n] * share[1] / 100).cast("double"), F.lit(float("-inf"))))
                      for n in range(positives)))
    ringed = anchors.join(near.groupBy("row").agg(scores.alias("scores")), "row").withColumn("windows", rings)
    found = index.search(ringed, False, negatives)
    return (found.join(near, ["row", "window"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", F.col("nth").alias("rank"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").cast("long").alias("negative_score")))
