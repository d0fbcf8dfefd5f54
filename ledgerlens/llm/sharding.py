"""Sharding by vector bin packing.

Shards should hold the same number of bytes, tokens and rows. Groups of equal
texts are items with three sizes; each goes to the shard whose free capacity
has the largest dot product with them. Groups that are small against a shard
are first gathered into crates by hash, so the number of items to place has a
fixed bound at any input size. A group stays whole unless it is larger than a
shard, or shards would come out uneven.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import staged, whole_text, word_count

# A group is an item of its own from this share of a shard up.
GRAIN = 1 / 256
# Shares of a shard that a group may have before it is cut; the next one counts
# if shards differ by more than UNEVEN.
PIECES = (1, 1 / 2, 1 / 4, 1 / 16)
UNEVEN = 0.01
CRATES = 4096
# Rows that one task numbers at most, about.
NUMBERED_ROWS = 200_000
SIZES = ("size", "tokens", "rows")


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add the sizes of each row, its number ``nr``, and ``group``, which equal texts share."""
    text = whole_text()
    return (docs.withColumn("nr", F.monotonically_increasing_id())
            .withColumn("size", F.octet_length(text).cast("long") + 1)
            .withColumn("tokens", word_count(text)).withColumn("rows", F.lit(1).cast("long"))
            .withColumn("text_crc32", F.crc32(F.encode(text, "UTF-8")))
            .withColumn("group", F.xxhash64(text, F.octet_length(text))))


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """Place items, one row of sizes each, and return the shard of each.

    Large items come first. Sizes count as shares of a shard's capacity.
    """
    items = items / np.maximum(items.sum(axis=0) / shards, 1)
    free = np.ones((shards, items.shape[1]))
    placed = np.zeros(len(items), np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        fits = (free >= items[i]).all(axis=1)
        # where nothing fits in every size, bytes decide
        placed[i] = np.where(fits, free @ items[i], -1e9).argmax() if fits.any() else free[:, 0].argmax()
        free[placed[i]] -= items[i]
    return placed


def shard_plan(sized: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """Decide where groups go.

    Returns two tables with a fixed bound: the large groups with their number
    of pieces, and the shard of every item.
    """
    spark = sized.sparkSession
    totals = sized.agg(*(F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in SIZES)).first()
    share = F.greatest(*(F.sum(s) * shards / max(totals[s], 1) for s in SIZES))
    shares = staged(sized.groupBy("group").agg(share.alias("share")).where(F.col("share") > GRAIN), "large-groups")
    for piece in PIECES:
        large = shares.select("group", F.ceil(F.col("share") / piece).cast("int").alias("pieces"))
        items = (_with_items(sized, large).groupBy("item", "piece")
                 .agg(*(F.sum(s).alias(s) for s in SIZES)).orderBy("item", "piece").toPandas())
        items["shard"] = pack(items[list(SIZES)].to_numpy(float), shards)
        filled = items.groupby("shard")["size"].sum().reindex(range(shards), fill_value=0)
        if filled.max() - filled.min() <= UNEVEN * filled.mean():
            break
    rows = list(items[["item", "piece", "shard"]].itertuples(index=False, name=None))
    return large, spark.createDataFrame(rows, "item long, piece int, shard int")


def _with_items(sized: DataFrame, large: DataFrame) -> DataFrame:
    """Add the item of each row: its group and piece, or its crate (piece -1)."""
    return (sized.join(F.broadcast(large), "group", "left")
            .withColumn("item", F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(CRATES))).otherwise(F.col("group")))
            .withColumn("piece", F.coalesce(F.pmod("nr", "pieces"), F.lit(-1)).cast("int"))
            .drop("pieces"))


def place(sized: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``, from 0 to ``shards`` - 1, to rows with sizes."""
    large, plan = shard_plan(sized, shards)
    return _with_items(sized, large).join(F.broadcast(plan), ["item", "piece"]).drop("item", "piece")


def numbered(placed: DataFrame) -> DataFrame:
    """Add ``slot``: the rows of each shard from 0 on, without gaps.

    Rows are spread over parts by number; each part is numbered on its own,
    after the rows of the parts before it.
    """
    rows, shards = placed.agg(F.count("*"), F.count_distinct("shard")).first()
    parts = 1 + rows // (max(shards, 1) * NUMBERED_ROWS)
    split = placed.withColumn("part", F.pmod("nr", F.lit(parts)))
    counts = split.groupBy("shard", "part").agg(F.count("*").alias("in_part"))
    start = F.sum("in_part").over(Window.partitionBy("shard").orderBy("part")) - F.col("in_part")
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "nr")
    return (split.withColumn("nth", F.row_number().over(order) - 1)
            .join(counts.withColumn("start", start), ["shard", "part"])
            .withColumn("slot", F.col("start") + F.col("nth")).drop("part", "nth", "in_part", "start"))


def shard_table(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every row of ``docs``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more),
    ``text_crc32``, ``shard`` and ``slot``. Shards come out nearly equal in
    bytes. Equal texts share a shard unless together they take more than a
    whole one, or shards would come out uneven. A NULL text counts as empty. An empty table gives no rows.
    """
    sized = staged(with_sizes(docs.select("doc_id", "text")).drop("text"), "shard-sizes")
    return numbered(place(sized, shards)).select("doc_id", "size", "text_crc32", "shard", "slot")


def sharded(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with one more column ``shard``, or a replaced one.

    Groups are kept together as in :func:`shard_table`; NULL and empty texts
    are one group. An empty table gives no rows.
    """
    whole = docs.select(F.struct(*(c for c in docs.columns if c != "shard")).alias("row"), "doc_id", "text")
    return place(with_sizes(whole).drop("text"), shards).select("row.*", "shard")
