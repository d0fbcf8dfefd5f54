"""Structured Streaming jobs over the card transaction feed.

* ``ingest``: land arriving files into a Parquet sink; the checkpoint makes
  a stop and restart resume without losing or repeating rows.
* ``downgrade_alerts``: daily event-time windows with a lateness allowance.
  Each micro-batch's updated windows are written under its batch id
  (idempotent on replay); readers take each window's latest version, so
  the current day is visible before the watermark closes it.
* ``duplicate_alerts``: state per (card, merchant, amount) and hour, kept
  until the watermark passes the hour. Every row that follows its key's
  previous row by less than the threshold is then emitted.

Event time is the feed's ``transaction_date`` (wall-clock, no zone). Its clock
time is read as UTC for watermarks and windows, whatever the session's zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.exprs import wall_clock_seconds
from ledgerlens.sources.tables import CARD_TRANSACTION_SCHEMA


def read_transaction_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                            max_files_per_trigger: int | None = None,
                            recursive: bool = False) -> DataFrame:
    """The transaction feed as a stream of arriving files, with the declared schema.

    With ``recursive``, files in sub-folders (one per delivery) are found too.
    """
    reader = spark.readStream.schema(CARD_TRANSACTION_SCHEMA).format(fmt)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _trigger(follow: bool) -> dict:
    return {"processingTime": "0 seconds"} if follow else {"availableNow": True}


def ingest(stream: DataFrame, sink: str, checkpoint: str, follow: bool = False):
    """Append every arriving row to a Parquet sink, exactly once per row.

    Runs until the files present at start are consumed (``availableNow``);
    call again after new files land, with the same checkpoint. With ``follow``,
    it runs until it is stopped and takes new files as they land.
    """
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**_trigger(follow)).start(sink))


# --------------------------------------------------------------------------
# Daily downgrade alerts
# --------------------------------------------------------------------------

def downgrade_window_counts(stream: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Running per-day counts of rows and downgraded rows by event time.

    Windows are aligned to UTC, so the clock time of a transaction is read as
    UTC; days then begin at midnight in every session time zone.
    """
    ev = (stream.withColumn("event_time", F.timestamp_seconds(wall_clock_seconds("transaction_date")))
          .withWatermark("event_time", lateness))
    return ev.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("qualification_status") == "downgraded", True)).alias("downgraded_count"))


def write_window_updates(counts: DataFrame, path: str, checkpoint: str, follow: bool = False):
    """Write each micro-batch's updated windows under its batch id.

    Rewriting a replayed batch id overwrites the same folder, so restarts
    never duplicate a version. ``follow`` is that of ``ingest``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        def clock(edge: str):
            return F.expr(f"timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(window.{edge}))")

        (batch.select(clock("start").alias("window_start"), clock("end").alias("window_end"),
                      "txn_count", "downgraded_count")
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))

    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(**_trigger(follow)).start())


def latest_windows(spark: SparkSession, path: str, threshold: float = 0.30) -> DataFrame:
    """Each window's latest version, with the downgrade rate and alert flag."""
    v = spark.read.parquet(path)
    latest = v.groupBy("window_start").agg(F.max_by(F.struct("window_end", "txn_count", "downgraded_count"),
                                                    "batch_id").alias("w"))
    rate = F.col("w.downgraded_count") / F.col("w.txn_count")
    return latest.select("window_start", F.col("w.window_end").alias("window_end"),
                         F.col("w.txn_count").alias("txn_count"),
                         F.col("w.downgraded_count").alias("downgraded_count"),
                         rate.alias("downgrade_rate"), (rate > threshold).alias("alert"))


# --------------------------------------------------------------------------
# Duplicate charges
# --------------------------------------------------------------------------

DUP_OUTPUT = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("card_number_hash", T.StringType()),
    T.StructField("merchant_id", T.StringType()), T.StructField("amount_usd", T.DecimalType(12, 2)),
    T.StructField("ts_us", T.LongType()), T.StructField("prev_us", T.LongType()),
    T.StructField("seconds_apart", T.DoubleType())])

# Width of the state's time buckets; a row near the end of one is also held in the next.
BUCKET_SECONDS = 3600


def rows_by_bucket(stream: DataFrame, seconds: int = 300, lateness: str = "14 days") -> DataFrame:
    """All rows of each key and hour, once the watermark has passed the hour.

    A key's rows are spread over one state entry per hour, so a key that makes
    up a large part of the feed does not gather in one. The first rows of an
    hour may follow rows at the end of the one before. Those are handed over:
    they come once more, marked as not the hour's own, and are only looked at.
    """
    micros, width = F.col("ts_us"), BUCKET_SECONDS * 1_000_000
    start = F.floor(micros / width) * width
    near_end = micros - start > width - seconds * 1_000_000
    places = F.array_compact(F.array(F.struct(micros.alias("at"), F.lit(True).alias("own")),
                                     F.when(near_end, F.struct((start + width).alias("at"), F.lit(False).alias("own")))))
    rows = stream.where(F.col("amount_usd").isNotNull()).select(
        "card_number_hash", "merchant_id", "amount_usd", "transaction_id", (wall_clock_seconds("transaction_date") * 1_000_000).cast("long").alias("ts_us"))
    # a row that is handed over counts as up to ``seconds`` newer than it is
    held = (rows.withColumn("place", F.explode(places)).withColumn("event_time", F.timestamp_micros("place.at"))
            .withWatermark("event_time", f"{lateness} {seconds} seconds"))
    return held.groupBy(F.window("event_time", f"{BUCKET_SECONDS} seconds"), "card_number_hash", "merchant_id", "amount_usd").agg(
        F.sort_array(F.collect_list(F.struct("ts_us", "transaction_id", "place.own"))).alias("charges"))


def duplicate_alerts(stream: DataFrame, seconds: int = 300, lateness: str = "14 days") -> DataFrame:
    """Streaming likely-duplicate charges (same card, merchant and amount less
    than ``seconds`` after the key's previous charge).

    The result equals the batch detection whenever no row is later than the
    allowance. ``seconds`` must be shorter than an hour.
    """
    if not 0 < seconds <= BUCKET_SECONDS:
        raise ValueError(f"seconds must be between 1 and {BUCKET_SECONDS}")
    charges, more = F.col("charges"), F.size("charges") - 1
    pairs = F.zip_with(F.slice(charges, 1, more), F.slice(charges, 2, more),
                       lambda before, row: F.struct(row.alias("row"), before["ts_us"].alias("prev_us")))
    close = F.filter(pairs, lambda p: p["row"]["own"] & (p["row"]["ts_us"] - p["prev_us"] < seconds * 1_000_000))
    found = rows_by_bucket(stream, seconds, lateness).withColumn("found", F.explode(close))
    return found.select("found.row.transaction_id", "card_number_hash", "merchant_id", "amount_usd", "found.row.ts_us",
                        "found.prev_us", ((F.col("found.row.ts_us") - F.col("found.prev_us")) / 1e6).alias("seconds_apart"))


def write_duplicate_alerts(alerts: DataFrame, sink: str, checkpoint: str, follow: bool = False):
    """Append the alerts to a Parquet sink, each once. With ``follow``, the job keeps
    running and its state stays in memory; every start reads it from the checkpoint.
    """
    return (alerts.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**_trigger(follow)).start(sink))


def read_duplicate_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The emitted alerts in the batch report's shape."""
    def ntz(c):
        whole = F.make_dt_interval(secs=(F.col(c) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
        return F.lit("1970-01-01").cast("timestamp_ntz") + whole

    return spark.read.schema(DUP_OUTPUT).parquet(sink).select(
        "transaction_id", "card_number_hash", "merchant_id", "amount_usd",
        ntz("ts_us").alias("transaction_date"), ntz("prev_us").alias("prev_transaction_date"), "seconds_apart")
