"""File sources and sinks, partition overwrite, merge, and streaming jobs
on small inputs written here; each stream result is compared with its batch
counterpart after a stop and restart."""

import hashlib
import os
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlens.sources import files
from ledgerlens.sources.tables import CARD_TRANSACTION_SCHEMA, MERCHANT_SCHEMA
from ledgerlens.streaming import transactions as st

HEADER = ",".join(f.name for f in CARD_TRANSACTION_SCHEMA.fields)


def scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def test_overwrite_partition_replaces_one_date_and_clears_empty(spark):
    root = os.path.join(scratch(), "flags")
    df = spark.createDataFrame([(date(2024, 1, 1), "a"), (date(2024, 1, 2), "b")], "run_date date, v string")
    files.write_partitioned(df, root, "run_date")
    files.overwrite_partition(df.where("false"), root, "run_date", "2024-01-02")
    files.overwrite_partition(df.where("v = 'a'"), root, "run_date", "2024-01-01")
    assert sorted((r.run_date, r.v) for r in spark.read.parquet(root).collect()) == [(date(2024, 1, 1), "a")]


def test_merge_partitions_is_idempotent_and_widens_schema(spark):
    base = os.path.join(scratch(), "t")
    old = spark.createDataFrame([("k1", date(2024, 5, 1), 1), ("k1", date(2024, 6, 1), 1), ("k2", date(2024, 6, 1), 1)],
                                "k string, m date, v int")
    files.write_partitioned(old, base, "m")
    upd = spark.createDataFrame([("k1", date(2024, 6, 1), 2, "x"), ("k3", date(2024, 6, 1), 2, "y")],
                                "k string, m date, v int, extra string")
    for i in range(2):
        files.merge_partitions(spark, upd, base, os.path.join(scratch(), f"s{i}"), ["k", "m"], "m")
    got = sorted((r.k, r.m, r.v, r.extra) for r in spark.read.option("mergeSchema", "true").parquet(base).collect())
    assert got == [("k1", date(2024, 5, 1), 1, None), ("k1", date(2024, 6, 1), 2, "x"),
                   ("k2", date(2024, 6, 1), 1, None), ("k3", date(2024, 6, 1), 2, "y")]


def test_acquirer_export_round_trip_keeps_text(spark):
    rows = [("M1", "  Padded, Name ", "5411", "Grocery", "ACQ-01", "US", None, date(2020, 1, 1), True),
            ("M2", 'Quote "Q"', "5812", "Food", "ACQ-02", "US", "CA", date(2021, 2, 3), False)]
    df = spark.createDataFrame(rows, MERCHANT_SCHEMA)
    path = os.path.join(scratch(), "export")
    for _ in range(2):
        files.write_csv_by_key(df, path, "acquirer_id", "folder_acquirer_id")
    back = files.read_csv_by_key(spark, path, MERCHANT_SCHEMA, "folder_acquirer_id")
    assert sorted(tuple(r)[:9] for r in back.collect()) == sorted(rows)
    assert all(r.folder_acquirer_id == r.acquirer_id for r in back.collect())


def test_log_parsing_counts_levels(spark):
    # made-up processing log lines with padded levels and one unparseable line
    lines = ["2024-01-15 06:00:01 INFO  Starting", "2024-01-15 06:00:02 WARN  Slow", "2024-01-15 06:00:03 ERROR Boom",
             "2024-01-15 06:00:04 INFO  INFO in message", "garbage"]
    path = os.path.join(scratch(), "app.log")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    counts = {r.level: r.lines for r in files.level_summary(files.read_log(spark, path)).collect()}
    assert counts == {"INFO": 2, "WARN": 1, "ERROR": 1, None: 1}
    assert files.read_log(spark, path, level="WARN").count() == 1


def _feed(spark, n_days=40):
    rows = []
    base = datetime(2024, 1, 1)
    for i in range(n_days * 6):
        day, slot = divmod(i, 6)
        ts = base + timedelta(days=day, seconds=slot * 100)
        status = "downgraded" if (i % 5 == 0 or day % 9 == 0) else "qualified"
        rows.append((f"T{i:05d}", f"card{slot % 2}", "I", "A", "M", ts, None, Decimal("10.00"), "prepaid", "chip",
                     True, "R", Decimal("0.1"), None, status, "N"))
    return spark.createDataFrame(rows, CARD_TRANSACTION_SCHEMA)


def _deliver(df, src, days):
    for d in days:
        (df.where(F.to_date("transaction_date") == F.lit(d)).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(src, f"d={d.isoformat()}")))


def _days(df):
    return [r[0] for r in df.select(F.to_date("transaction_date").alias("d")).distinct().orderBy("d").collect()]


def test_a_followed_feed_takes_files_that_land_later(spark):
    df = _feed(spark, 4)
    root = scratch()
    src = os.path.join(root, "src")
    os.makedirs(src)
    q = st.ingest(st.read_transaction_stream(spark, src, recursive=True), os.path.join(root, "sink"), os.path.join(root, "ck"), follow=True)
    try:
        for day in _days(df):
            _deliver(df, src, [day])
            q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert sorted(spark.read.schema(CARD_TRANSACTION_SCHEMA).parquet(os.path.join(root, "sink")).collect()) == sorted(df.collect())


def test_a_busy_card_spreads_over_many_states_in_any_session_zone(spark):
    start = datetime(2024, 3, 10, 0, 0, 10)  # the clocks change on this day in New York
    gaps = [200, 299, 300, 301, 1, 0]
    times = [start]
    for n in range(400):
        times.append(times[-1] + timedelta(seconds=gaps[n % 6], microseconds=n))
    rows = [(f"T{n:04d}", "busy", "I", "A", "M", t, None, Decimal("9.99"), "prepaid", "chip", True, "R", None, None, None, "N")
            for n, t in enumerate(times)]
    df = spark.createDataFrame(rows, CARD_TRANSACTION_SCHEMA)
    root, zone = scratch(), spark.conf.get("spark.sql.session.timeZone")
    src, day = os.path.join(root, "src"), timedelta(days=1)
    end = df.limit(1).withColumn("card_number_hash", F.lit("end")).withColumn("transaction_date", F.lit("2099-01-01").cast("timestamp_ntz"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for part in (df.where(F.col("transaction_date") < start + day / 2), df.where(F.col("transaction_date") >= start + day / 2), end, end):
            part.coalesce(1).write.mode("append").parquet(src)
            stream = st.read_transaction_stream(spark, src)
            st.write_duplicate_alerts(st.duplicate_alerts(stream), os.path.join(root, "out"), os.path.join(root, "ck")).awaitTermination()
        got = sorted(tuple(r) for r in st.read_duplicate_alerts(spark, os.path.join(root, "out")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = [(f"T{n:04d}", "busy", "M", Decimal("9.99"), b, a, (b - a).total_seconds())
            for n, (a, b) in enumerate(zip(times, times[1:]), 1) if (b - a).total_seconds() < 300]
    assert got == want
    states = st.rows_by_bucket(df).select(F.size("charges").alias("n")).collect()
    assert len(states) > 15 and max(r.n for r in states) < 40


def test_json_lines_keep_every_value_and_replace_the_last_export(spark):
    """Names and texts are made up for the test."""
    texts = ["", "null", " a ", 'q"\\ \n\r\t', "Ünï 漢字 \U0001f600 \u2028", None]
    rows = [(t, Decimal("9999999999.99"), Decimal("-0.0001"), datetime(2024, 3, 10, 2, 30, 0, n), date(1900, 1, 1), n % 2 == 0, 2**62 + n)
            for n, t in enumerate(texts)] + [(None,) * 7] * 2
    df = spark.createDataFrame(rows, "t string, a decimal(12,2), b decimal(10,4), at timestamp_ntz, d date, ok boolean, n long")
    path, zone = os.path.join(scratch(), "json"), spark.conf.get("spark.sql.session.timeZone")
    files.write_json_lines(df.union(df), path)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        files.write_json_lines(df, path)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        back = files.read_json_lines(spark, path, df.schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert all(name.endswith(".json.gz") for name in os.listdir(path) if name.startswith("part-"))
    lines = [r.value for r in spark.read.text(path).collect()]
    assert len(lines) == len(rows) and all(line.startswith("{") and line.count('":') == 7 for line in lines)


def test_rows_that_lie_together_are_written_where_they_are(spark):
    path = os.path.join(scratch(), "table")
    df = spark.range(0, 100, 1, 4).selectExpr("id", "id DIV 50 AS k")
    files.write_partitioned(df, path, "k", gathered=True)
    parts = [[n for n in os.listdir(os.path.join(path, f"k={k}")) if n.startswith("part-")] for k in (0, 1)]
    assert list(map(len, parts)) == [2, 2] and spark.read.parquet(path).count() == 100
