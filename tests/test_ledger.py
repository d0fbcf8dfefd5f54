"""Worked examples: daily anomalies, clock arithmetic in other time zones,
and more than two quality classes."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerlens.functions.exprs import seconds_between, whole_seconds_between
from ledgerlens.plans import ledger, text


def test_a_planted_spike_is_flagged_and_a_flat_series_is_not(spark):
    start = datetime(2024, 1, 1, 12)
    rows = [(issuer, start + timedelta(days=n), Decimal("1.1"), Decimal(900 if issuer == "spike" and n == 35 else 10 + n % 2 * (issuer == "spike")))
            for issuer in ("flat", "spike") for n in range(40)]
    frame = spark.createDataFrame(
        rows, "issuer_id string, transaction_date timestamp_ntz, interchange_amount_usd decimal(10,4), amount_usd decimal(12,2)")
    found = ledger.issuer_daily_anomalies(frame)
    assert [(r.issuer_id, r.measure, r.activity_date) for r in found.where("is_anomaly").collect()] == [
        ("spike", "volume", date(2024, 2, 5))]
    assert found.where("rolling_mean is null").count() == 4 * 6


def test_time_differences_do_not_depend_on_the_session_zone(spark):
    frame = spark.createDataFrame([(datetime(2024, 3, 10, 1, 59, 30), datetime(2024, 3, 10, 3, 0, 30, 500_000))],
                                  "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert tuple(frame.select(seconds_between("a", "b"), whole_seconds_between("a", "b")).first()) == (3660.5, 3660.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_classifier_returns_every_class(spark):
    topics = ["apple pear plum", "steel iron zinc", "violin cello harp"]
    docs = spark.createDataFrame([(n, topics[n % 3]) for n in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 3) for n in range(45)], "doc_id long, quality int")
    for row in text.document_quality_classifier(docs, labels).collect():
        assert row.predicted_quality == row.doc_id % 3
        assert len(row.probabilities) == 3 and sum(row.probabilities) == pytest.approx(1)


def test_a_transaction_without_an_acquirer_does_not_get_the_statements(spark):
    txns = spark.createDataFrame([("own", None, Decimal(5), None)],
                                 "transaction_id string, acquirer_id string, amount_usd decimal(12,2), settlement_date date")
    lines = spark.createDataFrame([("1", "A", "own", Decimal(5)), ("2", "B", "other", Decimal(1)), ("3", "A", "other", Decimal(2))],
                                  "line_id string, acquirer_id string, transaction_id string, settled_amount_usd decimal(12,2)")
    found = {r.transaction_id: (r.acquirer_id, r.status) for r in ledger.settlement_reconciliation(txns, lines).collect()}
    assert found == {"own": (None, "matched"), "other": ("A", "unknown")}


def test_the_positions_of_a_settlement_date_add_up_to_zero(spark):
    day = date(2024, 6, 3)
    rows = [("t1", "X", "A", Decimal(100), Decimal("1.5"), day), ("t1", "X", "A", Decimal(100), Decimal("1.5"), day),
            ("t2", "X", "X", None, Decimal("0.25"), day), ("t3", "Y", "A", Decimal(-10), Decimal(0), day), ("t4", "Y", "A", Decimal(9), Decimal(1), None)]
    found = ledger.member_net_positions(spark.createDataFrame(
        rows, "transaction_id string, issuer_id string, acquirer_id string, amount_usd decimal(12,2), "
              "interchange_amount_usd decimal(10,4), settlement_date date")).collect()
    assert {(r.member_type, r.member_id): (r.transaction_count, float(r.net_usd)) for r in found} == {
        ("issuer", "X"): (2, -98.25), ("issuer", "Y"): (1, 10), ("acquirer", "A"): (2, 88.5), ("acquirer", "X"): (1, -0.25)}
    assert sum(r.net_usd for r in found) == 0
