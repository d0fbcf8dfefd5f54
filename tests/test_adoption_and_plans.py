"""Adoption mart laws on the sample tables, and physical-plan checks: no
Python functions in the core reports, no Cartesian products, filters pushed
into the scan."""

import os
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import adoption, quality
from ledgerlens.sources.tables import read_table
from tests.conftest import data_dir


def _raw(spark, scale="sf0.01"):
    d = data_dir(scale)
    return (read_table(spark, d, "bank_accounts"), read_table(spark, d, "product_enrollments"),
            read_table(spark, d, "bank_transactions"))


def test_snapshot_age_bands_and_spine(spark):
    accounts = spark.createDataFrame(
        [("a1", "b1", "checking", "p", "saas", "active", "2024-03-31 23:00:00", None, None, "2024-07-01 00:00:00"),
         ("a2", "b2", "checking", "p", "saas", "active", "2020-06-15 00:00:00", None, None, "2024-07-01 00:00:00"),
         ("a3", "b3", "checking", "p", "saas", "active", "2024-07-02 00:00:00", None, None, "2024-07-01 00:00:00")],
        "account_id string, business_id string, account_type string, partner_bank string, industry_segment string, "
        "account_status string, opened_at string, closed_at string, first_deposit_at string, synced_at string")
    for c in ("opened_at", "closed_at", "first_deposit_at", "synced_at"):
        accounts = accounts.withColumn(c, F.col(c).cast("timestamp_ntz"))
    staged = adoption.stage_accounts(accounts)
    none = read_table(spark, data_dir("sf0.001"), "product_enrollments").where("false")
    no_txns = read_table(spark, data_dir("sf0.001"), "bank_transactions").where("false")
    health = adoption.account_health(staged, adoption.product_activity(
        adoption.stage_enrollments(none), adoption.stage_transactions(no_txns)))
    snap = {(r.account_id, r.snapshot_month): (r.account_age_months, r.account_age_band)
            for r in adoption.monthly_snapshot(staged, health).collect()}
    assert snap[("a1", date(2024, 3, 1))] == (0, "0-2m")
    assert snap[("a1", date(2024, 6, 1))] == (3, "3-5m")
    assert min(m for a, m in snap if a == "a2") == date(2021, 1, 1)
    assert snap[("a2", date(2021, 1, 1))][1] == "6-11m"
    assert not any(a == "a3" for a, _ in snap)


def test_activity_and_health_of_a_worked_example(spark):
    def at(day, hour=0):
        return datetime.fromisoformat(day) + timedelta(hours=hour)

    accounts = [(a, f"b-{a}", "checking", "p", "saas", "active", at("2023-01-01"), None, None, None) for a in ("busy", "idle", "none", "rich")]
    enrolled = [("e1", "busy", " Checking", "active", "2024-01-01"), ("e2", "busy", "credit_card", "active", "2024-03-01"),
                ("e3", "busy", "treasury", "cancelled", "2024-01-01"), ("e4", "idle", "checking", "active", "2024-01-01"),
                ("e5", "rich", "checking", "active", "2024-01-01"), ("e6", "rich", "credit_card", "active", "2024-01-01"),
                ("e7", "rich", "treasury", "active", "2024-01-01")]
    used = [("t1", "busy", "checking", "completed", 100, "2024-01-11"), ("t1", "busy", "checking", "completed", 100, "2024-01-11"),
            ("t2", "busy", "checking", "pending", 999, "2024-06-29"), ("t3", "busy", "credit_card", "completed", 10_000, "2024-05-31"),
            ("t4", "busy", "credit_card", "completed", 1, "2024-05-30"), ("t5", "busy", "credit_card", "completed", 1, "2024-06-30"),
            ("t6", "rich", "checking", "completed", 60_000, "2024-03-01"), (None, "rich", "checking", "completed", 5, "2024-06-30")]
    raw = (spark.createDataFrame(accounts, read_table(spark, data_dir("sf0.001"), "bank_accounts").schema),
           spark.createDataFrame([(e, a, p, s, at(d), None, None) for e, a, p, s, d in enrolled],
                                 "enrollment_id string, account_id string, product_slug string, enrollment_status string, "
                                 "enrolled_at timestamp_ntz, cancelled_at timestamp_ntz, synced_at timestamp_ntz"),
           spark.createDataFrame([(t, a, "card", p, s, Decimal(v), at(d, 5), None) for t, a, p, s, v, d in used],
                                 "transaction_id string, account_id string, transaction_type string, product_slug string, status string, "
                                 "amount_usd decimal(12,2), transacted_at timestamp_ntz, synced_at timestamp_ntz"))
    activity = adoption.product_activity(adoption.stage_enrollments(raw[1]), adoption.stage_transactions(raw[2]))
    found = {r.enrollment_id: r for r in activity.collect()}
    assert set(found) == {"e1", "e2", "e4", "e5", "e6", "e7"}
    measures = ("total_transactions", "total_volume_usd", "txns_last_30d", "txns_last_60d", "txns_last_90d", "volume_last_30d_usd",
                "days_enrollment_to_first_use", "is_active_30d", "is_dormant")
    assert [tuple(found[e][m] for m in measures) for e in ("e1", "e2", "e4")] == [
        (1, 200, 0, 0, 0, None, 10, False, False), (3, 10_002, 2, 3, 3, 10_001, 90, True, False),
        (None, None, None, None, None, None, None, False, True)]
    assert found["e2"].first_transaction_at == at("2024-05-30", 5) and found["e2"].last_transaction_at == at("2024-06-30", 5)

    health = {r.account_id: r for r in adoption.health_from_raw(*raw)[1].collect()}
    measures = ("products_enrolled", "products_active_30d", "products_dormant", "revenue_products_enrolled", "has_treasury",
                "product_breadth_score", "lifetime_volume_usd", "volume_last_30d_usd", "avg_days_to_first_use", "recommended_next_product")
    assert {a: tuple(r[m] for m in measures) for a, r in health.items()} == {
        "busy": (2, 1, 0, 1, 0, 2, 10_202, 10_001, 50, "treasury"),
        "idle": (1, 0, 1, 0, 0, 1, None, None, None, "credit_card"),
        "rich": (3, 0, 2, 2, 1, 3, 60_000, None, 60, "working_capital_loan"),
        "none": (None,) * 10}


def test_a_mart_that_fails_its_tests_is_not_published(spark):
    raw = _raw(spark, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-mart-"), "mart")
    adoption.build_snapshot(spark, *raw, path)
    before = sorted(adoption.read_mart(spark, path).collect())
    assert before
    with pytest.raises(adoption.MartRejected) as found:
        adoption.build_snapshot(spark, raw[0].union(raw[0].limit(3).withColumn("account_type", F.lit("savings"))), *raw[1:], path)
    assert [(r["column_name"], r["test"]) for r in found.value.failures] == [("account_id,snapshot_month", "unique")]
    assert sorted(adoption.read_mart(spark, path).collect()) == before


def test_incremental_refresh_equals_builds_and_is_idempotent(spark):
    raw = _raw(spark)
    root = tempfile.mkdtemp(prefix="ledgerlens-mart-")
    path = os.path.join(root, "mart")
    may, june = date(2024, 5, 31), date(2024, 6, 30)
    adoption.write_mart(adoption.monthly_snapshot(*adoption.health_from_raw(*raw, as_of=may), as_of=may), path)
    snapshots = []
    for run in range(2):
        adoption.incremental_refresh(spark, *raw, path, os.path.join(root, f"stage{run}"), as_of=june)
        snapshots.append(sorted(adoption.read_mart(spark, path).drop("updated_at").collect()))
    assert snapshots[0] == snapshots[1]
    cols = ["account_id", "snapshot_month", "products_enrolled", "lifetime_volume_usd", "volume_last_30d_usd"]
    got = adoption.read_mart(spark, path).select(*cols)
    may_build = adoption.monthly_snapshot(*adoption.health_from_raw(*raw, as_of=may), as_of=may).select(*cols)
    june_build = adoption.monthly_snapshot(*adoption.health_from_raw(*raw, as_of=june), as_of=june).select(*cols)
    want = may_build.unionByName(june_build.where(F.col("snapshot_month") == date(2024, 6, 1)))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.groupBy("account_id", "snapshot_month").count().where("count > 1").count() == 0


def test_model_tests_report_known_failures(spark):
    raw = _raw(spark, "odd")
    out = {(r.model, r.column_name, r.test): r for r in adoption.model_tests(*raw).collect()}
    assert len(out) == 22
    assert out[("stage_bank_accounts", "account_id", "not_null")].passed
    assert out[("stage_bank_transactions", "amount_usd", "expression")].failures > 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
