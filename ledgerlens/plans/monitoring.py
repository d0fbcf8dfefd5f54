"""Compliance monitoring over several sources: the monthly indicator dashboard
and the audit of fee schedules applied outside their term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import count_if, month_start, ratio
from ledgerlens.plans.payments import DEBIT_CAP_TYPES, category_migration, debit_cap, latest_extracts
from ledgerlens.sources.tables import (bounded, card_transactions, compliance_cases, interchange_rates,
                                       read_table)

# When each indicator raises an alert. The fee variance is compared with its own history.
ALERTS = {
    "qualification_rate": "value < 0.85",
    "downgrade_rate": "value > 0.15",
    "interchange_variance": "earlier >= 2 and deviation > 0 and abs(value - mean) > 2 * deviation",
    "mcc_migration_rate": "value > 0.05",
    "case_resolution_days": "value > 10",
    "open_case_exposure": "value > 500000",
    "debit_cap_compliance": "value < 1",
}


def weekdays_until(day: str) -> Column:
    """Mondays to Fridays from Monday 1970-01-05 to ``day``, both included."""
    days = F.date_diff(F.col(day), F.lit("1970-01-05").cast("date"))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))


def _transaction_indicators(txns: DataFrame) -> DataFrame:
    in_scope = F.col("is_regulated") & F.col("card_type").isin(*DEBIT_CAP_TYPES) & F.col("amount_usd").isNotNull()
    status = F.col("qualification_status")
    return txns.groupBy(month_start("transaction_date").alias("month_start")).agg(
        F.count("*").alias("rows"), count_if(status == "qualified").alias("qualified"),
        count_if(status == "downgraded").alias("downgraded"),
        F.sum(F.col("interchange_amount_usd") - F.col("expected_interchange_usd")).alias("variance"),
        count_if(in_scope).alias("capped"),
        count_if(in_scope & (F.col("interchange_amount_usd") > debit_cap())).alias("violations")).select(
        "month_start", ratio("qualified", "rows").alias("qualification_rate"),
        ratio("downgraded", "rows").alias("downgrade_rate"),
        F.col("variance").cast("double").alias("interchange_variance"),
        (1 - ratio("violations", "capped")).alias("debit_cap_compliance"))


def _exposure(cases: DataFrame, months: DataFrame) -> DataFrame:
    """Financial impact of the cases open at the end of each of ``months``.

    A case adds its impact in the month it opens and takes it back in the
    month it closes, so one running sum over months gives the open amount.
    """
    opened, closed = month_start("opened_date"), month_start("closed_date")
    impact = F.coalesce("financial_impact_usd", F.lit(0).cast("decimal(12,2)"))
    known = cases.where("opened_date is not null")
    moves = (known.select(opened.alias("month_start"), impact.alias("change"))
             .unionByName(known.where("closed_date is not null")
                          .select(F.greatest(opened, closed).alias("month_start"), (-impact).alias("change")))
             .unionByName(months.select("month_start", F.lit(0).cast("decimal(12,2)").alias("change"))))
    per_month = moves.groupBy("month_start").agg(F.sum("change").alias("change"))
    # one row per month
    total = F.sum("change").over(Window.orderBy("month_start"))
    return per_month.select("month_start", total.cast("double").alias("open_case_exposure"))


def compliance_kpi_dashboard(txns: DataFrame, cases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Seven compliance indicators per month of transactions, with alerts.

    Args:
        txns: card transactions; re-delivered rows count again.
        cases: compliance cases. Resolution time counts weekdays after the
            opening day up to the closing day, and 0 where a case closed first.
        snapshots: monthly merchant extracts.

    Returns:
        ``month_start``, ``kpi``, ``value`` (NULL where there is nothing to
        measure) and ``alert``. Each source is reduced to one row per month
        before the sources meet.
    """
    monthly = _transaction_indicators(txns)
    migrated = category_migration(latest_extracts(snapshots)).groupBy(F.col("month").alias("month_start")).agg(
        ratio(F.sum("changed_merchants"), F.sum("merchants")).alias("mcc_migration_rate"))
    took = F.when(F.col("closed_date") <= F.col("opened_date"), 0).otherwise(
        weekdays_until("closed_date") - weekdays_until("opened_date"))
    resolved = cases.where("closed_date is not null").groupBy(month_start("closed_date").alias("month_start")).agg(
        F.avg(took).alias("case_resolution_days"))
    wide = (monthly.join(migrated, "month_start", "left").join(resolved, "month_start", "left")
            .join(_exposure(cases, monthly), "month_start", "left"))
    long = wide.unpivot("month_start", list(ALERTS), "kpi", "value")
    before = Window.partitionBy("kpi").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    known = long.select("*", F.count("value").over(before).alias("earlier"), F.avg("value").over(before).alias("mean"),
                        F.stddev_samp("value").over(before).alias("deviation"))
    raised = F.coalesce(*(F.when(F.col("kpi") == kpi, F.expr(rule)) for kpi, rule in ALERTS.items()), F.lit(False))
    return known.select("month_start", "kpi", "value", raised.alias("alert"))


def rate_date_audit(txns: DataFrame, rates: DataFrame) -> DataFrame:
    """Transactions priced with a rate that was not in force on their date.

    The rate due is the version with the same name that was in force; of
    several the latest, then the one with the smallest id. Re-delivered
    transactions count once. All versions of a name travel with each rate, so
    the transactions are joined once, and only the misdated ones are shuffled.
    """
    version = F.struct((-F.unix_date("effective_date")).alias("newest"), "rate_id", "effective_date", "end_date",
                       "pct_rate", "flat_fee_usd")
    versions = rates.groupBy("rate_name").agg(F.sort_array(F.collect_set(version)).alias("versions"))
    applied = rates.join(versions, "rate_name", "left").select(
        F.col("rate_id").alias("interchange_rate_id"), "effective_date", "end_date", "versions",
        F.struct("pct_rate", "flat_fee_usd").alias("applied"))
    day = F.to_date("transaction_date")
    misdated = (txns.join(bounded(applied), "interchange_rate_id")
                .where((day < F.col("effective_date")) | (day > F.col("end_date"))).dropDuplicates(["transaction_id"]))
    in_force = F.filter("versions", lambda v: (v["effective_date"] <= day) & (v["end_date"].isNull() | (v["end_date"] >= day)))

    def fee(rate: str) -> Column:
        return (F.col("amount_usd") * F.col(f"{rate}.pct_rate") + F.col(f"{rate}.flat_fee_usd")).cast("decimal(20,6)")

    return misdated.withColumn("due", F.get(in_force, F.lit(0))).select(
        "transaction_id", "acquirer_id", "transaction_date", "interchange_rate_id",
        F.when(day < F.col("effective_date"), "early").otherwise("late").alias("timing"),
        F.col("due.rate_id").alias("due_rate_id"), fee("applied").alias("applied_fee_usd"),
        fee("due").alias("due_fee_usd"), (fee("applied") - fee("due")).cast("decimal(21,6)").alias("overcharge_usd"))


def run_compliance_kpi_dashboard(spark, folder):
    return compliance_kpi_dashboard(card_transactions(spark, folder), compliance_cases(spark, folder),
                                    read_table(spark, folder, "merchant_snapshots"))


def run_rate_date_audit(spark, folder):
    return rate_date_audit(card_transactions(spark, folder), interchange_rates(spark, folder))


COMPLIANCE_KPI_DASHBOARD_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS m FROM card_transactions),
extracts AS (SELECT DISTINCT ON (merchant_id, snapshot_month) * FROM merchant_snapshots
             ORDER BY merchant_id, snapshot_month, extracted_at DESC, snapshot_id DESC),
moved AS (SELECT snapshot_month AS m, coalesce(mcc <> lag(mcc) OVER (
          PARTITION BY merchant_id ORDER BY snapshot_month), false) AS changed FROM extracts),
took AS (SELECT date_trunc('month', closed_date)::DATE AS m,
                (SELECT count(*) FROM range(opened_date + INTERVAL 1 DAY, closed_date + INTERVAL 1 DAY, INTERVAL 1 DAY) d(d)
                 WHERE isodow(d) < 6) AS days
         FROM compliance_cases WHERE closed_date IS NOT NULL AND opened_date IS NOT NULL),
t AS (SELECT date_trunc('month', transaction_date)::DATE AS m, *,
             coalesce(is_regulated AND card_type IN ('consumer_debit', 'prepaid') AND amount_usd IS NOT NULL, false) AS capped
      FROM card_transactions),
v AS (
  SELECT m, 'qualification_rate' AS kpi, avg((qualification_status IS NOT DISTINCT FROM 'qualified')::INT) AS value FROM t GROUP BY m
  UNION ALL
  SELECT m, 'downgrade_rate', avg((qualification_status IS NOT DISTINCT FROM 'downgraded')::INT) FROM t GROUP BY m
  UNION ALL
  SELECT m, 'interchange_variance', sum(interchange_amount_usd - expected_interchange_usd)::DOUBLE FROM t GROUP BY m
  UNION ALL
  SELECT m, 'debit_cap_compliance',
         avg((interchange_amount_usd IS NULL OR interchange_amount_usd <= 0.22 + 0.0005 * amount_usd)::INT) FILTER (capped)
  FROM t GROUP BY m
  UNION ALL
  SELECT m, 'mcc_migration_rate', (SELECT avg(changed::INT) FROM moved WHERE moved.m = months.m) FROM months
  UNION ALL
  SELECT m, 'case_resolution_days', (SELECT avg(days) FROM took WHERE took.m = months.m) FROM months
  UNION ALL
  SELECT m, 'open_case_exposure', (
    SELECT coalesce(sum(financial_impact_usd), 0)::DOUBLE FROM compliance_cases
    WHERE opened_date <= last_day(m) AND (closed_date IS NULL OR closed_date > last_day(m))) FROM months)
SELECT m AS month_start, kpi, value, coalesce(CASE kpi
         WHEN 'qualification_rate' THEN value < 0.85 WHEN 'downgrade_rate' THEN value > 0.15
         WHEN 'mcc_migration_rate' THEN value > 0.05 WHEN 'case_resolution_days' THEN value > 10
         WHEN 'open_case_exposure' THEN value > 500000 WHEN 'debit_cap_compliance' THEN value < 1
         ELSE (SELECT count(*) > 1 AND stddev_samp(e.value) > 0 AND abs(v.value - avg(e.value)) > 2 * stddev_samp(e.value)
               FROM v e WHERE e.kpi = v.kpi AND e.m < v.m AND e.value IS NOT NULL) END, false) AS alert
FROM v
"""

RATE_DATE_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) *, transaction_date::DATE AS day FROM card_transactions),
due AS (SELECT DISTINCT ON (transaction_id) t.transaction_id, d.*
        FROM t JOIN interchange_rates a ON a.rate_id = t.interchange_rate_id
        JOIN interchange_rates d ON d.rate_name = a.rate_name AND day >= d.effective_date
                                 AND day <= coalesce(d.end_date, DATE '9999-12-31')
        ORDER BY transaction_id, d.effective_date DESC, d.rate_id)
SELECT t.transaction_id, t.acquirer_id, t.transaction_date, t.interchange_rate_id,
       CASE WHEN day < a.effective_date THEN 'early' ELSE 'late' END AS timing, due.rate_id AS due_rate_id,
       amount_usd * a.pct_rate + a.flat_fee_usd AS applied_fee_usd,
       amount_usd * due.pct_rate + due.flat_fee_usd AS due_fee_usd,
       (amount_usd * a.pct_rate + a.flat_fee_usd) - (amount_usd * due.pct_rate + due.flat_fee_usd) AS overcharge_usd
FROM t JOIN interchange_rates a ON a.rate_id = t.interchange_rate_id LEFT JOIN due USING (transaction_id)
WHERE NOT (day >= a.effective_date AND day <= coalesce(a.end_date, DATE '9999-12-31'))
"""
