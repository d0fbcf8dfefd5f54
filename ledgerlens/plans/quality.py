"""Data-quality reports and reshaped views over the domain tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.functions.exprs import month_start
from ledgerlens.operators import frames
from ledgerlens.plans import contact
from ledgerlens.plans.payments import CARD_TYPES
from ledgerlens.session import scratch_path
from ledgerlens.sources import files
from ledgerlens.sources.tables import read_table

# Foreign keys among the domain tables: (child table, column, parent table, column).
RELATIONSHIPS = [
    ("card_transactions", "merchant_id", "merchants", "merchant_id"),
    ("card_transactions", "interchange_rate_id", "interchange_rates", "rate_id"),
    ("compliance_cases", "affected_merchant_id", "merchants", "merchant_id"),
    ("merchant_snapshots", "merchant_id", "merchants", "merchant_id"),
    ("settlement_lines", "transaction_id", "card_transactions", "transaction_id"),
    ("agents", "account_id", "cc_accounts", "account_id"),
    ("cc_conversations", "account_id", "cc_accounts", "account_id"),
    ("cc_conversations", "agent_id", "agents", "agent_id"),
    ("cc_events", "agent_id", "agents", "agent_id"),
    ("cc_outcomes", "conversation_id", "cc_conversations", "conversation_id"),
    ("cc_events", "conversation_id", "cc_conversations", "conversation_id"),
    ("product_enrollments", "account_id", "bank_accounts", "account_id"),
    ("bank_transactions", "account_id", "bank_accounts", "account_id"),
]


def reference_integrity(spark, folder, relationships=RELATIONSHIPS):
    """Child rows, orphan rows and orphan keys for every foreign key."""
    tables = {name: read_table(spark, folder, name) for child, _, parent, _ in relationships for name in (child, parent)}
    return frames.integrity(tables, relationships)


def monthly_fee_pivot(txns):
    """Monthly interchange, one column per canonical card type."""
    rows = txns.withColumn("month", month_start("transaction_date"))
    return frames.pivot_sum(rows, "month", "card_type", CARD_TYPES, "interchange_amount_usd")


def kpi_unpivot(kpis):
    """The weekly KPI mart in long form, NULLs kept."""
    return frames.unpivot(kpis, ["account_id", "week_start"],
                          ["avg_handle_time_sec", "csat_avg", "first_call_resolution_rate", "call_volume"])


def run_column_profile(spark, folder):
    return frames.profile(read_table(spark, folder, "card_transactions"))


def run_reference_integrity_check(spark, folder):
    return reference_integrity(spark, folder)


def run_amount_histogram(spark, folder):
    return frames.histogram(read_table(spark, folder, "card_transactions"), "amount_usd", 30)


def run_card_entry_crosstab(spark, folder):
    return frames.crosstab(read_table(spark, folder, "card_transactions"), "card_type", "entry_mode")


def run_monthly_fee_pivot(spark, folder):
    return monthly_fee_pivot(read_table(spark, folder, "card_transactions"))


def run_kpi_unpivot(spark, folder):
    return kpi_unpivot(contact.build_weekly_kpis(spark, folder))


def run_weekly_kpis_build(spark, folder):
    """Build the weekly KPI mart, write it partitioned by week, return the table."""
    path = scratch_path(spark, "weekly_kpis")
    files.write_partitioned(contact.build_weekly_kpis(spark, folder), path, "week_start")
    return spark.read.parquet(path).select("account_id", "week_start", "avg_handle_time_sec", "csat_avg",
                                           "first_call_resolution_rate", "call_volume")


def run_monthly_interchange_mart(spark, folder):
    """Build the issuer-by-month mart, write it partitioned by month, return the table."""
    from ledgerlens.plans.payments import build_monthly_mart
    path = scratch_path(spark, "monthly_interchange")
    files.write_partitioned(build_monthly_mart(spark, folder), path, "month_start")
    return spark.read.parquet(path).select(
        "issuer_id", "month_start", "transaction_count", "total_volume_usd", "total_interchange_usd",
        "avg_interchange_rate", "qualification_rate", "downgrade_rate", "compliance_case_count")



# Reference SQL (DuckDB, tables registered as views under their names)

AMOUNT_HISTOGRAM_SQL = """
WITH v AS (SELECT amount_usd::DOUBLE AS x FROM card_transactions WHERE amount_usd IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 30)) + 1, 30) END::INTEGER AS bin,
             count(*) AS n FROM v, b GROUP BY 1)
SELECT s.bin::INTEGER AS bin, lo + (s.bin - 1) * (hi - lo) / 30 AS bin_low, lo + s.bin * (hi - lo) / 30 AS bin_high,
       coalesce(c.n, 0) AS count
FROM range(1, 31) s(bin) CROSS JOIN b LEFT JOIN c ON c.bin = s.bin
"""

CARD_ENTRY_CROSSTAB_SQL = """
SELECT a.card_type, b.entry_mode, count(t.card_type) AS count
FROM (SELECT DISTINCT card_type FROM card_transactions) a CROSS JOIN (SELECT DISTINCT entry_mode FROM card_transactions) b
LEFT JOIN card_transactions t ON t.card_type = a.card_type AND t.entry_mode = b.entry_mode
GROUP BY 1, 2
"""

MONTHLY_FEE_PIVOT_SQL = """
SELECT date_trunc('month', transaction_date)::DATE AS month,
       sum(interchange_amount_usd) FILTER (WHERE card_type = 'consumer_credit') AS consumer_credit,
       sum(interchange_amount_usd) FILTER (WHERE card_type = 'consumer_debit') AS consumer_debit,
       sum(interchange_amount_usd) FILTER (WHERE card_type = 'commercial_credit') AS commercial_credit,
       sum(interchange_amount_usd) FILTER (WHERE card_type = 'commercial_debit') AS commercial_debit,
       sum(interchange_amount_usd) FILTER (WHERE card_type = 'prepaid') AS prepaid
FROM card_transactions GROUP BY 1
"""

KPI_UNPIVOT_SQL = "WITH " + contact.KPIS_CTE + """
SELECT account_id, week_start, 'avg_handle_time_sec' AS metric, avg_handle_time_sec::DOUBLE AS value FROM kpis
UNION ALL SELECT account_id, week_start, 'csat_avg', csat_avg::DOUBLE FROM kpis
UNION ALL SELECT account_id, week_start, 'first_call_resolution_rate', first_call_resolution_rate::DOUBLE FROM kpis
UNION ALL SELECT account_id, week_start, 'call_volume', call_volume::DOUBLE FROM kpis
"""


REFERENCE_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{ck}' AS child, '{p}.{pk}' AS parent, count({ck}) AS child_rows,
           count({ck}) FILTER (WHERE {ck} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS orphan_rows,
           count(DISTINCT {ck}) FILTER (WHERE {ck} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))
             AS orphan_keys
       FROM {c}""" for c, ck, p, pk in RELATIONSHIPS)

# Spark type names of the card transaction columns, as the profile reports them.
_TXN_TYPES = [("transaction_id", "string"), ("card_number_hash", "string"), ("issuer_id", "string"),
              ("acquirer_id", "string"), ("merchant_id", "string"), ("transaction_date", "timestamp_ntz"),
              ("settlement_date", "date"), ("amount_usd", "decimal(12,2)"), ("card_type", "string"),
              ("entry_mode", "string"), ("is_regulated", "boolean"), ("interchange_rate_id", "string"),
              ("interchange_amount_usd", "decimal(10,4)"), ("expected_interchange_usd", "decimal(10,4)"),
              ("qualification_status", "string"), ("network_id", "string")]

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) - count({c}) AS nulls,
           count(DISTINCT {c}) AS distinct_count, """
    + (f"""avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min,
           quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median,
           quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c}::DOUBLE) AS max"""
       if t.startswith("decimal") else
       "NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min, NULL::DOUBLE AS q1, "
       "NULL::DOUBLE AS median, NULL::DOUBLE AS q3, NULL::DOUBLE AS max")
    + " FROM card_transactions" for c, t in _TXN_TYPES)
