"""Business-banking product adoption: staging, activity, health and a
monthly account snapshot mart with incremental refresh and data tests.

The chain is lazy until the mart is written: staging shuffles nothing,
product activity aggregates transactions on (account, product), account
health aggregates on account, and the snapshot explodes each account over
its months. The mart is stored as Parquet partitioned by ``snapshot_month``
with files sorted by ``industry_segment``, so a monthly refresh rewrites one
partition only.
"""

from __future__ import annotations

import os
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import AS_OF
from ledgerlens.functions.exprs import count_if, date_lit, month_start, months_crossed, norm_label
from ledgerlens.sources import tables as _t
from ledgerlens.sources.files import merge_partitions, stored
from ledgerlens.session import scratch_path

# Accepted labels of the raw sources.
ACCOUNT_TYPES = ["checking", "savings"]
ACCOUNT_STATUSES = ["active", "suspended", "closed"]
INDUSTRY_SEGMENTS = ["saas", "ecommerce", "agency", "vc_fund", "crypto", "other"]
PRODUCTS = ["checking", "savings", "credit_card", "treasury", "working_capital_loan",
            "venture_debt", "bill_pay", "invoicing", "expense_management"]
ENROLLMENT_STATUSES = ["active", "cancelled", "pending"]
REVENUE_PRODUCTS = ["credit_card", "treasury", "working_capital_loan", "venture_debt"]

SPINE_FLOOR = date(2021, 1, 1)


# --------------------------------------------------------------------------
# Staging
# --------------------------------------------------------------------------

def stage_accounts(raw: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Drop missing ids, normalise labels, days to first deposit, active flag.

    ``is_active`` tests the raw status, so a padded or re-cased value stages
    as 'active' but is not flagged active.
    """
    first = F.coalesce(F.to_date("first_deposit_at"), date_lit(as_of))
    return raw.where(F.col("account_id").isNotNull()).select(
        "account_id", "business_id",
        norm_label("account_type").alias("account_type"),
        norm_label("partner_bank").alias("partner_bank"),
        norm_label("industry_segment").alias("industry_segment"),
        norm_label("account_status").alias("account_status"),
        "opened_at", "closed_at", "first_deposit_at",
        F.datediff(first, F.to_date("opened_at")).alias("days_to_first_deposit"),
        F.coalesce(F.col("account_status") == "active", F.lit(False)).alias("is_active"),
        "synced_at")


def stage_enrollments(raw: DataFrame) -> DataFrame:
    """Require account and product, normalise labels, flag current enrollment."""
    return raw.where(F.col("account_id").isNotNull() & F.col("product_slug").isNotNull()).select(
        "enrollment_id", "account_id", norm_label("product_slug").alias("product_slug"),
        norm_label("enrollment_status").alias("enrollment_status"), "enrolled_at", "cancelled_at",
        F.coalesce(F.col("enrollment_status") == "active", F.lit(False)).alias("is_currently_enrolled"),
        "synced_at")


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Drop missing ids and raw 'failed' rows, normalise labels, date and completed flag."""
    return raw.where(F.col("transaction_id").isNotNull() & F.col("status").isNotNull()
                     & (F.col("status") != "failed")).select(
        "transaction_id", "account_id", norm_label("transaction_type").alias("transaction_type"),
        norm_label("product_slug").alias("product_slug"), norm_label("status").alias("status"),
        "amount_usd", "transacted_at", F.to_date("transacted_at").alias("transacted_date"),
        (F.col("status") == "completed").alias("is_completed"), "synced_at")


# --------------------------------------------------------------------------
# Activity and health
# --------------------------------------------------------------------------

def product_activity(enrollments: DataFrame, txns: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Per current enrollment, activity from completed transactions."""
    d = F.col("transacted_date")
    since = {n: F.date_sub(date_lit(as_of), n) for n in (30, 60, 90)}
    use = txns.where(F.col("is_completed")).groupBy("account_id", "product_slug").agg(
        F.min("transacted_at").alias("first_transaction_at"),
        F.max("transacted_at").alias("last_transaction_at"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.sum("amount_usd").alias("total_volume_usd"),
        count_if(d >= since[30]).alias("txns_last_30d"),
        count_if(d >= since[60]).alias("txns_last_60d"),
        count_if(d >= since[90]).alias("txns_last_90d"),
        F.sum(F.when(d >= since[30], F.col("amount_usd"))).alias("volume_last_30d_usd"))
    cur = enrollments.where(F.col("is_currently_enrolled")).select(
        "enrollment_id", "account_id", "product_slug", "enrolled_at")
    out = cur.join(use, ["account_id", "product_slug"], "left")
    return out.select(
        "enrollment_id", "account_id", "product_slug", "enrolled_at", "first_transaction_at",
        "last_transaction_at", "total_transactions", "total_volume_usd", "txns_last_30d",
        "txns_last_60d", "txns_last_90d", "volume_last_30d_usd",
        F.datediff(F.to_date("first_transaction_at"), F.to_date("enrolled_at")).alias(
            "days_enrollment_to_first_use"),
        F.coalesce(F.col("txns_last_30d") > 0, F.lit(False)).alias("is_active_30d"),
        F.col("first_transaction_at").isNull().alias("is_dormant"))


HAS_FLAGS = [("has_checking", "checking"), ("has_credit_card", "credit_card"),
             ("has_treasury", "treasury"), ("has_loan", "working_capital_loan"),
             ("has_bill_pay", "bill_pay"), ("has_invoicing", "invoicing")]


def account_health(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Roll product activity up to each staged account.

    An account without any current enrollment keeps NULL measures (not 0).
    The next product to offer is the first matching rule.
    """
    rows = accounts.select("account_id").join(activity, "account_id", "left")
    p = F.col("product_slug")
    has_any = F.count("enrollment_id") > 0
    aggs = [
        F.when(has_any, F.count_distinct(p)).alias("products_enrolled"),
        F.when(has_any, F.count_distinct(F.when(F.col("is_active_30d"), p))).alias("products_active_30d"),
        F.when(has_any, F.count_distinct(F.when(F.col("is_dormant"), p))).alias("products_dormant"),
        F.when(has_any, F.count_distinct(F.when(p.isin(*REVENUE_PRODUCTS), p))).alias("revenue_products_enrolled"),
    ]
    aggs += [F.when(has_any, F.max(F.when(p == prod, 1).otherwise(0))).cast("int").alias(name)
             for name, prod in HAS_FLAGS]
    aggs += [F.sum("total_volume_usd").alias("lifetime_volume_usd"),
             F.sum("volume_last_30d_usd").alias("volume_last_30d_usd"),
             F.avg("days_enrollment_to_first_use").alias("avg_days_to_first_use")]
    agg = rows.groupBy("account_id").agg(*aggs)
    breadth = sum((F.col(name) for name, _ in HAS_FLAGS), F.lit(0)).cast("int")
    c = {name: F.col(name) for name, _ in HAS_FLAGS}
    nxt = (F.when((c["has_checking"] == 1) & (c["has_credit_card"] == 0), "credit_card")
           .when((c["has_credit_card"] == 1) & (c["has_treasury"] == 0)
                 & (F.col("volume_last_30d_usd") > 10000), "treasury")
           .when((c["has_checking"] == 1) & (c["has_loan"] == 0)
                 & (F.col("lifetime_volume_usd") > 50000), "working_capital_loan")
           .when((c["has_checking"] == 1) & (c["has_bill_pay"] == 0), "bill_pay"))
    return agg.select(
        "account_id", "products_enrolled", "products_active_30d", "products_dormant",
        "revenue_products_enrolled", *[n for n, _ in HAS_FLAGS],
        breadth.alias("product_breadth_score"), "lifetime_volume_usd", "volume_last_30d_usd",
        "avg_days_to_first_use", nxt.alias("recommended_next_product"))


def health_from_raw(raw_accounts, raw_enrollments, raw_txns, as_of: date = AS_OF):
    """Stage the three sources and build account health; returns (staged accounts, health)."""
    accounts = stage_accounts(raw_accounts, as_of)
    activity = product_activity(stage_enrollments(raw_enrollments), stage_transactions(raw_txns), as_of)
    return accounts, account_health(accounts, activity)


# --------------------------------------------------------------------------
# Monthly snapshot mart
# --------------------------------------------------------------------------

MART_COLUMNS = [
    "account_id", "snapshot_month", "business_id", "industry_segment", "account_type", "partner_bank",
    "account_status", "is_active", "cohort_month", "account_age_months", "account_age_band",
    "products_enrolled", "products_active_30d", "products_dormant", "revenue_products_enrolled",
    "product_breadth_score", "lifetime_volume_usd", "volume_last_30d_usd", "avg_days_to_first_use",
    "days_to_first_deposit", "recommended_next_product", "updated_at"]


def monthly_snapshot(accounts: DataFrame, health: DataFrame, as_of: date = AS_OF,
                     months: tuple[date, date] | None = None, floor: date = SPINE_FLOOR) -> DataFrame:
    """Account x month rows from the later of ``floor`` and the opening month
    through the month of ``as_of`` (or only the months in ``months``).

    Health facts are the current ones repeated in every month; a history of
    point-in-time facts comes from running the monthly refresh each month.
    """
    start = F.greatest(F.trunc("opened_at", "month"), date_lit(floor))
    end = F.trunc(date_lit(as_of), "month")
    if months is not None:
        start = F.greatest(start, date_lit(months[0]))
        end = F.least(end, date_lit(months[1]))
    acc = accounts.where((F.to_date("opened_at") <= date_lit(as_of)) & (start <= end))
    spine = acc.withColumn("snapshot_month", F.explode(F.sequence(start, end, F.expr("interval 1 month"))))
    age = months_crossed("opened_at", "snapshot_month")
    band = (F.when(age <= 2, "0-2m").when(age <= 5, "3-5m").when(age <= 11, "6-11m").otherwise("12m+"))
    out = spine.join(health, "account_id", "left")
    return out.select(
        "account_id", "snapshot_month", "business_id", "industry_segment", "account_type", "partner_bank",
        "account_status", "is_active", F.trunc("opened_at", "month").alias("cohort_month"),
        age.alias("account_age_months"), band.alias("account_age_band"),
        "products_enrolled", "products_active_30d", "products_dormant", "revenue_products_enrolled",
        "product_breadth_score", "lifetime_volume_usd", "volume_last_30d_usd", "avg_days_to_first_use",
        "days_to_first_deposit", "recommended_next_product", F.localtimestamp().alias("updated_at"))


def write_mart(mart: DataFrame, path: str) -> None:
    """Write the mart partitioned by month with files clustered by segment.

    Dynamic partition overwrite replaces only the months present in ``mart``.
    """
    (mart.hint("rebalance", "snapshot_month").sortWithinPartitions("snapshot_month", "industry_segment")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_month").parquet(path))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


class MartRejected(ValueError):
    """A mart that fails its own data tests; ``failures`` lists them."""

    def __init__(self, failures: list):
        super().__init__("; ".join(f"{r['test']} of {r['column_name']}: {r['failures']}" for r in failures))
        self.failures = failures


def publish(candidate: DataFrame, path: str) -> None:
    """Replace the mart's months by those of ``candidate`` if it passes the mart's tests.

    The tests and the published files both read a stored copy, so what was
    tested is what is published. Otherwise ``path`` stays as it was, and
    :class:`MartRejected` tells what failed.
    """
    written = stored(candidate, "mart-candidate")
    failures = with_verdict(mart_tests(written)).where("not passed").collect()
    if failures:
        raise MartRejected(failures)
    write_mart(written, path)


def build_snapshot(spark, raw_accounts, raw_enrollments, raw_txns, path: str,
                   as_of: date = AS_OF) -> DataFrame:
    """Full build: stage, compute health, test the mart, publish it.

    Returns the results of the staging models' tests, which do not hold the
    mart back: the sources are known to have flaws.
    """
    accounts, health = health_from_raw(raw_accounts, raw_enrollments, raw_txns, as_of)
    publish(monthly_snapshot(accounts, health, as_of), path)
    return model_tests(raw_accounts, raw_enrollments, raw_txns, as_of=as_of)


def incremental_refresh(spark, raw_accounts, raw_enrollments, raw_txns, path: str, staging: str,
                        as_of: date = AS_OF) -> None:
    """Recompute only the month of ``as_of`` and merge it on (account_id,
    snapshot_month): matches are replaced, new keys inserted, other months
    untouched. Rerunning the same month changes nothing."""
    month = date(as_of.year, as_of.month, 1)
    accounts, health = health_from_raw(raw_accounts, raw_enrollments, raw_txns, as_of)
    updates = monthly_snapshot(accounts, health, as_of, months=(month, month))
    merge_partitions(spark, updates, path, staging, keys=["account_id", "snapshot_month"],
                     partition="snapshot_month", sort=["snapshot_month", "industry_segment"])


# --------------------------------------------------------------------------
# Data tests
# --------------------------------------------------------------------------

def _test_rows(model: str, rows: list[tuple[str, str, F.Column]]) -> list:
    return [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.lit(t).alias("test"),
                     e.cast("bigint").alias("failures")) for c, t, e in rows]


def _column_tests(df: DataFrame, model: str, not_null=(), accepted=(), expressions=()) -> DataFrame:
    """not_null, accepted_values and expression tests of one model in one aggregate."""
    specs = [(c, "not_null", count_if(F.col(c).isNull())) for c in not_null]
    specs += [(c, "accepted_values", F.count_distinct(F.when(~F.col(c).isin(*vals), F.col(c))))
              for c, vals in accepted]
    specs += [(c, "expression", count_if(~pred)) for c, pred in expressions]
    return df.agg(F.array(*_test_rows(model, specs)).alias("t")).select(F.explode("t").alias("t")).select("t.*")


def _unique_test(df: DataFrame, model: str, cols: list[str]) -> DataFrame:
    rep = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    if len(cols) == 1:
        rep = rep.where(F.col(cols[0]).isNotNull())
    return rep.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(",".join(cols)).alias("column_name"),
        F.lit("unique").alias("test"), F.col("failures").cast("bigint"))


def _relationship_test(child: DataFrame, model: str, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    orphans = child.where(F.col(col).isNotNull()).join(
        parent.select(F.col(pcol).alias(col)).distinct(), col, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(col).alias("column_name"),
        F.lit("relationships").alias("test"), F.col("failures").cast("bigint"))


def model_tests(raw_accounts, raw_enrollments, raw_txns, mart: DataFrame | None = None,
                as_of: date = AS_OF) -> DataFrame:
    """Run the adoption models' data tests; one row per test with failures.

    Failures count offending rows for not_null, relationships and expression
    tests, and distinct offending values for unique and accepted_values.
    NULL passes every test but not_null.
    """
    acc = stage_accounts(raw_accounts, as_of)
    enr = stage_enrollments(raw_enrollments)
    txn = stage_transactions(raw_txns)
    parts = [
        _unique_test(acc, "stage_bank_accounts", ["account_id"]),
        _column_tests(acc, "stage_bank_accounts", not_null=["account_id", "business_id", "opened_at"],
                      accepted=[("account_type", ACCOUNT_TYPES), ("account_status", ACCOUNT_STATUSES),
                                ("industry_segment", INDUSTRY_SEGMENTS)]),
        _unique_test(enr, "stage_enrollments", ["enrollment_id"]),
        _column_tests(enr, "stage_enrollments",
                      not_null=["enrollment_id", "account_id", "product_slug", "enrolled_at"],
                      accepted=[("product_slug", PRODUCTS), ("enrollment_status", ENROLLMENT_STATUSES)]),
        _relationship_test(enr, "stage_enrollments", "account_id", acc, "account_id"),
        _unique_test(txn, "stage_bank_transactions", ["transaction_id"]),
        _column_tests(txn, "stage_bank_transactions",
                      not_null=["transaction_id", "account_id", "amount_usd", "transacted_at"],
                      expressions=[("amount_usd", F.col("amount_usd") >= 0)]),
        _relationship_test(txn, "stage_bank_transactions", "account_id", acc, "account_id"),
    ]
    if mart is not None:
        parts.append(mart_tests(mart))
    return with_verdict(reduce(DataFrame.unionByName, parts))


def mart_tests(mart: DataFrame) -> DataFrame:
    model = "account_adoption_snapshot"
    return _column_tests(mart, model, not_null=["account_id", "snapshot_month", "cohort_month"]).unionByName(
        _unique_test(mart, model, ["account_id", "snapshot_month"]))


def with_verdict(tests: DataFrame) -> DataFrame:
    return tests.withColumn("passed", F.col("failures") == 0)


# --------------------------------------------------------------------------
# Cohort retention
# --------------------------------------------------------------------------

def cohort_retention(accounts: DataFrame, txns: DataFrame, periods=(30, 60, 90)) -> DataFrame:
    """Share of each opening-month and segment cohort active within N days."""
    a = accounts.select("account_id", "opened_at", "industry_segment",
                        F.trunc("opened_at", "month").alias("cohort_month"))
    t = txns.where(F.col("is_completed")).select("account_id", "transacted_at")
    j = a.join(t, "account_id", "left")
    within = {d: (F.col("transacted_at") >= F.col("opened_at"))
              & (F.col("transacted_at") < F.col("opened_at") + F.expr(f"interval {d} days")) for d in periods}
    per = j.groupBy("account_id", "cohort_month", "industry_segment").agg(
        *[F.max(F.coalesce(within[d], F.lit(False))).alias(f"a{d}") for d in periods])
    agg = per.groupBy("cohort_month", "industry_segment").agg(
        F.count(F.lit(1)).alias("cohort_size"), *[count_if(F.col(f"a{d}")).alias(f"active_{d}d") for d in periods])
    return agg.select("cohort_month", "industry_segment", "cohort_size",
                      *[f"active_{d}d" for d in periods],
                      *[(F.col(f"active_{d}d") / F.col("cohort_size")).alias(f"retention_{d}d") for d in periods])


def product_enrollment_funnel(enrollments: DataFrame, txns: DataFrame, days: tuple = (7, 30, 90)) -> DataFrame:
    """Share of enrollments that used their product soon after enrolling.

    Per product and enrollment month, counts the staged enrollments followed
    by a completed transaction of the same account and product within each
    number of 24-hour days. Equal enrollment times are joined once and only
    the first use of each is kept, so repeated transactions change nothing.
    """
    keys = ["account_id", "product_slug", "enrolled_at"]
    starts = enrollments.groupBy(*keys).agg(F.count("*").alias("n"))
    used = txns.where("is_completed").select(F.col("account_id").alias("a"), F.col("product_slug").alias("p"), "transacted_at")

    def until(n: int) -> Column:
        return F.col("enrolled_at") + F.expr(f"interval {n} days")

    soon = ((F.col("account_id") == F.col("a")) & (F.col("product_slug") == F.col("p"))
            & (F.col("transacted_at") >= F.col("enrolled_at")) & (F.col("transacted_at") < until(max(days))))
    first = starts.join(used, soon, "left").groupBy(*keys, "n").agg(F.min("transacted_at").alias("first_use"))
    counts = first.groupBy("product_slug", month_start("enrolled_at").alias("enrollment_month")).agg(
        F.sum("n").alias("enrollments"),
        *(F.sum(F.when(F.col("first_use") < until(n), F.col("n")).otherwise(0)).alias(f"used_{n}d") for n in days))
    return counts.select("*", *((F.col(f"used_{n}d") / F.col("enrollments")).alias(f"share_{n}d") for n in days))


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def _raw(spark, folder):
    return (_t.read_table(spark, folder, "bank_accounts"), _t.read_table(spark, folder, "product_enrollments"),
            _t.read_table(spark, folder, "bank_transactions"))


def run_stage_bank_accounts(spark, folder):
    return stage_accounts(_raw(spark, folder)[0])


def run_stage_enrollments(spark, folder):
    return stage_enrollments(_raw(spark, folder)[1])


def run_stage_bank_transactions(spark, folder):
    return stage_transactions(_raw(spark, folder)[2])


def run_product_activity(spark, folder):
    _a, e, t = _raw(spark, folder)
    return product_activity(stage_enrollments(e), stage_transactions(t))


def run_account_health_signals(spark, folder):
    return health_from_raw(*_raw(spark, folder))[1]


def run_adoption_snapshot_build(spark, folder):
    """Build, test and publish the mart in a fresh folder under the shared
    checkpoint folder, and return the published table."""
    path = scratch_path(spark, "adoption_mart")
    build_snapshot(spark, *_raw(spark, folder), path)
    return read_mart(spark, path).select(*MART_COLUMNS)


def run_adoption_incremental_refresh(spark, folder):
    """Full build as of 2024-05-31, then the June refresh twice (a rerun)."""
    raw = _raw(spark, folder)
    root = scratch_path(spark, "adoption_refresh")
    path = os.path.join(root, "mart")
    write_mart(monthly_snapshot(*health_from_raw(*raw, as_of=date(2024, 5, 31)), as_of=date(2024, 5, 31)), path)
    for run in range(2):
        incremental_refresh(spark, *raw, path, os.path.join(root, f"staging-{run}"), as_of=AS_OF)
    return read_mart(spark, path).select(
        "account_id", "snapshot_month", "account_age_months", "account_age_band", "products_enrolled",
        "products_active_30d", "lifetime_volume_usd", "volume_last_30d_usd", "recommended_next_product")


def run_adoption_model_tests(spark, folder):
    raw = _raw(spark, folder)
    accounts, health = health_from_raw(*raw)
    return model_tests(*raw, mart=monthly_snapshot(accounts, health))


def run_product_enrollment_funnel(spark, folder):
    return product_enrollment_funnel(stage_enrollments(_t.read_table(spark, folder, "product_enrollments")),
                                     stage_transactions(_t.read_table(spark, folder, "bank_transactions")))


def run_cohort_retention(spark, folder):
    a, _e, t = _raw(spark, folder)
    return cohort_retention(stage_accounts(a), stage_transactions(t))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

STAGE_BANK_ACCOUNTS_SQL = """
SELECT account_id, business_id, lower(trim(account_type, ' ')) AS account_type,
       lower(trim(partner_bank, ' ')) AS partner_bank, lower(trim(industry_segment, ' ')) AS industry_segment,
       lower(trim(account_status, ' ')) AS account_status, opened_at, closed_at, first_deposit_at,
       date_diff('day', opened_at::DATE, coalesce(first_deposit_at::DATE, DATE '2024-06-30'))::INTEGER
         AS days_to_first_deposit,
       coalesce(account_status = 'active', false) AS is_active, synced_at
FROM bank_accounts WHERE account_id IS NOT NULL
"""

STAGE_ENROLLMENTS_SQL = """
SELECT enrollment_id, account_id, lower(trim(product_slug, ' ')) AS product_slug,
       lower(trim(enrollment_status, ' ')) AS enrollment_status, enrolled_at, cancelled_at,
       coalesce(enrollment_status = 'active', false) AS is_currently_enrolled, synced_at
FROM product_enrollments WHERE account_id IS NOT NULL AND product_slug IS NOT NULL
"""

STAGE_BANK_TRANSACTIONS_SQL = """
SELECT transaction_id, account_id, lower(trim(transaction_type, ' ')) AS transaction_type,
       lower(trim(product_slug, ' ')) AS product_slug, lower(trim(status, ' ')) AS status, amount_usd, transacted_at,
       transacted_at::DATE AS transacted_date, status = 'completed' AS is_completed, synced_at
FROM bank_transactions WHERE transaction_id IS NOT NULL AND status IS NOT NULL AND status <> 'failed'
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT account_id, opened_at, lower(trim(industry_segment, ' ')) AS industry_segment,
                  date_trunc('month', opened_at)::DATE AS cohort_month
           FROM bank_accounts WHERE account_id IS NOT NULL),
t AS (SELECT account_id, transacted_at FROM bank_transactions
      WHERE transaction_id IS NOT NULL AND status = 'completed'),
per AS (SELECT a.account_id, a.cohort_month, a.industry_segment,
               coalesce(bool_or(t.transacted_at >= a.opened_at AND t.transacted_at < a.opened_at + INTERVAL 30 DAY), false) a30,
               coalesce(bool_or(t.transacted_at >= a.opened_at AND t.transacted_at < a.opened_at + INTERVAL 60 DAY), false) a60,
               coalesce(bool_or(t.transacted_at >= a.opened_at AND t.transacted_at < a.opened_at + INTERVAL 90 DAY), false) a90
        FROM a LEFT JOIN t ON a.account_id = t.account_id GROUP BY 1, 2, 3)
SELECT cohort_month, industry_segment, count(*) AS cohort_size, count(*) FILTER (WHERE a30) AS active_30d,
       count(*) FILTER (WHERE a60) AS active_60d, count(*) FILTER (WHERE a90) AS active_90d,
       (count(*) FILTER (WHERE a30))::DOUBLE / count(*) AS retention_30d,
       (count(*) FILTER (WHERE a60))::DOUBLE / count(*) AS retention_60d,
       (count(*) FILTER (WHERE a90))::DOUBLE / count(*) AS retention_90d
FROM per GROUP BY 1, 2
"""

PRODUCT_ENROLLMENT_FUNNEL_SQL = """
WITH e AS (SELECT row_number() OVER () AS id, account_id, lower(trim(product_slug)) AS product_slug, enrolled_at
           FROM product_enrollments WHERE account_id IS NOT NULL AND product_slug IS NOT NULL),
u AS (SELECT id, min(epoch_us(transacted_at) - epoch_us(enrolled_at)) / 86400e6 AS days
      FROM e JOIN bank_transactions b ON b.account_id = e.account_id AND lower(trim(b.product_slug)) = e.product_slug
      WHERE status = 'completed' AND transaction_id IS NOT NULL AND transacted_at >= enrolled_at GROUP BY 1)
SELECT product_slug, date_trunc('month', enrolled_at)::DATE AS enrollment_month, count(*) AS enrollments,
       count(*) FILTER (days < 7) AS used_7d, count(*) FILTER (days < 30) AS used_30d, count(*) FILTER (days < 90) AS used_90d,
       used_7d / count(*) AS share_7d, used_30d / count(*) AS share_30d, used_90d / count(*) AS share_90d
FROM e LEFT JOIN u USING (id) GROUP BY 1, 2
"""
