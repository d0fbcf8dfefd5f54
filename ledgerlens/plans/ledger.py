"""The transaction ledger: reconciliation with settlement statements, pages for
auditors and JSON export; daily issuer anomalies, and the load of race results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.positions import SortedTable
from ledgerlens.session import scratch_path
from ledgerlens.sources import files
from ledgerlens.sources.tables import CARD_TRANSACTION_SCHEMA, card_transactions, read_table


def settlement_reconciliation(txns: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify every transaction that the ledger or a statement holds.

    Re-delivered rows count once on either side. Statement lines are summed
    per transaction before the two sides meet in a full outer join.
    """
    ledger = txns.dropDuplicates(["transaction_id"]).select(
        "transaction_id", F.col("acquirer_id").alias("own"), F.col("amount_usd").alias("authorised_amount_usd"),
        "settlement_date", F.lit(True).alias("known"))
    stated = lines.dropDuplicates(["line_id"]).groupBy("transaction_id").agg(
        F.min("acquirer_id").alias("other"), F.count("*").alias("lines"),
        F.sum("settled_amount_usd").cast("decimal(22,2)").alias("settled_amount_usd"))
    difference = F.col("settled_amount_usd") - F.col("authorised_amount_usd")
    status = (F.when(F.col("known").isNull(), "unknown")
              .when(F.col("lines").isNull() & F.col("settlement_date").isNull(), "pending")
              .when(F.col("lines").isNull(), "missing")
              .when(F.col("authorised_amount_usd").isNull(), "no_amount")
              .when(difference == 0, "matched").otherwise("mismatch"))
    return ledger.join(stated, "transaction_id", "full").select(
        "transaction_id", F.when(F.col("known"), F.col("own")).otherwise(F.col("other")).alias("acquirer_id"), "authorised_amount_usd",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("line_count"), "settled_amount_usd",
        difference.cast("decimal(23,2)").alias("difference_usd"), status.alias("status"))


def ledger_in_order(txns: DataFrame) -> SortedTable:
    """The ledger by time and transaction id, for auditors who ask for lines by position.

    ``copy`` must tell re-delivered rows apart, so that any number of them can
    be dealt to several tasks.
    """
    return SortedTable(txns.select("transaction_id", "transaction_date", "acquirer_id", "merchant_id", "amount_usd", "copy"),
                       ["transaction_date", "transaction_id", "copy"])


def ledger_pages(txns: DataFrame, lines: int = 1000) -> DataFrame:
    """Number the whole ledger in time order and cut it into pages of ``lines`` lines."""
    page = F.floor((F.col("position") - 1) / lines).cast("long") + 1
    return ledger_in_order(txns).numbered().select(
        "position", page.alias("page_no"), "transaction_id", "transaction_date", "acquirer_id", "merchant_id", "amount_usd")


def acquirer_outstanding_balance(txns: DataFrame, lines: DataFrame) -> DataFrame:
    """Per acquirer and day, amounts authorised and settled and what is still open.

    The running balance is taken over daily totals, so a task holds one row
    per day of an acquirer and not its transactions.
    """
    zero = F.lit(0).cast("decimal(12,2)")
    authorised = txns.dropDuplicates(["transaction_id"]).select(
        "acquirer_id", F.to_date("transaction_date").alias("balance_date"),
        F.coalesce("amount_usd", zero).alias("authorised"), zero.alias("settled"))
    settled = lines.dropDuplicates(["line_id"]).select(
        "acquirer_id", F.col("statement_date").alias("balance_date"), zero.alias("authorised"),
        F.coalesce("settled_amount_usd", zero).alias("settled"))
    days = authorised.unionByName(settled).groupBy("acquirer_id", "balance_date").agg(
        F.sum("authorised").cast("decimal(22,2)").alias("authorised_usd"),
        F.sum("settled").cast("decimal(22,2)").alias("settled_usd"))
    so_far = Window.partitionBy("acquirer_id").orderBy("balance_date")
    open_ = F.sum(F.col("authorised_usd") - F.col("settled_usd")).over(so_far)
    return days.withColumn("outstanding_usd", open_.cast("decimal(22,2)"))


def member_net_positions(txns: DataFrame) -> DataFrame:
    """What each issuer and acquirer receives or owes on a settlement date.

    The issuer pays the amount to the acquirer, which pays the interchange
    back, so the positions of a date add up to zero. Re-delivered rows count
    once. Totals per pair of members are taken first and serve both sides.
    """
    pairs = (txns.where("settlement_date is not null").dropDuplicates(["transaction_id"])
             .groupBy("settlement_date", "issuer_id", "acquirer_id").agg(
                 F.count("*").alias("n"), F.coalesce(F.sum("amount_usd"), F.lit(0)).alias("amount"),
                 F.coalesce(F.sum("interchange_amount_usd"), F.lit(0)).alias("interchange")))
    members = F.explode(F.array(*(F.struct(F.lit(kind).alias("member_type"), F.col(f"{kind}_id").alias("member_id"))
                                  for kind in ("issuer", "acquirer"))))
    totals = pairs.select("*", members.alias("m")).groupBy("settlement_date", "m.member_type", "m.member_id").agg(
        F.sum("n").alias("transaction_count"), F.sum("amount").cast("decimal(22,2)").alias("amount_usd"),
        F.sum("interchange").cast("decimal(20,4)").alias("interchange_usd"))
    received = F.col("amount_usd") - F.col("interchange_usd")
    return totals.withColumn("net_usd", F.when(F.col("member_type") == "acquirer", received).otherwise(-received).cast("decimal(25,4)"))


def issuer_daily_anomalies(txns: DataFrame, days: int = 30, least: int = 7, limit: float = 3.0) -> DataFrame:
    """Days on which an issuer's fees or volume leave their recent norm.

    Each day is compared with the mean and deviation of the last ``days``
    days that have transactions, itself included, once ``least`` of them have
    a value.
    """
    daily = txns.groupBy("issuer_id", F.to_date("transaction_date").alias("activity_date")).agg(
        F.sum("interchange_amount_usd").cast("decimal(22,4)").alias("interchange"),
        F.sum("amount_usd").cast("decimal(22,4)").alias("volume"))
    long = daily.unpivot(["issuer_id", "activity_date"], ["interchange", "volume"], "measure", "value")
    recent = Window.partitionBy("issuer_id", "measure").orderBy("activity_date").rowsBetween(1 - days, 0)
    value = F.col("value").cast("double")

    def once_enough(statistic: Column) -> Column:
        return F.when(F.count("value").over(recent) >= least, statistic.over(recent))

    known = long.select("*", once_enough(F.avg(value)).alias("rolling_mean"),
                        once_enough(F.stddev_samp(value)).alias("rolling_std"))
    z = F.when(F.col("rolling_std") != 0, (value - F.col("rolling_mean")) / F.col("rolling_std"))
    return known.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(F.abs("z_score") > limit, F.lit(False)))


def number_from_text(text: str) -> Column:
    """The number in a text such as ``1,234`` or ``34.0``; NULL for any other text."""
    plain = F.trim(F.replace(F.col(text), F.lit(","), F.lit("")))
    return F.when(plain.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), plain.cast("double"))


def race_results_load(results: DataFrame) -> DataFrame:
    """Turn numbers sent as text into numbers and rank runners in year and gender.

    Ranks come from the counts of distinct finish times, so the runners of a
    year are not gathered in one task.
    """
    rows = results.select("result_id", "race_year", "runner_name", "gender", "country",
                          *(number_from_text(c).alias(c) for c in ("age", "place_overall", "finish_seconds")))
    keys = ["race_year", "gender", "finish_seconds"]
    times = rows.where("finish_seconds is not null").groupBy(*keys).agg(F.count("*").alias("runners"))
    faster = F.sum("runners").over(Window.partitionBy("race_year", "gender").orderBy("finish_seconds")) - F.col("runners")
    ranks = times.select(*(F.col(k).alias(f"_{k}") for k in keys), (faster + 1).alias("gender_rank"))
    same = [rows[k].eqNullSafe(ranks[f"_{k}"]) for k in keys]
    return rows.join(ranks, same, "left").select(*rows.columns, "gender_rank")


def run_settlement_reconciliation(spark, folder):
    return settlement_reconciliation(card_transactions(spark, folder), read_table(spark, folder, "settlement_lines"))


def run_member_net_positions(spark, folder):
    return member_net_positions(card_transactions(spark, folder))


def run_ledger_pages(spark, folder):
    txns = card_transactions(spark, folder)
    return ledger_pages(txns.withColumn("copy", F.xxhash64("_metadata.file_path", "_metadata.row_index")))


def run_transaction_json_export(spark, folder):
    """Export all transactions as JSON lines, twice as a rerun would, and read the files."""
    path = scratch_path(spark, "transactions-json")
    for _ in range(2):
        files.write_json_lines(card_transactions(spark, folder), path)
    return files.read_json_lines(spark, path, CARD_TRANSACTION_SCHEMA)


def run_acquirer_outstanding_balance(spark, folder):
    return acquirer_outstanding_balance(card_transactions(spark, folder), read_table(spark, folder, "settlement_lines"))


def run_issuer_daily_anomalies(spark, folder):
    return issuer_daily_anomalies(card_transactions(spark, folder))


def run_race_results_load(spark, folder):
    return race_results_load(read_table(spark, folder, "race_results"))


SETTLEMENT_RECONCILIATION_SQL = """
SELECT transaction_id, CASE WHEN known THEN t.acquirer_id ELSE s.acquirer_id END AS acquirer_id, t.amount_usd AS authorised_amount_usd,
       coalesce(s.n, 0) AS line_count, s.total AS settled_amount_usd, s.total - t.amount_usd AS difference_usd,
       CASE WHEN known IS NULL THEN 'unknown'
            WHEN s.n IS NULL THEN CASE WHEN t.settlement_date IS NULL THEN 'pending' ELSE 'missing' END
            WHEN t.amount_usd IS NULL THEN 'no_amount'
            WHEN s.total = t.amount_usd THEN 'matched' ELSE 'mismatch' END AS status
FROM (SELECT DISTINCT ON (transaction_id) *, true AS known FROM card_transactions) t
FULL JOIN (SELECT transaction_id, min(acquirer_id) AS acquirer_id, count(*) AS n, sum(settled_amount_usd) AS total
           FROM (SELECT DISTINCT ON (line_id) * FROM settlement_lines) GROUP BY 1) s USING (transaction_id)
"""

ACQUIRER_OUTSTANDING_BALANCE_SQL = """
SELECT *, sum(authorised_usd - settled_usd) OVER (PARTITION BY acquirer_id ORDER BY balance_date) AS outstanding_usd
FROM (SELECT acquirer_id, balance_date, sum(a) AS authorised_usd, sum(s) AS settled_usd
      FROM (SELECT acquirer_id, transaction_date::DATE AS balance_date, coalesce(amount_usd, 0) AS a, 0 AS s
            FROM (SELECT DISTINCT ON (transaction_id) * FROM card_transactions)
            UNION ALL
            SELECT acquirer_id, statement_date, 0, coalesce(settled_amount_usd, 0)
            FROM (SELECT DISTINCT ON (line_id) * FROM settlement_lines))
      GROUP BY 1, 2)
"""

RACE_RESULTS_LOAD_SQL = """
WITH n AS (SELECT result_id, race_year, runner_name, gender, country,
                  TRY_CAST(replace(age, ',', '') AS DOUBLE) AS age,
                  TRY_CAST(replace(place_overall, ',', '') AS DOUBLE) AS place_overall,
                  TRY_CAST(replace(finish_seconds, ',', '') AS DOUBLE) AS finish_seconds FROM race_results)
SELECT *, CASE WHEN finish_seconds IS NOT NULL THEN
          rank() OVER (PARTITION BY race_year, gender ORDER BY finish_seconds NULLS LAST) END AS gender_rank
FROM n
"""

LEDGER_PAGES_SQL = """
SELECT row_number() OVER (ORDER BY transaction_date NULLS FIRST, transaction_id NULLS FIRST) AS position,
       (position - 1) // 1000 + 1 AS page_no, transaction_id, transaction_date, acquirer_id, merchant_id, amount_usd
FROM card_transactions
"""

TRANSACTION_JSON_EXPORT_SQL = "SELECT * FROM card_transactions"

MEMBER_NET_POSITIONS_SQL = """
WITH once AS (SELECT DISTINCT ON (transaction_id) * FROM card_transactions WHERE settlement_date IS NOT NULL),
flows AS (SELECT settlement_date, 'issuer' AS member_type, issuer_id AS member_id, amount_usd, interchange_amount_usd, -1 AS way FROM once
          UNION ALL SELECT settlement_date, 'acquirer', acquirer_id, amount_usd, interchange_amount_usd, 1 FROM once)
SELECT settlement_date, member_type, member_id, count(*) AS transaction_count, coalesce(sum(amount_usd), 0) AS amount_usd,
       coalesce(sum(interchange_amount_usd), 0) AS interchange_usd,
       sum(way * (coalesce(amount_usd, 0) - coalesce(interchange_amount_usd, 0))) AS net_usd
FROM flows GROUP BY ALL
"""
