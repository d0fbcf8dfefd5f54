"""Reading the domain tables.

Every table is one Parquet dataset named after the table inside a folder.
Parquet gives column pruning and predicate pushdown for free, so the loaders
return the full table and let Catalyst cut it down to what a plan reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the card transactions feed (also used for CSV and
# streaming sources, which must never infer types).
CARD_TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("card_number_hash", T.StringType()),
    T.StructField("issuer_id", T.StringType()),
    T.StructField("acquirer_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("settlement_date", T.DateType()),
    T.StructField("amount_usd", T.DecimalType(12, 2)),
    T.StructField("card_type", T.StringType()),
    T.StructField("entry_mode", T.StringType()),
    T.StructField("is_regulated", T.BooleanType()),
    T.StructField("interchange_rate_id", T.StringType()),
    T.StructField("interchange_amount_usd", T.DecimalType(10, 4)),
    T.StructField("expected_interchange_usd", T.DecimalType(10, 4)),
    T.StructField("qualification_status", T.StringType()),
    T.StructField("network_id", T.StringType()),
])

MERCHANT_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("mcc", T.StringType()),
    T.StructField("mcc_description", T.StringType()),
    T.StructField("acquirer_id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("is_high_risk", T.BooleanType()),
])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def card_transactions(spark, folder):
    return read_table(spark, folder, "card_transactions")


def merchants(spark, folder):
    return read_table(spark, folder, "merchants")


def interchange_rates(spark, folder):
    return read_table(spark, folder, "interchange_rates")


def compliance_cases(spark, folder):
    return read_table(spark, folder, "compliance_cases")


def bounded(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows``.

    The check is one count over a small dimension. Beyond the bound the
    frame is returned unchanged, and the planner (with adaptive execution)
    chooses a shuffled join from measured sizes instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate becomes an uncorrelated scalar subquery: Spark computes it
    once, as its own job, and inlines the value into the projection, so the
    large side is neither joined nor moved.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("__row")).scalar()
    return df.select("*", packed.alias("__row")).select(*df.columns, "__row.*")


def distinct_array(df: DataFrame, column: str) -> Column:
    """The sorted distinct values of ``column`` as one array value (a scalar
    subquery); meant for bounded label sets."""
    return df.select(F.sort_array(F.collect_set(column)).alias("__v")).scalar()
