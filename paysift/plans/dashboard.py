"""Monitoring panels over the stored table.

The panels are: throughput over time, total processed, fraud attempts by
merchant category, the flag breakdown, and ingress against validated
transactions (as counts and as money).  Each is a single aggregate over the
scan; bounds, where given, are pushed into the Parquet reader.

A dashboard that is looked at often should keep ``dashboard_totals`` up to date
and take its panels from them (``paysift.operators.totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.rules import is_validated, money_sum, percentage
from paysift.operators import totals, windows
from paysift.plans.sqlparts import pct
from paysift.session import run_folder
from paysift.sources.tables import stored_table


def throughput(spark: SparkSession, data_dir: str, bucket="1 minute", start=None, end=None) -> DataFrame:
    """Stored transactions per event-time bucket (default one minute)."""
    rows = windows.in_range(stored_table(spark, data_dir), start, end)
    return windows.bucket_counts(rows, bucket)


THROUGHPUT_SQL = """
SELECT to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 60000000) / 1000000) AS bucket_start,
       to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 60000000 + 60000000) / 1000000) AS bucket_end,
       count(*) AS transactions
FROM scored_txns WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def total_processed(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Exactly one row: the number of stored rows (in range, when bounded)."""
    rows = windows.in_range(stored_table(spark, data_dir), start, end)
    return rows.agg(F.count(F.lit(1)).alias("total"))


TOTAL_PROCESSED_SQL = "SELECT count(*) AS total FROM scored_txns"


def fraud_attempts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud attempts per exact merchant category over the whole table."""
    fraud = windows.fraud_rows(stored_table(spark, data_dir)).where(F.col("merchant_category").isNotNull())
    return fraud.groupBy("merchant_category").agg(F.count("fraud_flag").alias("fraud_attempts"))


FRAUD_ATTEMPTS_TOTAL_SQL = """
SELECT merchant_category, count(fraud_flag) AS fraud_attempts
FROM scored_txns
WHERE fraud_flag IS DISTINCT FROM 'NORMAL' AND merchant_category IS NOT NULL
GROUP BY 1
"""


def flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of the table for each fraud flag value (null included).

    The share divides by the sum over the handful of aggregated flag rows.
    """
    counts = stored_table(spark, data_dir).groupBy("fraud_flag").agg(F.count(F.lit(1)).alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy(F.lit(1)))
    return counts.select("fraud_flag", "transactions",
                         percentage(F.col("transactions"), total).alias("share_percentage"))


FLAG_BREAKDOWN_SQL = f"""
SELECT fraud_flag, count(*) AS transactions,
       {pct('count(*)', '(SELECT count(*) FROM scored_txns)')} AS share_percentage
FROM scored_txns GROUP BY 1
"""


def ingress_vs_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all rows and validated rows, as counts and money sums."""
    ok = is_validated(F.col("fraud_flag"))
    return stored_table(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_ingress_count"),
        F.count_if(ok).alias("validated_count"),
        money_sum(F.col("amount")).alias("total_amount"),
        money_sum(F.when(ok, F.col("amount"))).alias("validated_amount"))


INGRESS_VS_VALIDATED_SQL = """
SELECT count(*) AS total_ingress_count,
       count(*) FILTER (WHERE fraud_flag = 'NORMAL') AS validated_count,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount) AND fraud_flag = 'NORMAL'), 0.0) AS validated_amount
FROM scored_txns
"""


def fraud_rate_over_time(spark: SparkSession, data_dir: str, bucket="1 hour") -> DataFrame:
    """Per event-time bucket (default one hour): rows, fraud rows, fraud share."""
    return windows.fraud_rate(stored_table(spark, data_dir), bucket)


FRAUD_RATE_OVER_TIME_SQL = f"""
SELECT to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) / 1000000) AS bucket_start,
       count(*) AS transactions,
       count(*) FILTER (WHERE fraud_flag IS DISTINCT FROM 'NORMAL') AS fraud,
       {pct("count(*) FILTER (WHERE fraud_flag IS DISTINCT FROM 'NORMAL')", 'count(*)')} AS fraud_percentage
FROM scored_txns WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def dashboard_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the per-minute totals in ``folder`` up to date and return them.
    Only batches stored since the last run with this folder are read."""
    stored = stored_table(spark, data_dir)
    target = folder or run_folder(spark, "dashboard-totals")
    totals.refresh(stored, target)
    return totals.current(spark, target)


DASHBOARD_TOTALS_SQL = """
SELECT to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 60000000) / 1000000) AS bucket_start,
       merchant_category, fraud_flag, count(*) AS transactions,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS amount_sum
FROM scored_txns GROUP BY ALL
"""
