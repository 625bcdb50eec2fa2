"""Per-minute totals of the stored table, and the dashboard panels from them.

The stored table only grows, by micro-batches with rising ids.  Each refresh
adds up the batches that came since the last one and keeps their totals under
the last batch's id, so it never reads the table as a whole; late rows simply
add to their own minute.  The current totals are the sum of all refreshes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.rules import is_fraud, is_validated, money_sum, percentage
from paysift.functions.timeparts import floor_to
from paysift.operators.windows import in_range, window_bounds
from paysift.streaming.sinks import read_or_empty, write_partial

MINUTE_US = 60_000_000
KEYS = ["bucket_start", "merchant_category", "fraud_flag"]
_SCHEMA = ("bucket_start timestamp, merchant_category string, fraud_flag string, transactions long, "
           "amount_sum double, batch_id long")


def minute_totals(stored: DataFrame) -> DataFrame:
    """Rows and money for each minute, category and flag; nulls are values."""
    return (stored.groupBy(floor_to(F.col("timestamp"), MINUTE_US).alias("bucket_start"), *KEYS[1:])
            .agg(F.count(F.lit(1)).alias("transactions"), money_sum(F.col("amount")).alias("amount_sum")))


def refresh(stored: DataFrame, target: str) -> None:
    """Add the batches stored since the last refresh to the totals at
    ``target``.  One refresh may run at a time; a failed or repeated one counts
    nothing twice."""
    spark = stored.sparkSession
    done = read_or_empty(spark, target, _SCHEMA).agg(F.max("batch_id")).first()[0]
    new = stored if done is None else stored.where(F.col("batch_id") > done)
    last = new.agg(F.max("batch_id")).first()[0]
    if last is not None:
        # Batches that arrive during the refresh are left to the next one.
        write_partial(minute_totals(new.where(F.col("batch_id") <= last)), last, target)


def current(spark: SparkSession, target: str) -> DataFrame:
    """The totals after the last refresh."""
    return (read_or_empty(spark, target, _SCHEMA).groupBy(*KEYS)
            .agg(F.sum("transactions").alias("transactions"), F.sum("amount_sum").alias("amount_sum")))


def _count(condition: Column | None = None) -> Column:
    rows = F.col("transactions") if condition is None else F.when(condition, F.col("transactions"))
    return F.coalesce(F.sum(rows), F.lit(0)).cast("long")


def throughput(totals: DataFrame, bucket="1 minute") -> DataFrame:
    """Transactions per bucket of whole minutes."""
    start, end = window_bounds(F.col("bucket_start"), bucket)
    return (totals.where(F.col("bucket_start").isNotNull())
            .groupBy(start.alias("bucket_start"), end.alias("bucket_end")).agg(_count().alias("transactions")))


def total_processed(totals: DataFrame) -> DataFrame:
    return totals.agg(_count().alias("total"))


def fraud_attempts(totals: DataFrame) -> DataFrame:
    """Fraud attempts per category, as far as their flag is known."""
    return (totals.where(is_fraud(F.col("fraud_flag")) & F.col("merchant_category").isNotNull())
            .groupBy("merchant_category").agg(_count(F.col("fraud_flag").isNotNull()).alias("fraud_attempts")))


def flag_breakdown(totals: DataFrame) -> DataFrame:
    """Transactions and share of each flag value."""
    flags = totals.groupBy("fraud_flag").agg(_count().alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy(F.lit(1)))
    return flags.select("fraud_flag", "transactions", percentage(F.col("transactions"), total).alias("share_percentage"))


def ingress_vs_validated(totals: DataFrame) -> DataFrame:
    """All transactions against validated ones, as counts and money."""
    ok = is_validated(F.col("fraud_flag"))
    return totals.agg(_count().alias("total_ingress_count"), _count(ok).alias("validated_count"),
                      F.coalesce(F.sum("amount_sum"), F.lit(0.0)).alias("total_amount"),
                      F.coalesce(F.sum(F.when(ok, F.col("amount_sum"))), F.lit(0.0)).alias("validated_amount"))


def between(totals: DataFrame, start=None, end=None) -> DataFrame:
    """The totals of a range of whole minutes, for any of the panels."""
    return in_range(totals, start, end, ts="bucket_start")
