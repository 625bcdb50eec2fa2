"""Reporting windows and the per-window reports of the stored table.

Windows are half-open tumbling intervals aligned to 1970-01-01 00:00 UTC, so
six-hour windows start at 00, 06, 12 and 18 UTC and a row exactly at a
window's end belongs to the next window.  Every report is one ``groupBy`` on
the window bounds with partial (map-side) aggregation, so a hot window or key
costs no more than any other; ``groupBy`` emits no row for empty windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.rules import clean_amount, is_fraud, is_validated, money_sum, percentage
from paysift.functions.timeparts import SIX_HOURS, duration_us, floor_to, instant, plus_us

WINDOW_COLUMNS = ["window_start", "window_end"]


def window_bounds(ts: Column, duration=SIX_HOURS) -> tuple[Column, Column]:
    step = duration_us(duration)
    start = floor_to(ts, step)
    return start, plus_us(start, step)


def with_window(df: DataFrame, duration=SIX_HOURS, ts: str = "timestamp") -> DataFrame:
    """Tag each row with ``window_start`` / ``window_end`` (null for null time)."""
    start, end = window_bounds(F.col(ts), duration)
    return df.withColumn("window_start", start).withColumn("window_end", end)


def in_range(df: DataFrame, start=None, end=None, ts: str = "timestamp") -> DataFrame:
    """Rows with ``start <= ts < end``; either bound may be omitted.

    Plain comparisons against literals, so the filter reaches the Parquet
    scan as pushed predicates (``between`` would include the end).
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(instant(start)))
    if end is not None:
        cond = cond & (F.col(ts) < F.lit(instant(end)))
    return df.where(cond)


def timed(df: DataFrame, duration=SIX_HOURS) -> DataFrame:
    """Rows with an event time, tagged with their window."""
    return with_window(df.where(F.col("timestamp").isNotNull()), duration)


def window_counts(stored: DataFrame, duration=SIX_HOURS) -> DataFrame:
    """Per window: ingress rows, rows flagged exactly NORMAL, and the rest."""
    return (timed(stored, duration)
            .groupBy(*WINDOW_COLUMNS)
            .agg(F.count(F.lit(1)).alias("total_ingress_count"),
                 F.count_if(is_validated(F.col("fraud_flag"))).alias("validated_count"))
            .withColumn("fraud_count", F.col("total_ingress_count") - F.col("validated_count"))
            .select(*WINDOW_COLUMNS, "total_ingress_count", "validated_count", "fraud_count"))


def with_percentages(counts: DataFrame) -> DataFrame:
    total = F.col("total_ingress_count")
    return (counts
            .withColumn("validated_percentage", percentage(F.col("validated_count"), total))
            .withColumn("fraud_percentage", percentage(F.col("fraud_count"), total)))


def reconcile(stored: DataFrame, duration=SIX_HOURS, generated_at=None) -> DataFrame:
    """Reconciliation report: window counts, both percentages and the report
    time (``generated_at``, default the time the query runs)."""
    stamp = F.lit(instant(generated_at)) if generated_at is not None else F.current_timestamp()
    return with_percentages(window_counts(stored, duration)).withColumn(
        "report_generated_at", stamp.cast("timestamp"))


def fraud_rows(stored: DataFrame) -> DataFrame:
    return stored.where(is_fraud(F.col("fraud_flag")))


def validated_rows(stored: DataFrame) -> DataFrame:
    return stored.where(is_validated(F.col("fraud_flag")))


def fraud_by_category(stored: DataFrame, duration=SIX_HOURS) -> DataFrame:
    """Per window and exact category text, fraud attempts: fraud rows with a
    non-null flag.  Categories whose fraud rows all have null flags appear
    with 0; categories without fraud rows are absent."""
    return (timed(fraud_rows(stored).where(F.col("merchant_category").isNotNull()), duration)
            .groupBy(*WINDOW_COLUMNS, "merchant_category")
            .agg(F.count("fraud_flag").alias("fraud_attempts"))
            .select(*WINDOW_COLUMNS, "merchant_category", "fraud_attempts"))


def window_amounts(stored: DataFrame, duration=SIX_HOURS) -> DataFrame:
    ok = is_validated(F.col("fraud_flag"))
    amount = F.col("amount")
    return (timed(stored, duration)
            .groupBy(*WINDOW_COLUMNS)
            .agg(money_sum(amount).alias("total_amount"),
                 F.coalesce(F.sum(F.when(ok, clean_amount(amount))), F.lit(0.0)).alias("validated_amount"),
                 F.coalesce(F.sum(F.when(~ok, clean_amount(amount))), F.lit(0.0)).alias("fraud_amount")))


def distinct_users(stored: DataFrame, duration=SIX_HOURS) -> DataFrame:
    """Exact distinct users, and distinct users with a fraud row, per window.

    Spark plans the distinct counts as a partial aggregate on (window, user)
    before the shuffle, so repeated rows of a hot user shrink map-side.
    """
    fraud_user = F.when(is_fraud(F.col("fraud_flag")), F.col("user_id"))
    return (timed(stored, duration)
            .groupBy(*WINDOW_COLUMNS)
            .agg(F.countDistinct("user_id").alias("users"),
                 F.countDistinct(fraud_user).alias("fraud_users")))


def late_rows(stored: DataFrame, duration=SIX_HOURS) -> DataFrame:
    """Per window, rows stored at or after the window end, and the worst delay."""
    late = timed(stored, duration).where(F.col("stored_at") >= F.col("window_end"))
    delay = (F.unix_micros("stored_at") - F.unix_micros("window_end")) / F.lit(1_000_000.0)
    return (late.groupBy(*WINDOW_COLUMNS)
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max(delay).alias("max_delay_seconds")))


def bucket_counts(df: DataFrame, bucket="1 minute") -> DataFrame:
    """Rows per half-open event-time bucket (throughput)."""
    start, end = window_bounds(F.col("timestamp"), bucket)
    return (df.where(F.col("timestamp").isNotNull())
            .groupBy(start.alias("bucket_start"), end.alias("bucket_end"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def fraud_rate(stored: DataFrame, bucket="1 hour") -> DataFrame:
    start, _ = window_bounds(F.col("timestamp"), bucket)
    return (stored.where(F.col("timestamp").isNotNull())
            .groupBy(start.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(is_fraud(F.col("fraud_flag"))).alias("fraud"))
            .withColumn("fraud_percentage", percentage(F.col("fraud"), F.col("transactions"))))
