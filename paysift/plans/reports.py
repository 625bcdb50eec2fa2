"""Per-window reports and selections of the stored table.

Windows are six hours long by default, half-open and aligned to 00, 06, 12
and 18 UTC.  These are the batch layer's building blocks: the window slice
read by an export, the validated / fraud split, counts, money totals, the
fraud breakdown by category and the reconciliation report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.timeparts import SIX_HOURS
from paysift.operators import sketches, windows
from paysift.operators.stored import STORED_COLUMNS, dedup_stored
from paysift.plans.sqlparts import WE, WS, pct
from paysift.sources.tables import stored_table

def window_assignment(spark: SparkSession, data_dir: str, duration=SIX_HOURS) -> DataFrame:
    """Each stored row with the bounds of its tumbling window."""
    rows = stored_table(spark, data_dir).select("txn_id", "batch_id", "timestamp")
    return windows.with_window(rows, duration)


WINDOW_ASSIGNMENT_SQL = f"""
SELECT txn_id, batch_id, "timestamp", {WS} AS window_start, {WE} AS window_end FROM scored_txns
"""


def window_slice(spark: SparkSession, data_dir: str, start="2026-03-10T06:00:00Z",
                 end="2026-03-11T06:00:00Z") -> DataFrame:
    """Every column of the rows with ``start <= timestamp < end``."""
    return windows.in_range(stored_table(spark, data_dir), start, end).select(*STORED_COLUMNS)


WINDOW_SLICE_SQL = """
SELECT * FROM scored_txns
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-10 06:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-11 06:00:00+00'
"""


def validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose flag is exactly NORMAL."""
    return windows.validated_rows(stored_table(spark, data_dir)).select(*STORED_COLUMNS)


VALIDATED_ROWS_SQL = "SELECT * FROM scored_txns WHERE fraud_flag = 'NORMAL'"


def fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with any other flag, null included."""
    return windows.fraud_rows(stored_table(spark, data_dir)).select(*STORED_COLUMNS)


FRAUD_ROWS_SQL = "SELECT * FROM scored_txns WHERE fraud_flag IS DISTINCT FROM 'NORMAL'"


def window_counts(spark: SparkSession, data_dir: str, duration=SIX_HOURS) -> DataFrame:
    return windows.window_counts(stored_table(spark, data_dir), duration)


WINDOW_COUNTS_SQL = f"""
SELECT {WS} AS window_start, {WE} AS window_end, count(*) AS total_ingress_count,
       count(*) FILTER (WHERE fraud_flag = 'NORMAL') AS validated_count,
       count(*) FILTER (WHERE fraud_flag IS DISTINCT FROM 'NORMAL') AS fraud_count
FROM scored_txns WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def window_amounts(spark: SparkSession, data_dir: str, duration=SIX_HOURS) -> DataFrame:
    return windows.window_amounts(stored_table(spark, data_dir), duration)


WINDOW_AMOUNTS_SQL = f"""
SELECT {WS} AS window_start, {WE} AS window_end,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount) AND fraud_flag = 'NORMAL'), 0.0) AS validated_amount,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount) AND fraud_flag IS DISTINCT FROM 'NORMAL'), 0.0) AS fraud_amount
FROM scored_txns WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def fraud_by_category(spark: SparkSession, data_dir: str, duration=SIX_HOURS) -> DataFrame:
    return windows.fraud_by_category(stored_table(spark, data_dir), duration)


FRAUD_BY_CATEGORY_SQL = f"""
SELECT {WS} AS window_start, {WE} AS window_end, merchant_category, count(fraud_flag) AS fraud_attempts
FROM scored_txns
WHERE "timestamp" IS NOT NULL AND merchant_category IS NOT NULL AND fraud_flag IS DISTINCT FROM 'NORMAL'
GROUP BY 1, 2, 3
"""

# Fixed report time used when the report must be reproducible.
TEST_REPORT_TIME = "2026-04-05T00:00:00Z"


def reconciliation_report(spark: SparkSession, data_dir: str, duration=SIX_HOURS,
                          generated_at=TEST_REPORT_TIME) -> DataFrame:
    """Window counts with rounded percentages and the report time."""
    return windows.reconcile(stored_table(spark, data_dir), duration, generated_at)


RECONCILIATION_REPORT_SQL = f"""
SELECT window_start, window_end, total_ingress_count, validated_count, fraud_count,
       {pct('validated_count', 'total_ingress_count')} AS validated_percentage,
       {pct('fraud_count', 'total_ingress_count')} AS fraud_percentage,
       TIMESTAMPTZ '2026-04-05 00:00:00+00' AS report_generated_at
FROM ({WINDOW_COUNTS_SQL})
"""


def distinct_users_per_window(spark: SparkSession, data_dir: str, duration=SIX_HOURS) -> DataFrame:
    return windows.distinct_users(stored_table(spark, data_dir), duration)


DISTINCT_USERS_PER_WINDOW_SQL = f"""
SELECT {WS} AS window_start, {WE} AS window_end, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE fraud_flag IS DISTINCT FROM 'NORMAL') AS fraud_users
FROM scored_txns WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""


def late_stored_rows(spark: SparkSession, data_dir: str, duration=SIX_HOURS) -> DataFrame:
    """Per window, rows stored only after the window ended."""
    return windows.late_rows(stored_table(spark, data_dir), duration)


LATE_STORED_ROWS_SQL = f"""
SELECT window_start, window_end, count(*) AS late_rows,
       max(epoch_us(stored_at) - epoch_us(window_end)) / 1e6 AS max_delay_seconds
FROM (SELECT {WS} AS window_start, {WE} AS window_end, stored_at FROM scored_txns WHERE "timestamp" IS NOT NULL)
WHERE stored_at >= window_end GROUP BY 1, 2
"""


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str, duration=SIX_HOURS) -> DataFrame:
    return sketches.approx_distinct_users(stored_table(spark, data_dir), duration)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.amount_quantiles(stored_table(spark, data_dir))


def approx_top_users(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitters(stored_table(spark, data_dir), share)


def fraud_by_location(spark: SparkSession, data_dir: str, duration=SIX_HOURS) -> DataFrame:
    """Per window and exact location text, fraud attempts (fraud rows with a
    non-null flag); locations without fraud rows are absent, null locations
    are left out."""
    stored = stored_table(spark, data_dir)
    fraud = windows.fraud_rows(stored).where("location IS NOT NULL")
    return (windows.timed(fraud, duration)
            .groupBy(*windows.WINDOW_COLUMNS, "location")
            .agg(F.count("fraud_flag").alias("fraud_attempts")))


FRAUD_BY_LOCATION_SQL = f"""
SELECT {WS} AS window_start, {WE} AS window_end, location, count(fraud_flag) AS fraud_attempts
FROM scored_txns
WHERE "timestamp" IS NOT NULL AND location IS NOT NULL AND fraud_flag IS DISTINCT FROM 'NORMAL'
GROUP BY 1, 2, 3
"""


def user_home_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the location of most of their validated transactions (one
    row per transaction id; ties go to the smaller location text), with
    that location's count and the user's total.  Counting per (user,
    location) first keeps a hot user's rows combined map-side."""
    legit = windows.validated_rows(dedup_stored(stored_table(spark, data_dir))).where(
        "user_id IS NOT NULL AND location IS NOT NULL")
    per_place = legit.groupBy("user_id", "location").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("location").alias("location")))
    return (per_place.groupBy("user_id")
            .agg(top.alias("b"), F.sum("n").alias("validated_transactions"))
            .select("user_id", F.col("b.location").alias("home_location"),
                    (-F.col("b.neg_n")).alias("home_transactions"), "validated_transactions"))


USER_HOME_LOCATION_SQL = """
WITH d AS (SELECT * FROM scored_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch_id, stored_at) = 1),
p AS (SELECT user_id, location, count(*) AS n FROM d
      WHERE fraud_flag = 'NORMAL' AND user_id IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2)
SELECT user_id, arg_min(location, (-n, location)) AS home_location, max(n) AS home_transactions,
       sum(n) AS validated_transactions
FROM p GROUP BY user_id
"""
