"""Jobs for the people who review alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import context
from paysift.operators.cases import cases
from paysift.operators.stored import dedup_stored
from paysift.operators.windows import fraud_rows
from paysift.sources.tables import stored_table


def fraud_cases(spark: SparkSession, data_dir: str, gap="10 minutes") -> DataFrame:
    """Each user's transactions that failed screening, as cases: a burst of
    alerts with at most ``gap`` between them is looked at once."""
    return cases(fraud_rows(dedup_stored(stored_table(spark, data_dir))), gap)


FRAUD_CASES_SQL = """
WITH rows AS (
  SELECT * FROM (SELECT * FROM scored_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch_id, stored_at) = 1)
  WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL AND fraud_flag IS DISTINCT FROM 'NORMAL'
), marked AS (
  SELECT *, coalesce(epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 600000000, true) AS fresh
  FROM rows WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", txn_id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_id ORDER BY "timestamp", txn_id
                                                ROWS UNBOUNDED PRECEDING) AS case_no
  FROM marked
)
SELECT user_id, min("timestamp") AS case_start, max("timestamp") AS case_end, count(*) AS transactions,
       coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS amount_sum, count(DISTINCT location) AS locations
FROM numbered GROUP BY user_id, case_no
"""


def transaction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the same user had done before each stored transaction, so that a
    reviewer can tell a sudden burst or an unknown location from a habit."""
    return context.transaction_context(dedup_stored(stored_table(spark, data_dir)))


TRANSACTION_CONTEXT_SQL = """
WITH rows AS (
  SELECT *, epoch_us("timestamp") AS us, CASE WHEN NOT isnan(amount) THEN amount END AS money
  FROM (SELECT * FROM scored_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch_id, stored_at) = 1)
  WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT txn_id, user_id, "timestamp", fraud_flag,
       count(*) OVER (own RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS hour_count,
       count(*) OVER (own RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS day_count,
       coalesce(sum(money) OVER (own RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING), 0.0) AS day_amount,
       (us - max(us) OVER (own RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6 AS seconds_since_previous,
       CASE WHEN location IS NOT NULL THEN count(*) OVER (PARTITION BY user_id, location ORDER BY us
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS same_location_count
FROM rows WINDOW own AS (PARTITION BY user_id ORDER BY us)
"""
