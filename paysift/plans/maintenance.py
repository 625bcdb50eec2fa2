"""Stored-table maintenance and per-user views.

De-duplication after retried sink batches, the audit of those duplicates,
per-user fraud summaries, the anchors the stored verdicts imply, and the
upsert of saved anchors with newly stored rows.  Jobs that produce a new
version of a table can also write it (``out=``) for the next run to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.functions.timeparts import instant
from paysift.operators import stored
from paysift.sources.tables import saved_anchors, stored_table

# When the scoring stream was stopped and its anchors saved.
ANCHORS_SAVED_AT = "2026-03-26T07:13:20Z"


def dedup_stored_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per transaction id, as an idempotent merge would have stored it.

    With ``out`` the cleaned table is written there as a new table (the
    folder must not exist yet) for later readers to switch to; the returned
    DataFrame reads it.
    """
    result = stored.dedup_stored(stored_table(spark, data_dir))
    if out is None:
        return result
    result.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


DEDUP_STORED_ROWS_SQL = """
SELECT txn_id, user_id, "timestamp", merchant_category, amount, location, fraud_flag, batch_id, stored_at
FROM scored_txns
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch_id, stored_at) = 1
"""


def stored_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.stored_duplicates(stored_table(spark, data_dir))


STORED_DUPLICATES_SQL = """
SELECT txn_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
       min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at
FROM scored_txns GROUP BY txn_id HAVING count(*) > 1
"""


def user_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.user_fraud_summary(stored_table(spark, data_dir))


USER_FRAUD_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS transactions,
       count(*) FILTER (WHERE fraud_flag IS DISTINCT FROM 'NORMAL') AS fraud_transactions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM ({DEDUP_STORED_ROWS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""


def top_fraud_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return stored.top_fraud_users(stored.user_fraud_summary(stored_table(spark, data_dir)), k)


TOP_FRAUD_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_transactions DESC, user_id) AS INTEGER) AS rank,
       user_id, fraud_transactions, transactions
FROM ({USER_FRAUD_SUMMARY_SQL}) WHERE fraud_transactions > 0
ORDER BY fraud_transactions DESC, user_id LIMIT 20
"""


def last_legitimate_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.last_legitimate(stored_table(spark, data_dir))


LAST_LEGITIMATE_STATE_SQL = """
SELECT user_id, arg_max_null(location, ("timestamp", txn_id)) AS prev_location, max("timestamp") AS prev_time
FROM scored_txns
WHERE fraud_flag = 'NORMAL' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY user_id
"""


def merge_anchor_state(spark: SparkSession, data_dir: str, since=ANCHORS_SAVED_AT,
                       out: str | None = None) -> DataFrame:
    """Saved anchors upserted with rows stored after ``since``.

    With ``out`` the merged state is written there as the new anchors table
    (the folder must not exist yet).
    """
    merged = stored.merge_anchors(saved_anchors(spark, data_dir), stored_table(spark, data_dir),
                                  instant(since))
    if out is None:
        return merged
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


MERGE_ANCHOR_STATE_SQL = """
WITH fresh AS (
  SELECT user_id, arg_max_null(location, ("timestamp", txn_id)) AS prev_location, max("timestamp") AS prev_time
  FROM scored_txns
  WHERE stored_at > TIMESTAMPTZ '2026-03-26 07:13:20+00' AND fraud_flag = 'NORMAL'
    AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY user_id)
SELECT coalesce(f.user_id, a.user_id) AS user_id,
       CASE WHEN f.user_id IS NOT NULL THEN f.prev_location ELSE a.prev_location END AS prev_location,
       CASE WHEN f.user_id IS NOT NULL THEN f.prev_time ELSE a.prev_time END AS prev_time
FROM anchors a FULL OUTER JOIN fresh f ON a.user_id = f.user_id
"""
