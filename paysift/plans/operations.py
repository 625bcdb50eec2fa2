"""Operations views: window-close runs and the stream's progress on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import runs, topic
from paysift.plans.sqlparts import WE, WS
from paysift.sources.tables import export_runs, offset_commits, stored_table, topic_records


def export_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful window closes: delay after the window end, attempt number."""
    return runs.export_latency(export_runs(spark, data_dir))


EXPORT_LATENCY_SQL = """
SELECT run_id, window_start, delay_seconds, attempt FROM (
  SELECT run_id, window_start, state, finished_at,
         (epoch_us(finished_at) - epoch_us(window_end)) / 1e6 AS delay_seconds,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY started_at, run_id) AS INTEGER) AS attempt
  FROM export_runs)
WHERE state = 'success' AND finished_at IS NOT NULL
"""


def stale_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose exports are missing or older than some of their rows."""
    return runs.stale_windows(stored_table(spark, data_dir), export_runs(spark, data_dir))


STALE_WINDOWS_SQL = f"""
WITH w AS (SELECT {WS} AS window_start, {WE} AS window_end, stored_at FROM scored_txns WHERE "timestamp" IS NOT NULL),
s AS (SELECT window_start, max(finished_at) AS fin FROM export_runs
      WHERE state = 'success' AND finished_at IS NOT NULL GROUP BY 1)
SELECT w.window_start, w.window_end, s.fin AS last_success_finished, count(*) AS rows_total,
       count(*) FILTER (WHERE s.fin IS NULL OR w.stored_at > s.fin) AS rows_after_close,
       CASE WHEN s.fin IS NULL THEN 'never_closed' ELSE 'late_rows' END AS reason
FROM w LEFT JOIN s ON w.window_start = s.window_start
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE s.fin IS NULL OR w.stored_at > s.fin) > 0
"""


def missed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows in the data's span that were never closed successfully."""
    return runs.missed_windows(stored_table(spark, data_dir), export_runs(spark, data_dir))


MISSED_WINDOWS_SQL = f"""
WITH b AS (SELECT min(epoch_us("timestamp")) AS lo, max(epoch_us("timestamp")) AS hi FROM scored_txns),
span AS (SELECT to_timestamp(s / 1000000) AS window_start, to_timestamp((s + 21600000000) / 1000000) AS window_end
         FROM b, range(lo - lo % 21600000000, hi - hi % 21600000000 + 1, 21600000000) r(s)
         WHERE lo IS NOT NULL),
c AS (SELECT {WS} AS window_start, count(*) AS n FROM scored_txns WHERE "timestamp" IS NOT NULL GROUP BY 1),
r AS (SELECT window_start, count(*) AS attempts, arg_max(state, (started_at, run_id)) AS last_state,
             bool_or(state = 'success') AS ok FROM export_runs GROUP BY 1)
SELECT span.window_start, span.window_end, coalesce(r.attempts, 0) AS attempts, r.last_state,
       coalesce(c.n, 0) AS stored_rows
FROM span LEFT JOIN r ON r.window_start = span.window_start LEFT JOIN c ON c.window_start = span.window_start
WHERE NOT coalesce(r.ok, false)
"""


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a restarted stream still has to process."""
    rec = topic_records(spark, data_dir)
    return topic.landed(topic.pending_records(rec, offset_commits(spark, data_dir)))


_RESUME_SQL = """
SELECT m.partition, coalesce(c.end_offset, m.first_offset) AS resume_offset, m.last_offset + 1 AS next_offset,
       c.last_commit_at
FROM (SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset FROM txn_messages GROUP BY 1) m
LEFT JOIN (SELECT "partition", arg_max(end_offset, batch_id) AS end_offset, max(committed_at) AS last_commit_at
           FROM offset_commits WHERE committed_at IS NOT NULL GROUP BY 1) c ON c.partition = m.partition
"""

PENDING_MESSAGES_SQL = f"""
SELECT t."partition", t."offset", t."timestamp" AS arrival, decode(t.value) AS payload
FROM txn_messages t JOIN ({_RESUME_SQL}) r ON r.partition = t.partition
WHERE t."offset" >= r.resume_offset
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: resume point, end of topic, backlog and last commit."""
    return topic.consumer_lag(topic_records(spark, data_dir), offset_commits(spark, data_dir))


CONSUMER_LAG_SQL = f"""
SELECT r.partition, r.resume_offset, r.next_offset,
       count(t."offset") AS lag_records, min(t."timestamp") AS oldest_pending_arrival, r.last_commit_at
FROM ({_RESUME_SQL}) r LEFT JOIN txn_messages t ON t.partition = r.partition AND t."offset" >= r.resume_offset
GROUP BY r.partition, r.resume_offset, r.next_offset, r.last_commit_at
"""


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each micro-batch took and how long they had waited."""
    return topic.batch_progress(topic_records(spark, data_dir), offset_commits(spark, data_dir))
