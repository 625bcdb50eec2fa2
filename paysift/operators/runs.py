"""Window-close run records: freshness, staleness and missed windows.

``export_runs`` holds a handful of rows per day, so Spark's size-checked
broadcast (``autoBroadcastJoinThreshold``) keeps it on the small side of each
join; the stored table is only scanned and aggregated, never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.timeparts import SIX_HOURS, duration_us, seconds_between
from paysift.operators.windows import WINDOW_COLUMNS, timed

SUCCESS = "success"


def successful(runs: DataFrame) -> DataFrame:
    return runs.where((F.col("state") == SUCCESS) & F.col("finished_at").isNotNull())


def with_attempt(runs: DataFrame) -> DataFrame:
    """Number each run among all runs of its window, by start time then id."""
    w = Window.partitionBy("window_start").orderBy("started_at", "run_id")
    return runs.withColumn("attempt", F.row_number().over(w).cast("int"))


def export_latency(runs: DataFrame) -> DataFrame:
    """Finished successful closes: delay after the window end and attempt."""
    return (with_attempt(runs)
            .where((F.col("state") == SUCCESS) & F.col("finished_at").isNotNull())
            .select("run_id", "window_start",
                    seconds_between(F.col("finished_at"), F.col("window_end")).alias("delay_seconds"),
                    "attempt"))


def last_success(runs: DataFrame) -> DataFrame:
    return (successful(runs).groupBy("window_start")
            .agg(F.max("finished_at").alias("last_success_finished")))


def stale_windows(stored: DataFrame, runs: DataFrame, duration=SIX_HOURS) -> DataFrame:
    """Windows with rows that were never closed successfully, or that hold
    rows stored after their last successful close."""
    rows = timed(stored, duration).select(*WINDOW_COLUMNS, "stored_at")
    closed = rows.join(last_success(runs), "window_start", "left")
    after = F.col("last_success_finished").isNull() | (F.col("stored_at") > F.col("last_success_finished"))
    agg = (closed.groupBy(*WINDOW_COLUMNS, "last_success_finished")
           .agg(F.count(F.lit(1)).alias("rows_total"),
                F.count_if(after).alias("rows_after_close")))
    reason = F.when(F.col("last_success_finished").isNull(), F.lit("never_closed")).otherwise(F.lit("late_rows"))
    return (agg.where(F.col("rows_after_close") > 0)
            .select(*WINDOW_COLUMNS, "last_success_finished", "rows_total", "rows_after_close",
                    reason.alias("reason")))


def window_span(stored: DataFrame, duration=SIX_HOURS) -> DataFrame:
    """Every window from the one holding the earliest event time to the one
    holding the latest, empty windows included (one row per window)."""
    step = duration_us(duration)
    bounds = (stored.where(F.col("timestamp").isNotNull())
              .agg(F.min(F.unix_micros("timestamp")).alias("lo"),
                   F.max(F.unix_micros("timestamp")).alias("hi")))
    first = F.col("lo") - F.pmod(F.col("lo"), F.lit(step))
    last = F.col("hi") - F.pmod(F.col("hi"), F.lit(step))
    starts = F.sequence(first, last, F.lit(step))
    return (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(starts).alias("s"))
            .select(F.timestamp_micros("s").alias("window_start"),
                    F.timestamp_micros(F.col("s") + F.lit(step)).alias("window_end")))


def missed_windows(stored: DataFrame, runs: DataFrame, duration=SIX_HOURS) -> DataFrame:
    """Windows in the data's span without a successful close, with their
    attempts, the state of their latest run, and their stored rows."""
    counts = timed(stored, duration).groupBy("window_start").agg(F.count(F.lit(1)).alias("stored_rows"))
    attempts = (runs.groupBy("window_start")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max_by("state", F.struct("started_at", "run_id")).alias("last_state"),
                     F.max((F.col("state") == SUCCESS).cast("int")).alias("any_success")))
    span = window_span(stored, duration)
    return (span.join(attempts, "window_start", "left")
            .join(counts, "window_start", "left")
            .where(F.coalesce(F.col("any_success"), F.lit(0)) == 0)
            .select(*WINDOW_COLUMNS,
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    "last_state",
                    F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows")))
