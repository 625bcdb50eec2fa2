"""Closing reporting windows: exports and reports per six-hour window.

For every window in range that holds stored rows, a close writes

* ``validated_transactions_yyyyMMdd_HHmm/``: Parquet of the window's rows
  flagged exactly NORMAL (the six scored columns; empty when every row was
  fraud);
* ``reconciliation_report_yyyyMMdd_HHmm.csv``: header and one line;
* ``fraud_by_category_yyyyMMdd_HHmm.csv``: categories sorted by code point,
  only for windows with fraud rows.

All outputs come from one snapshot of the stored table.  Each kind is written
for all windows by a single Spark job, partitioned by window in the run's own
folder, and then published: moved to its name.  So the number of jobs does not
depend on the number of windows, and no report rows pass through the driver.  A
rerun replaces exactly the windows it covers; what it replaces is moved to
``_superseded/<run>`` in the same folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.rules import is_validated
from paysift.functions.timeparts import BOUND_TEXT, FILE_STAMP, SIX_HOURS, utc_text
from paysift.operators import runs, windows
from paysift.session import materialize, run_folder, shuffle_partitions, use_utc
from paysift.sources.files import Output, publish, single_file, staged_parts
from paysift.sources.tables import export_runs, stored_table
from paysift.streaming.sinks import join_path

EXPORT_COLUMNS = ["user_id", "timestamp", "merchant_category", "amount", "location", "fraud_flag"]
RECONCILIATION_COLUMNS = ["window_start", "window_end", "total_ingress_count", "validated_count", "fraud_count",
                          "validated_percentage", "fraud_percentage", "report_generated_at"]
CATEGORY_COLUMNS = ["merchant_category", "fraud_attempts", "window_start", "window_end"]
# A window with more rows than this is exported to several files.
FILE_ROWS = 5_000_000
# Plain CSV: quotes only where needed and doubled inside, texts as they are.
CSV_OPTIONS = {"header": True, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("window_key", utc_text(F.col("window_start"), FILE_STAMP))


def snapshot(stored: DataFrame, start=None, end=None, duration=SIX_HOURS, only: DataFrame | None = None) -> DataFrame:
    """The rows to close, tagged with their window and written once."""
    rows = windows.timed(windows.in_range(stored, start, end), duration)
    if only is not None:
        rows = rows.join(only.select("window_start"), "window_start", "left_semi")
    return materialize(_keyed(rows), "closed-rows")


def _window_rows(rows: DataFrame) -> dict[str, int]:
    """How many rows each window has; there are a few windows for each day."""
    return {r.window_key: r["count"] for r in rows.groupBy("window_key").count().collect()}


def reconciliation_text(report: DataFrame) -> DataFrame:
    """A reconciliation report rendered as the CSV's text fields."""
    return report.select(
        F.concat(F.lit("reconciliation_report_"), utc_text(F.col("window_start"), FILE_STAMP),
                 F.lit(".csv")).alias("file_name"),
        utc_text(F.col("window_start"), BOUND_TEXT).alias("window_start"),
        utc_text(F.col("window_end"), BOUND_TEXT).alias("window_end"),
        F.col("total_ingress_count").cast("string").alias("total_ingress_count"),
        F.col("validated_count").cast("string").alias("validated_count"),
        F.col("fraud_count").cast("string").alias("fraud_count"),
        F.col("validated_percentage").cast("string").alias("validated_percentage"),
        F.col("fraud_percentage").cast("string").alias("fraud_percentage"),
        utc_text(F.col("report_generated_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("report_generated_at"))


def category_text(by_category: DataFrame) -> DataFrame:
    """Fraud-by-category rows rendered as the CSV's text fields, with their
    1-based line in the window's file.  Spark compares strings by their UTF-8
    bytes, which is Unicode code-point order."""
    line = F.row_number().over(Window.partitionBy("window_start").orderBy("merchant_category"))
    return by_category.select(
        F.concat(F.lit("fraud_by_category_"), utc_text(F.col("window_start"), FILE_STAMP),
                 F.lit(".csv")).alias("file_name"),
        line.cast("int").alias("line"),
        "merchant_category",
        F.col("fraud_attempts").cast("string").alias("fraud_attempts"),
        utc_text(F.col("window_start"), BOUND_TEXT).alias("window_start"),
        utc_text(F.col("window_end"), BOUND_TEXT).alias("window_end"))


def stage_files(text: DataFrame, columns: list[str], folder: str) -> list[Output]:
    """Write one CSV file for each ``file_name``, in the order of ``line``, if
    there is one."""
    order = ["file_name", *(["line"] if "line" in text.columns else [])]
    spark = text.sparkSession
    text.repartition(shuffle_partitions(spark), "file_name").sortWithinPartitions(*order).select("file_name", *columns) \
        .write.partitionBy("file_name").options(**CSV_OPTIONS).csv(folder)
    return [Output(name, single_file(spark, part)) for name, part in staged_parts(spark, folder, "file_name").items()]


def stage_exports(snap: DataFrame, counts: dict[str, int], folder: str) -> list[Output]:
    """Write the validated rows of all windows: each to one file, or to several
    where windows are large."""
    spark = snap.sparkSession
    rows = snap.where(is_validated(F.col("fraud_flag"))).select(*EXPORT_COLUMNS, "window_key")
    files = -(-max(counts.values(), default=0) // FILE_ROWS) or 1
    rows.repartition(shuffle_partitions(spark), "window_key", F.pmod(F.xxhash64(*EXPORT_COLUMNS), F.lit(files))) \
        .sortWithinPartitions("window_key").write.partitionBy("window_key").parquet(join_path(folder, "windows"))
    parts = staged_parts(spark, join_path(folder, "windows"), "window_key")
    empty = join_path(folder, "empty")
    if counts.keys() - parts.keys():
        spark.createDataFrame([], rows.drop("window_key").schema).coalesce(1).write.parquet(empty)
    return [Output(f"validated_transactions_{key}", parts.get(key, empty), key not in parts) for key in counts]


def _category_outputs(text: DataFrame, keys: Iterable[str], folder: str) -> list[Output]:
    """The category files; a window without fraud rows has none, not even one
    that an earlier run left."""
    staged = {o.name: o for o in stage_files(text, CATEGORY_COLUMNS, folder)}
    names = [f"fraud_by_category_{key}.csv" for key in keys]
    return [staged.get(name, Output(name, None)) for name in names]


def close(stored: DataFrame, out: str, start=None, end=None, generated_at=None,
          duration=SIX_HOURS, only: DataFrame | None = None) -> DataFrame:
    """Close windows of ``stored``; returns the reconciliation report."""
    spark = use_utc(stored.sparkSession)
    work = run_folder(spark, "close-windows")
    snap = snapshot(stored, start, end, duration, only)
    counts = _window_rows(snap)
    report = windows.reconcile(snap, duration, generated_at).checkpoint(eager=True)
    by_category = category_text(windows.fraud_by_category(snap, duration))
    # The three kinds don't depend on each other, so small closes overlap.
    stages = [lambda: stage_exports(snap, counts, join_path(work, "exports")),
              lambda: stage_files(reconciliation_text(report), RECONCILIATION_COLUMNS, join_path(work, "reconciliation")),
              lambda: _category_outputs(by_category, counts, join_path(work, "categories"))]
    with ThreadPoolExecutor(len(stages)) as pool:
        staged = [pool.submit(inheritable_thread_target(spark)(stage)) for stage in stages]
        outputs = [output for stage in staged for output in stage.result()]
    publish(spark, outputs, out, work.rsplit("/", 1)[1])
    return report


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or join_path(run_folder(spark, label), "reports")


def close_windows(spark: SparkSession, data_dir: str, out: str | None = None, start=None, end=None,
                  generated_at=None, duration=SIX_HOURS) -> DataFrame:
    """Close every window in ``[start, end)`` (default all data)."""
    return close(stored_table(spark, data_dir), _out(spark, out, "close-windows"),
                 start, end, generated_at, duration)


def rerun_stale_windows(spark: SparkSession, data_dir: str, out: str | None = None,
                        generated_at=None, duration=SIX_HOURS) -> DataFrame:
    """Re-close every window never closed, or holding rows stored after its
    last successful close; other windows' outputs are left alone."""
    stored = stored_table(spark, data_dir)
    stale = runs.stale_windows(stored, export_runs(spark, data_dir), duration).select("window_start")
    return close(stored, _out(spark, out, "rerun-stale"), generated_at=generated_at,
                 duration=duration, only=stale)


def reconciliation_csv(spark: SparkSession, data_dir: str, out: str | None = None,
                       generated_at=None) -> DataFrame:
    """Write one reconciliation CSV per window; return their text fields."""
    text = reconciliation_text(windows.reconcile(stored_table(spark, data_dir), SIX_HOURS, generated_at))
    work = run_folder(spark, "reconciliation-csv")
    text = text.checkpoint(eager=True)
    publish(spark, stage_files(text, RECONCILIATION_COLUMNS, join_path(work, "staged")),
            out or join_path(work, "reports"), work.rsplit("/", 1)[1])
    return text


def fraud_by_category_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one fraud-by-category CSV per window with fraud rows."""
    stored = stored_table(spark, data_dir)
    work = run_folder(spark, "fraud-by-category-csv")
    text = category_text(windows.fraud_by_category(stored)).checkpoint(eager=True)
    outputs = _category_outputs(text, _window_rows(_keyed(windows.timed(stored))), join_path(work, "staged"))
    publish(spark, outputs, out or join_path(work, "reports"), work.rsplit("/", 1)[1])
    return text


def export_validated_parquet(spark: SparkSession, data_dir: str, out: str | None = None,
                             start=None, end=None) -> DataFrame:
    """Export each window's validated rows; return the rows written."""
    spark = use_utc(spark)
    work = run_folder(spark, "export-validated")
    snap = snapshot(stored_table(spark, data_dir), start, end)
    publish(spark, stage_exports(snap, _window_rows(snap), join_path(work, "staged")),
            out or join_path(work, "reports"), work.rsplit("/", 1)[1])
    return snap.where(is_validated(F.col("fraud_flag"))).select("window_key", *EXPORT_COLUMNS)
