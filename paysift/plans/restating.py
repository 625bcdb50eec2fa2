"""Correcting stored history after a change of the screening rules.

Every stored transaction is judged anew.  The corrected table, without the copies
that retried batches left, is published as ``scored_txns``, and the windows that
lose a copy or change a flag are closed again from it.  What is replaced is moved
to ``_superseded/<run>`` beside it; outputs of other windows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.rules import HIGH_VALUE_THRESHOLD, LOCATION_WINDOW
from paysift.functions.timeparts import FILE_STAMP, utc_text
from paysift.operators.scoring import score
from paysift.operators.stored import STORED_COLUMNS, dedup_stored
from paysift.operators.windows import WINDOW_COLUMNS, timed, window_counts
from paysift.plans.closing import close
from paysift.plans.rescoring import scoring_sql
from paysift.plans.sqlparts import WE, WS
from paysift.session import materialize, run_folder, use_utc
from paysift.sources.files import Output, publish
from paysift.sources.tables import stored_table
from paysift.streaming.sinks import join_path

CORRECTED_TABLE = "scored_txns"


def judged_anew(stored: DataFrame, threshold=HIGH_VALUE_THRESHOLD, within=LOCATION_WINDOW) -> DataFrame:
    """One row per stored transaction with its new verdict, and the flag it had as
    ``old_flag``.  Rows without a user or a time can't be judged and keep theirs."""
    kept = materialize(dedup_stored(stored), "restated-input")
    verdicts = score(kept.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
                     .select("txn_id", "user_id", "timestamp", "merchant_category", "amount", "location"), threshold, within)
    judged = kept.withColumnRenamed("fraud_flag", "old_flag").join(verdicts.select("txn_id", "fraud_flag"), "txn_id", "left")
    return judged.withColumn("fraud_flag", F.coalesce("fraud_flag", "old_flag")).select(*STORED_COLUMNS, "old_flag")


def restate(stored: DataFrame, out: str, threshold=HIGH_VALUE_THRESHOLD, within=LOCATION_WINDOW,
            generated_at=None) -> DataFrame:
    """Correct ``stored`` into ``out``; returns, per six-hour window with stored
    rows, its counts before and after and how many flags changed."""
    spark = use_utc(stored.sparkSession)
    work = run_folder(spark, "restate-history")
    judged = materialize(judged_anew(stored, threshold, within), "restated")
    changed = (timed(judged).groupBy(*WINDOW_COLUMNS)
               .agg(F.count_if(~F.col("fraud_flag").eqNullSafe(F.col("old_flag"))).alias("changed_flags")))

    def counts(rows: DataFrame, prefix: str) -> DataFrame:
        return window_counts(rows).select(*WINDOW_COLUMNS, F.col("total_ingress_count").alias(f"{prefix}_ingress_count"),
                                          F.col("fraud_count").alias(f"{prefix}_fraud_count"))

    report = materialize(
        counts(stored, "old").join(counts(judged, "new"), WINDOW_COLUMNS, "left").join(changed, WINDOW_COLUMNS, "left")
        .fillna(0, ["new_ingress_count", "new_fraud_count", "changed_flags"]), "restated-windows")

    # The table is published last: a run that ends early is simply run again on the
    # old one, which still shows the same windows as outdated.
    staged = join_path(work, CORRECTED_TABLE)
    judged.select(*STORED_COLUMNS).write.parquet(staged)
    outdated = report.where("new_ingress_count <> old_ingress_count OR changed_flags > 0")
    reports = join_path(out, "reports")
    close(judged.select(*STORED_COLUMNS), reports, generated_at=generated_at, only=outdated)
    # Windows whose only rows were copies of others' have nothing left to report.
    emptied = [r.key for r in outdated.where("new_ingress_count = 0")
               .select(utc_text(F.col("window_start"), FILE_STAMP).alias("key")).collect()]
    run = work.rsplit("/", 1)[1]
    publish(spark, [Output(name.format(key), None) for key in emptied for name in
                    ("validated_transactions_{}", "reconciliation_report_{}.csv", "fraud_by_category_{}.csv")], reports, run)
    publish(spark, [Output(CORRECTED_TABLE, staged)], out, run)
    return report


def restate_history(spark: SparkSession, data_dir: str, out: str | None = None, threshold=HIGH_VALUE_THRESHOLD,
                    within=LOCATION_WINDOW, generated_at=None) -> DataFrame:
    """Judge all stored history by the given rules and replace what this changes."""
    return restate(stored_table(spark, data_dir), out or join_path(run_folder(spark, "restate-history"), "out"),
                   threshold, within, generated_at)


RESTATE_HISTORY_SQL = f"""
WITH kept AS (
  SELECT * FROM scored_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch_id, stored_at) = 1
), corrected AS (
  SELECT k."timestamp", k.fraud_flag AS old_flag, coalesce(s.fraud_flag, k.fraud_flag) AS fraud_flag
  FROM kept k LEFT JOIN ({scoring_sql()}) s USING (txn_id)
), old AS (
  SELECT {WS} AS window_start, {WE} AS window_end, count(*) AS n, count(*) FILTER (WHERE fraud_flag IS DISTINCT FROM 'NORMAL') AS fraud
  FROM scored_txns WHERE "timestamp" IS NOT NULL GROUP BY ALL
), new AS (
  SELECT {WS} AS window_start, count(*) AS n, count(*) FILTER (WHERE fraud_flag IS DISTINCT FROM 'NORMAL') AS fraud,
         count(*) FILTER (WHERE fraud_flag IS DISTINCT FROM old_flag) AS changed
  FROM corrected WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_end, old.n AS old_ingress_count, old.fraud AS old_fraud_count,
       coalesce(new.n, 0) AS new_ingress_count, coalesce(new.fraud, 0) AS new_fraud_count,
       coalesce(new.changed, 0) AS changed_flags
FROM old LEFT JOIN new USING (window_start)
"""
