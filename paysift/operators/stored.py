"""Maintenance and per-user views of the stored table.

The stored table is append-only without keys, so a retried sink batch leaves
copies of the same ``txn_id``.  All per-key reductions here are aggregates
(``min`` of a struct, ``max_by``) rather than ranking windows: Spark combines
them map-side, so a key with a huge number of copies is reduced inside each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.rules import is_fraud, is_validated
from paysift.functions.timeparts import instant

STORED_COLUMNS = ["txn_id", "user_id", "timestamp", "merchant_category", "amount",
                  "location", "fraud_flag", "batch_id", "stored_at"]


def dedup_stored(stored: DataFrame) -> DataFrame:
    """One row per ``txn_id``: the copy with the smallest ``batch_id``, then
    the earliest ``stored_at`` (ties between identical copies are harmless;
    remaining ties break on the other columns so the pick is deterministic)."""
    rest = [c for c in STORED_COLUMNS if c not in ("txn_id", "batch_id", "stored_at")]
    keep = F.min(F.struct("batch_id", "stored_at", *rest)).alias("k")
    return (stored.groupBy("txn_id").agg(keep)
            .select(*[F.col("txn_id") if c == "txn_id" else F.col(f"k.{c}").alias(c)
                      for c in STORED_COLUMNS]))


def stored_duplicates(stored: DataFrame) -> DataFrame:
    """Transactions stored more than once, with their copies and batches."""
    return (stored.groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("batch_id").alias("batches"),
                 F.min("stored_at").alias("first_stored_at"),
                 F.max("stored_at").alias("last_stored_at"))
            .where(F.col("copies") > 1))


def last_legitimate(stored: DataFrame) -> DataFrame:
    """Per user, location and time of the latest row stored as NORMAL,
    latest by (timestamp, txn_id).  The anchor the stored verdicts imply."""
    legit = stored.where(is_validated(F.col("fraud_flag"))
                         & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    latest = F.max_by(F.struct(F.col("location").alias("prev_location"),
                               F.col("timestamp").alias("prev_time")),
                      F.struct("timestamp", "txn_id"))
    return (legit.groupBy("user_id").agg(latest.alias("a"))
            .select("user_id", "a.prev_location", "a.prev_time"))


def merge_anchors(anchors: DataFrame, stored: DataFrame, since) -> DataFrame:
    """Upsert saved anchors with rows stored after ``since``: a user with new
    NORMAL rows gets the latest of them; everyone else keeps their row."""
    fresh = last_legitimate(stored.where(F.col("stored_at") > F.lit(instant(since))))
    old = anchors.select("user_id", F.col("prev_location").alias("o_loc"),
                         F.col("prev_time").alias("o_time"))
    new = fresh.select("user_id", F.col("prev_location").alias("n_loc"),
                       F.col("prev_time").alias("n_time"), F.lit(True).alias("n_has"))
    joined = old.join(new, "user_id", "full_outer")
    has_new = F.coalesce(F.col("n_has"), F.lit(False))
    return joined.select(
        "user_id",
        F.when(has_new, F.col("n_loc")).otherwise(F.col("o_loc")).alias("prev_location"),
        F.when(has_new, F.col("n_time")).otherwise(F.col("o_time")).alias("prev_time"))


def user_fraud_summary(stored: DataFrame) -> DataFrame:
    """Per user: distinct transactions, those not validated, first and last
    event time seen (over one row per txn_id)."""
    return (dedup_stored(stored).where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(is_fraud(F.col("fraud_flag"))).alias("fraud_transactions"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def top_fraud_users(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most non-validated transactions (ties by user id).

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition; ranks are numbered on those.
    """
    top = (summary.where(F.col("fraud_transactions") > 0)
           .orderBy(F.col("fraud_transactions").desc(), F.col("user_id").asc())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("fraud_transactions").desc(),
                                              F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id",
                      "fraud_transactions", "transactions")
