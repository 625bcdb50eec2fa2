"""Scoring micro-batches with each user's rows spread over many tasks.

Keyed state gives all rows of a user in a micro-batch to one task.  Here each
micro-batch goes through the chunked scorer instead, which cuts a busy user into
chunks.  The users' anchors lie in a table, under the number of the batch that
left them: a batch reads only what earlier ones wrote and replaces only its own
part, so a retried batch starts from the same anchors.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.rules import HIGH_VALUE_THRESHOLD, LOCATION_WINDOW, is_validated
from paysift.functions.timeparts import duration_us
from paysift.operators.scoring import score
from paysift.streaming.sinks import read_or_empty, write_partial

ANCHOR_STATE = "user_id long, prev_location string, prev_time timestamp, seen timestamp, batch_id long"
# Every so many batches the anchors of all users are written, so that no batch
# reads further back than to the last of these.
FULL_EVERY = 100


def known_anchors(state: DataFrame, batch_id: int, now: datetime, state_ttl=None, saved: DataFrame | None = None) -> DataFrame:
    """Each user's anchor before batch ``batch_id``.  That of a user not seen for
    more than ``state_ttl`` is empty."""
    full = max(batch_id - 1, 0) // FULL_EVERY * FULL_EVERY
    rows = state.where((F.col("batch_id") >= full) & (F.col("batch_id") < batch_id))
    if saved is not None and full == 0:
        rows = rows.unionByName(saved.select(F.col("user_id").cast("long").alias("user_id"), "prev_location", "prev_time",
                                             F.lit(-1).cast("long").alias("batch_id")), allowMissingColumns=True)
    latest = rows.groupBy("user_id").agg(F.max_by(F.struct("prev_location", "prev_time", "seen"), "batch_id").alias("a"))
    fresh = F.lit(True)
    if state_ttl is not None:
        idle = F.unix_micros(F.lit(now)) - F.unix_micros("a.seen")
        fresh = F.coalesce(idle <= duration_us(state_ttl), F.lit(True))
    return latest.select("user_id", F.when(fresh, F.col("a.prev_location")).alias("prev_location"),
                         F.when(fresh, F.col("a.prev_time")).alias("prev_time"), "a.seen")


def score_micro_batch(batch: DataFrame, batch_id: int, state_path: str, threshold=HIGH_VALUE_THRESHOLD,
                      within=LOCATION_WINDOW, state_ttl=None, saved: DataFrame | None = None,
                      now: datetime | None = None, chunks: int | None = None) -> DataFrame:
    """Score the valid transactions of one micro-batch and store the anchors they
    leave at ``state_path``.

    Verdicts are those of the keyed scorer: a user's rows are taken by time and id
    within a batch, and batch after batch.  ``state_ttl`` forgets users who had no
    row for that long before ``now``; ``saved`` gives anchors to start from.  The
    result is persisted; the caller releases it.
    """
    now = now or datetime.now(timezone.utc)
    state = read_or_empty(batch.sparkSession, state_path, ANCHOR_STATE)
    known = known_anchors(state, batch_id, now, state_ttl, saved)
    batch = batch.withColumn("user_id", F.col("user_id").cast("long")).persist()
    users = batch.select("user_id").distinct()
    before = known.join(users, "user_id", "left_semi").persist()
    scored = score(batch, threshold, within, anchors=before, chunks=chunks).persist()

    left = (scored.groupBy("user_id").agg(
        F.max_by(F.struct(F.col("location").alias("prev_location"), F.col("timestamp").alias("prev_time")),
                 F.when(is_validated(F.col("fraud_flag")), F.struct("timestamp", "txn_id"))).alias("new"))
        .join(before.select("user_id", F.struct("prev_location", "prev_time").alias("old")), "user_id", "left")
        .select("user_id", F.coalesce("new", "old").alias("a"), F.lit(now).cast("timestamp").alias("seen"))
        .select("user_id", "a.prev_location", "a.prev_time", "seen"))
    if batch_id % FULL_EVERY == 0:
        left = left.unionByName(known.join(users, "user_id", "left_anti"))
    write_partial(left, batch_id, state_path)
    before.unpersist()
    batch.unpersist()
    return scored
