"""Streaming jobs over the transactions topic.

Each job declares a Structured Streaming query, runs it over everything
available (``trigger(availableNow=True)``, the bounded form of a live
trigger) with its own checkpoint, and returns the query's output as a batch
DataFrame.  Given an existing ``folder`` a job resumes from that folder's
checkpoints, so a rerun processes only records it has not yet committed.

Long-running deployments pass ``trigger`` (for example ``"10 seconds"``) to
:func:`start_scoring` instead and keep the returned queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paysift.functions import wire
from paysift.functions.rules import FRAUD, NORMAL
from paysift.functions.timeparts import SIX_HOURS
from paysift.operators import topic, windows
from paysift.session import run_folder, use_utc
from paysift.sources.tables import (STORED_SCHEMA, offset_commits, saved_anchors, stored_table, topic_records)
from paysift.streaming.batches import score_micro_batch
from paysift.streaming.cleaning import CLEAN_COLUMNS, start_cleaning
from paysift.streaming.scorer import score_stream
from paysift.streaming.sinks import (append_exactly_once, current_totals, join_path, read_or_empty,
                                    write_partial)
from paysift.streaming.source import topic_file_stream

STREAM_SCORED = ["txn_id", "user_id", "timestamp", "merchant_category", "amount", "location",
                 "is_high_value", "is_impossible_location", "fraud_flag"]
STORED_SCORED = ["txn_id", "user_id", "timestamp", "merchant_category", "amount", "location", "fraud_flag"]


# Idle time after which a live stream forgets a user.
LIVE_STATE_TTL = "10 minutes"


def finish(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to drain: by default however long it
    takes, else with an error after ``timeout_s``."""
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def _folder(spark: SparkSession, label: str, folder: str | None) -> str:
    return folder or run_folder(spark, label)


def _writer(df: DataFrame, checkpoint: str, trigger: str | None, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)


def _valid_decoded(stream: DataFrame) -> DataFrame:
    return wire.decode_valid(stream)


def _as_int_user(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("int").alias(c) if c == "user_id" else F.col(c) for c in columns])


def stream_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land every topic record unchanged (position, arrival, payload text)."""
    root = _folder(spark, "stream-ingest", folder)
    out = join_path(root, "records")
    landed = topic.landed(topic_file_stream(spark, data_dir))
    q = (_writer(landed, join_path(root, "checkpoint"), None)
         .format("parquet").option("path", out).start())
    finish(q)
    return read_or_empty(spark, out, landed.schema)


def score_stream_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                     state_ttl=None) -> DataFrame:
    """Score the decoded topic stream with per-user state across batches."""
    root = _folder(spark, "score-stream", folder)
    out = join_path(root, "scored")
    scored = score_stream(_valid_decoded(topic_file_stream(spark, data_dir)), state_ttl=state_ttl)
    q = (_writer(scored, join_path(root, "checkpoint"), None)
         .format("parquet").option("path", out).start())
    finish(q)
    return _as_int_user(read_or_empty(spark, out, scored.schema), STREAM_SCORED)


def stream_throughput(spark: SparkSession, data_dir: str, folder: str | None = None,
                      bucket="1 minute") -> DataFrame:
    """Valid transactions per event-time bucket, kept current by a streaming
    aggregation (state checkpointed); each micro-batch's updated buckets are
    logged under its batch id and the latest value per bucket is current."""
    use_utc(spark)
    root = _folder(spark, "stream-throughput", folder)
    log = join_path(root, "updates")
    counts = windows.bucket_counts(_valid_decoded(topic_file_stream(spark, data_dir)), bucket)
    q = (_writer(counts, join_path(root, "checkpoint"), None, mode="update")
         .foreachBatch(lambda df, bid: write_partial(df, bid, log)).start())
    finish(q)
    updates = read_or_empty(spark, log, T.StructType(
        counts.schema.fields + [T.StructField("batch_id", T.LongType())]))
    return (updates.groupBy("bucket_start", "bucket_end")
            .agg(F.max_by("transactions", "batch_id").alias("transactions")))


def _window_partials(scored: DataFrame, duration) -> tuple[DataFrame, DataFrame]:
    timed = windows.timed(scored, duration)
    counts = (timed.groupBy(*windows.WINDOW_COLUMNS)
              .agg(F.count(F.lit(1)).alias("total_ingress_count"),
                   F.count_if(F.col("fraud_flag") == NORMAL).alias("validated_count"),
                   F.count_if(F.col("fraud_flag") == FRAUD).alias("fraud_count")))
    by_category = (timed.where(F.col("fraud_flag") == FRAUD)
                   .groupBy(*windows.WINDOW_COLUMNS, "merchant_category")
                   .agg(F.count(F.lit(1)).alias("fraud_attempts")))
    return counts, by_category


def _run_counters(spark: SparkSession, data_dir: str, root: str, duration) -> tuple[str, str]:
    counts_path, category_path = join_path(root, "window_counts"), join_path(root, "fraud_by_category")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_micro_batch(batch, batch_id, join_path(root, "anchors"))
        counts, by_category = _window_partials(scored, duration)
        write_partial(counts, batch_id, counts_path)
        write_partial(by_category, batch_id, category_path)
        scored.unpersist()

    valid = _valid_decoded(topic_file_stream(spark, data_dir))
    q = _writer(valid, join_path(root, "checkpoint"), None).foreachBatch(per_batch).start()
    finish(q)
    return counts_path, category_path


def stream_window_counts(spark: SparkSession, data_dir: str, folder: str | None = None,
                         duration=SIX_HOURS) -> DataFrame:
    """Per-window ingress, validated and fraud counts, updated per micro-batch."""
    root = _folder(spark, "stream-counters", folder)
    counts_path, _ = _run_counters(spark, data_dir, root, duration)
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()),
                           *[T.StructField(c, T.LongType()) for c in
                             ("total_ingress_count", "validated_count", "fraud_count", "batch_id")]])
    return current_totals(spark, counts_path, windows.WINDOW_COLUMNS,
                          ["total_ingress_count", "validated_count", "fraud_count"], schema)


def stream_fraud_by_category(spark: SparkSession, data_dir: str, folder: str | None = None,
                             duration=SIX_HOURS) -> DataFrame:
    """Per-window fraud attempts by category, updated per micro-batch."""
    root = _folder(spark, "stream-counters", folder)
    _, category_path = _run_counters(spark, data_dir, root, duration)
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()),
                           T.StructField("merchant_category", T.StringType()),
                           T.StructField("fraud_attempts", T.LongType()),
                           T.StructField("batch_id", T.LongType())])
    return current_totals(spark, category_path, [*windows.WINDOW_COLUMNS, "merchant_category"],
                          ["fraud_attempts"], schema)


def start_scoring(source: DataFrame, stored_path: str, checkpoint: str,
                  rejects_path: str | None = None, trigger: str | None = None,
                  anchors: DataFrame | None = None, state_ttl=None,
                  existing: tuple[DataFrame, ...] = ()) -> list[StreamingQuery]:
    """Ingest, score and store: the end-to-end screening stream.

    ``source`` is a stream of topic records.  Valid records are scored with
    per-user state and appended exactly once to the stored table at
    ``stored_path`` with their micro-batch id; records lacking a user or event
    time go, with their position and raw text, to ``rejects_path`` through a
    second, stateless query with its own checkpoint.

    With a ``trigger`` the stream is live and forgets a user's anchor after
    ``state_ttl`` without a row, LIVE_STATE_TTL unless given.  A bounded run
    forgets none by default: its processing times say nothing about the users.
    """
    if trigger is not None and state_ttl is None:
        state_ttl = LIVE_STATE_TTL

    def store(batch: DataFrame, batch_id: int) -> None:
        scored = score_micro_batch(batch, batch_id, join_path(checkpoint, "anchors"), state_ttl=state_ttl, saved=anchors)
        append_exactly_once(scored.select(*STORED_SCORED), batch_id, stored_path, existing)
        scored.unpersist()

    queries = [_writer(_valid_decoded(source), join_path(checkpoint, "scoring"), trigger).foreachBatch(store).start()]
    if rejects_path is not None:
        rejects = topic.reject_rows(source)
        queries.append(_writer(rejects, join_path(checkpoint, "rejects"), trigger)
                       .format("parquet").option("path", rejects_path).start())
    return queries


def stream_score_store(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the end-to-end stream over the topic; return the stored rows."""
    root = _folder(spark, "score-store", folder)
    stored_path = join_path(root, "stored")
    for q in start_scoring(topic_file_stream(spark, data_dir), stored_path,
                           join_path(root, "checkpoint"), rejects_path=join_path(root, "rejects")):
        finish(q)
    return _as_int_user(read_or_empty(spark, stored_path, STORED_SCHEMA), STORED_SCORED)


CLEAN_SCHEMA = ("txn_id long, arrival timestamp, user_id int, timestamp timestamp, merchant_category string, "
                "amount double, location string")


def clean_transactions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land the topic as a table of typed transactions, each payload once;
    unusable records go to ``rejects`` beside it.  Run again with the same
    ``folder``, it adds what is new in the topic but no copy of old payloads."""
    root = _folder(spark, "clean-transactions", folder)
    clean = join_path(root, "transactions")
    for q in start_cleaning(topic_file_stream(spark, data_dir), clean, join_path(root, "rejects"), join_path(root, "checkpoint")):
        finish(q)
    return read_or_empty(spark, clean, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def stream_resume(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Restart the stopped scorer: records from each partition's committed
    end offset on, starting every user from its saved anchor.  The scored
    rows are appended to a stored table (skipping transactions already in
    the existing one) and returned."""
    root = _folder(spark, "stream-resume", folder)
    out, stored_path = join_path(root, "scored"), join_path(root, "stored")
    points = topic.resume_points(topic_records(spark, data_dir), offset_commits(spark, data_dir))
    pending = (topic_file_stream(spark, data_dir)
               .join(F.broadcast(points.select("partition", "resume_offset")), "partition")
               .where(F.col("offset") >= F.col("resume_offset")).drop("resume_offset"))
    saved, existing = saved_anchors(spark, data_dir), (stored_table(spark, data_dir),)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_micro_batch(batch, batch_id, join_path(root, "anchors"), saved=saved)
        rows = scored.select(*STORED_SCORED)
        rows.write.mode("overwrite").parquet(join_path(out, f"batch={batch_id}"))
        append_exactly_once(rows, batch_id, stored_path, existing)
        scored.unpersist()

    q = _writer(_valid_decoded(pending), join_path(root, "checkpoint"), None).foreachBatch(per_batch).start()
    finish(q)
    schema = T.StructType([STORED_SCHEMA[c] for c in STORED_SCORED])
    return _as_int_user(read_or_empty(spark, out, schema), STORED_SCORED)


# Batch id under which a resumed batch is appended when none is given.
RESUMED_BATCH_ID = 1_000_000


def sink_append(spark: SparkSession, data_dir: str, folder: str | None = None,
                batch_id: int = RESUMED_BATCH_ID) -> DataFrame:
    """Append the resumed batch to the stored table exactly once.

    The append runs twice with the same batch id; the second run must add
    nothing, and the rows of the first run are returned.
    """
    root = _folder(spark, "sink-append", folder)
    batch = stream_resume(spark, data_dir, join_path(root, "resume"))
    target = join_path(root, "stored")
    existing = (stored_table(spark, data_dir),)
    first = append_exactly_once(batch, batch_id, target, existing)
    again = append_exactly_once(batch, batch_id, target, existing)
    if not again.isEmpty():
        raise AssertionError("a repeated append of the same batch added rows")
    return first


def idle_state_expiry(spark: SparkSession, data_dir: str, state_ttl="10 minutes") -> DataFrame:
    """Where the live scorer forgets a user's anchor.

    The streaming scorer drops a user's state after ``state_ttl`` of
    processing time without a row for that user (the expiry itself emits
    nothing).  Replaying the topic with each record's arrival time as its
    processing time, this lists the valid records that arrive after such a
    gap, so their user starts again without an anchor: user, record, its
    arrival, the previous arrival of the same user and the idle time.
    The previous arrival is a running maximum in arrival order, computed
    with the chunked scan so a hot user is not gathered into one task.
    """
    from paysift.functions.timeparts import duration_us
    from paysift.operators.scan import prior_max
    valid = topic.decoded_with_position(topic_records(spark, data_dir)).where("is_valid")
    keyed = valid.select("txn_id", F.col("user_id").cast("long").alias("user_id"), "arrival",
                         F.unix_micros("arrival").alias("_a"), F.col("partition").cast("long").alias("_p"),
                         "offset")
    scanned = prior_max(keyed, "user_id", ["_a", "_p", "offset"], "_a")
    idle = F.col("_a") - F.col("prior_max")
    return (scanned.where(idle > F.lit(duration_us(state_ttl)))
            .select(F.col("user_id").cast("int").alias("user_id"), "txn_id", "arrival",
                    F.timestamp_micros("prior_max").alias("previous_arrival"),
                    (idle / F.lit(1_000_000.0)).alias("idle_seconds")))
