"""Audits of the raw transactions topic and of the stream's progress on it.

Arrival order is (record timestamp, partition, offset).  Resume points come
from the offset-commit log: per partition, the end offset of the highest
committed micro-batch, or the partition's first offset when nothing was
committed.  The commit log and the resume table have one row per partition or
batch, so they stay the small side of every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions import wire
from paysift.functions.timeparts import utc_text
from paysift.operators.scan import prior_max

# Offsets are matched to commits in cells of 2 ** CELL_BITS.
CELL_BITS = 10

WIRE_FIELDS = wire.WIRE_SCHEMA.fieldNames()


def landed(records: DataFrame) -> DataFrame:
    """Every record unchanged: position, arrival time and payload text."""
    return records.select("partition", "offset", F.col("timestamp").alias("arrival"),
                          wire.payload_text(F.col("value")).alias("payload"))


def decoded_with_position(records: DataFrame) -> DataFrame:
    """Decoded transactions that keep their topic position and arrival time."""
    return wire.decode(records.withColumn("arrival", F.col("timestamp")),
                       keep=("partition", "offset", "arrival", "value"))


def reject_rows(records: DataFrame) -> DataFrame:
    """Records that cannot be scored, with position, raw text and reason."""
    d = decoded_with_position(records).where(~F.col("is_valid"))
    return d.select("partition", "offset", "arrival",
                    wire.payload_text(F.col("value")).alias("payload"),
                    wire.reject_reason(F.col("_readable"), F.col("user_id")).alias("reason"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    return (rejects.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("arrival").alias("first_arrival"),
                 F.max("arrival").alias("last_arrival")))


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Byte-identical payloads stored at two or more positions.

    Grouping on the bytes themselves keeps the comparison exact; partial
    aggregation collapses the copies inside each task before the shuffle.
    """
    first = F.min(F.struct(F.col("timestamp"), F.col("partition"), F.col("offset")))
    return (records.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("f"),
                 F.min("timestamp").alias("first_arrival"),
                 F.max("timestamp").alias("last_arrival"))
            .where(F.col("copies") >= 2)
            .select(wire.payload_text(F.col("value")).alias("payload"), "copies",
                    F.col("f.partition").alias("first_partition"),
                    F.col("f.offset").alias("first_offset"),
                    "first_arrival", "last_arrival"))


def resume_points(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition present in the topic: where a restarted stream resumes."""
    committed = (commits.where(F.col("committed_at").isNotNull())
                 .groupBy("partition")
                 .agg(F.max_by("end_offset", "batch_id").alias("committed_end"),
                      F.max("committed_at").alias("last_commit_at")))
    extent = (records.groupBy("partition")
              .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))
    return (extent.join(committed, "partition", "left")
            .select("partition",
                    F.coalesce("committed_end", "first_offset").alias("resume_offset"),
                    (F.col("last_offset") + 1).alias("next_offset"),
                    "last_commit_at"))


def pending_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Records at or past their partition's resume point.  The resume points
    are one row for each topic partition, so they go to the records."""
    points = resume_points(records, commits).select("partition", "resume_offset")
    return (records.join(F.broadcast(points), "partition")
            .where(F.col("offset") >= F.col("resume_offset"))
            .drop("resume_offset"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    points = resume_points(records, commits)
    pending = (pending_records(records, commits).groupBy("partition")
               .agg(F.count(F.lit(1)).alias("lag_records"),
                    F.min("timestamp").alias("oldest_pending_arrival")))
    return (points.join(pending, "partition", "left")
            .select("partition", "resume_offset", "next_offset",
                    F.coalesce("lag_records", F.lit(0)).cast("long").alias("lag_records"),
                    "oldest_pending_arrival", "last_commit_at"))


def out_of_order(valid: DataFrame, chunks: int | None = None) -> DataFrame:
    """Valid transactions that arrived after a later-timed one of the same user.

    ``valid`` needs ``txn_id, user_id, timestamp, arrival, partition, offset``.
    """
    keyed = valid.select(
        "txn_id", F.col("user_id").cast("long").alias("user_id"), "timestamp", "arrival",
        F.unix_micros("arrival").alias("_a"), F.col("partition").cast("long").alias("_p"),
        "offset", F.unix_micros("timestamp").alias("_t"))
    scanned = prior_max(keyed, "user_id", ["_a", "_p", "offset"], "_t", chunks)
    return (scanned.where(F.col("prior_max") > F.col("_t"))
            .select("txn_id", F.col("user_id").cast("int").alias("user_id"), "timestamp", "arrival",
                    F.timestamp_micros("prior_max").alias("max_prior_timestamp"),
                    (F.col("prior_max") - F.col("_t")).alias("behind_us")))


def batch_progress(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per micro-batch of the commit log: its records, those that cannot be
    scored, and how long they had waited from arrival to commit, in seconds.

    Commits and records meet in short cells of offsets, as a join on ranges alone
    would compare each record with every commit of its partition.  Waits of a
    batch that was not committed are unknown.
    """
    cells = F.sequence(F.shiftright("start_offset", CELL_BITS), F.shiftright(F.col("end_offset") - 1, CELL_BITS))
    taken = commits.where("end_offset > start_offset").withColumn("cell", F.explode(cells))
    rows = (decoded_with_position(records).select("partition", "offset", "arrival", "is_valid")
            .withColumn("cell", F.shiftright("offset", CELL_BITS)))
    wait = F.unix_micros("committed_at") - F.unix_micros("arrival")
    found = (rows.join(taken, ["partition", "cell"]).where("offset >= start_offset AND offset < end_offset")
             .groupBy("batch_id")
             .agg(F.count(F.lit(1)).alias("records"), F.count_if(~F.col("is_valid")).alias("unusable"),
                  (F.avg(wait) / F.lit(1e6)).alias("mean_wait_seconds"),
                  (F.max(wait) / F.lit(1e6)).alias("longest_wait_seconds")))
    return (commits.select("batch_id").distinct().join(found, "batch_id", "left")
            .fillna(0, ["records", "unusable"]))


def format_profile(records: DataFrame) -> DataFrame:
    """Per arrival day (UTC), the top-level fields of the payloads and the JSON
    types of their values, with the number of records.

    Of a name that occurs twice in a payload the last value counts.  A field of
    the wire format that a payload lacks has the type ``missing``.  Payloads that
    are not one complete object are left out, as are those with a nested object
    that repeats a name, whose values have no defined type.
    """
    # As in decoding, a second element shows whether anything follows the object.
    listed = F.concat(F.lit("["), wire.payload_text(F.col("value")), F.lit(",{}]"))
    parsed = records.select(F.to_date(utc_text(F.col("timestamp"), "yyyy-MM-dd")).alias("arrival_date"),
                            F.inline(F.array(F.struct(F.from_json(listed, "array<map<string,variant>>").alias("json")))))
    last = F.when(F.size("json") == 2, F.map_entries(F.try_element_at("json", F.lit(1))))
    fields = parsed.select("arrival_date", last.alias("fields")).where("fields IS NOT NULL")
    names = F.col("fields.key")
    kept = F.when(F.size(F.array_distinct(names)) == F.size(names), F.col("fields")).otherwise(
        F.filter("fields", lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"])))
    missing = F.transform(F.array_except(F.array(*map(F.lit, WIRE_FIELDS)), names),
                          lambda name: F.struct(name.alias("key"), F.lit(None).cast("variant").alias("value")))
    # The outermost type only, such as ARRAY or DECIMAL; null where the field is missing.
    kind = F.substring_index(F.substring_index(F.schema_of_variant("value"), "<", 1), "(", 1)
    counted = (fields.select("arrival_date", F.inline(F.concat(kept, missing)))
               .groupBy("arrival_date", F.col("key").alias("field"), kind.alias("kind")).agg(F.count(F.lit(1)).alias("n")))
    json_type = (F.when(F.col("kind").isNull(), "missing").when(F.col("kind") == "VOID", "null")
                 .when(F.col("kind").isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower("kind")).otherwise("number"))
    return counted.groupBy("arrival_date", "field", json_type.alias("json_type")).agg(F.sum("n").alias("records"))
