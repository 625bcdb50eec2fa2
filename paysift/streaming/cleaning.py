"""Landing a topic as a clean table: each payload once, however often it was sent.

Producers send records again after a timeout, at a later offset and perhaps to
another partition, minutes or weeks after the first copy.  The stream therefore
remembers every payload it has landed, by its SHA-256 digest, in checkpointed
state without a time limit.  That state is an ordinary streaming aggregation, so
copies within a micro-batch are combined inside each task before anything is
shuffled.  It grows with the number of payloads: large topics should keep it in
RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.operators import topic
from paysift.streaming.sinks import join_path, write_partial

CLEAN_COLUMNS = ["txn_id", "arrival", "user_id", "timestamp", "merchant_category", "amount", "location"]


def first_copies(source: DataFrame) -> DataFrame:
    """Valid transactions of a topic stream whose payload no earlier
    micro-batch held, for a query in ``update`` mode.

    Of the copies in one micro-batch the first to arrive counts, by (record
    time, partition, offset).  Payloads are the same only byte for byte.
    """
    # Every trigger has its own time: a payload is new while its first and its
    # last one are the same.
    valid = topic.decoded_with_position(source).where("is_valid").withColumn("trigger", F.current_timestamp())
    first = F.min(F.struct("arrival", "partition", "offset", *[c for c in CLEAN_COLUMNS if c != "arrival"]))
    seen = valid.groupBy(F.unhex(F.sha2("value", 256)).alias("digest")).agg(
        first.alias("first"), F.min("trigger").alias("first_trigger"), F.max("trigger").alias("last_trigger"))
    return seen.where("first_trigger = last_trigger").select(*[f"first.{c}" for c in CLEAN_COLUMNS])


def start_cleaning(source: DataFrame, clean_path: str, rejects_path: str, checkpoint: str,
                   trigger: str | None = None) -> list[StreamingQuery]:
    """Land a stream of topic records in the clean table at ``clean_path`` and
    set unusable ones aside, with their position and raw text, at
    ``rejects_path``.

    Each micro-batch writes its own partition of the clean table, replaced if
    it is retried.  Without a ``trigger`` the queries end once they have read
    all there is; started again with the same ``checkpoint`` they go on from
    there and still know every payload.
    """
    def writer(rows: DataFrame, name: str, mode: str):
        w = rows.writeStream.outputMode(mode).option("checkpointLocation", join_path(checkpoint, name))
        return w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)

    return [writer(first_copies(source), "clean", "update")
            .foreachBatch(lambda batch, batch_id: write_partial(batch, batch_id, clean_path)).start(),
            writer(topic.reject_rows(source), "rejects", "append").format("parquet").option("path", rejects_path).start()]
