"""Jobs over the raw transactions topic: decoding, quarantine of records that
cannot be scored, payload-quality monitoring, producer re-sends, out-of-order
arrivals and re-encoding stored rows for republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.functions import wire
from paysift.operators import topic
from paysift.sources.tables import stored_table, topic_records

DECODED_COLUMNS = ["txn_id", "user_id", "timestamp", "merchant_category", "amount", "location", "is_valid"]


def decode_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded against the wire schema, validity marked."""
    return wire.decode(topic_records(spark, data_dir)).select(*DECODED_COLUMNS)


def reject_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records lacking a usable user id or event time, with position, raw
    text and reason.  With ``out`` they are also written to that folder, which
    must not exist yet."""
    rejects = topic.reject_rows(topic_records(spark, data_dir))
    if out is None:
        return rejects
    rejects.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per reason, with first and last arrival."""
    return topic.reject_summary(topic.reject_rows(topic_records(spark, data_dir)))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the producer sent more than once (byte-identical values)."""
    return topic.duplicate_payloads(topic_records(spark, data_dir))


DUPLICATE_PAYLOADS_SQL = """
SELECT decode(value) AS payload, count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM txn_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""


def out_of_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions that arrived after a later-timed one of the same user."""
    d = topic.decoded_with_position(topic_records(spark, data_dir)).where("is_valid")
    return topic.out_of_order(d.select("txn_id", "user_id", "timestamp", "arrival", "partition", "offset"))


def encode_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows as keyed topic records in the wire format."""
    return wire.encode(stored_table(spark, data_dir))


def publish(records: DataFrame, servers: str, topic_name: str = "transactions") -> None:
    """Write encoded records to a Kafka topic (needs the Kafka connector).

    Records carry the user id as key, so the producer's partitioner keeps each
    user's records in one partition and in order.
    """
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic_name).save())


def payload_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the payloads of each day carry and with which JSON types, to
    notice a changed message format before it turns values into nulls."""
    return topic.format_profile(topic_records(spark, data_dir))
