"""Batch readers for the tables the screening jobs work on.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers only
declare the scan; Catalyst pushes filters and column pruning into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paysift.session import use_utc

# Raw records of the transactions topic, exactly as a topic source returns them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The stored table of screened transactions, as the streaming sink appends it.
STORED_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("fraud_flag", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("stored_at", T.TimestampType()),
])

# Saved per-user scoring state: the user's last legitimate transaction.
ANCHOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("prev_location", T.StringType()),
    T.StructField("prev_time", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored (scored) transactions: ``scored_txns``."""
    return read_table(spark, data_dir, "scored_txns")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions topic as a bounded table: ``txn_messages``."""
    return read_table(spark, data_dir, "txn_messages")


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")


def saved_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anchors")


def export_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_runs")
