"""Streaming sources for the transactions topic.

``kafka_stream`` is the production source.  ``topic_file_stream`` reads the
same columns from Parquet files of topic records as they land in a folder,
which is how the jobs run without a broker; both feed the same decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.session import use_utc
from paysift.sources.tables import TOPIC_SCHEMA


def topic_file_stream(spark: SparkSession, data_dir: str, name: str = "txn_messages",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records from ``<data_dir>/<name>.parquet`` as a stream; the table
    may be one file or a folder of files."""
    use_utc(spark)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source takes a plain path for a folder, but any match of a pattern.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def kafka_stream(spark: SparkSession, servers: str, topic: str = "transactions",
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic (needs the Kafka connector on the classpath).

    ``max_offsets_per_trigger`` bounds each micro-batch, which bounds the
    rows any one user can bring to the stateful scorer in one batch.
    """
    use_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")
