"""The stored table in a relational database, over JDBC.

Needs the database's JDBC driver on the classpath.  The window scan pushes
its half-open time range into the database query and can read in parallel
on a numeric column; the append skips transactions the table already holds,
so a replayed micro-batch adds nothing (a unique key on ``txn_id`` in the
database also covers a task retried after its commit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.timeparts import instant
from paysift.operators.stored import STORED_COLUMNS


def read_scored_window(spark: SparkSession, url: str, table: str, start, end,
                       properties: dict | None = None, partition_column: str | None = "txn_id",
                       num_partitions: int = 8) -> DataFrame:
    """All columns of the rows with ``start <= timestamp < end``."""
    props = dict(properties or {})
    lo, hi = instant(start), instant(end)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if partition_column:
        bounds = (reader.load().where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
                  .agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")).first())
        if bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"]))
                      .option("numPartitions", str(num_partitions)))
    return reader.load().where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))


def append_scored(batch: DataFrame, batch_id: int, url: str, table: str,
                  properties: dict | None = None) -> DataFrame:
    """Append a scored micro-batch once; returns the rows appended."""
    spark = batch.sparkSession
    props = dict(properties or {})
    rows = batch.dropDuplicates(["txn_id"])
    bounds = rows.agg(F.min("txn_id").alias("lo"), F.max("txn_id").alias("hi")).first()
    if bounds["lo"] is None:
        return rows.limit(0)
    stored_ids = (spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
                  .load().select("txn_id").where(F.col("txn_id").between(bounds["lo"], bounds["hi"])))
    out = (rows.join(stored_ids, "txn_id", "left_anti")
           .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
           .withColumn("stored_at", F.current_timestamp())
           .select(*[c for c in STORED_COLUMNS if c in rows.columns or c in ("batch_id", "stored_at")]))
    out = out.persist()
    out.write.format("jdbc").option("url", url).option("dbtable", table).options(**props).mode("append").save()
    return out
