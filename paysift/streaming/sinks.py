"""Micro-batch sinks of the screening stream.

The stored table is a Parquet dataset partitioned by ``batch_id``.  Appending
a micro-batch is exactly-once: rows whose ``txn_id`` is already stored (under
any batch, a retried attempt of this one included) are skipped, so a retried
or replayed batch adds nothing; a failed attempt commits nothing, because
each append is a single Spark write job.

Per-window counters are kept the same way: each micro-batch writes its own
partial counts under its ``batch_id`` (replaced on retry), and the current
value of a counter is the sum of the partials.  No row is ever dropped for
being late; it simply adds to its own window's partial.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.stored import STORED_COLUMNS


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(
        not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an output folder with its known schema; an output that never
    received a row (no files, or no folder at all) reads as empty."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _id_ranges(rows: DataFrame) -> list[tuple[int, int]]:
    """Per topic partition (the high bits of ``txn_id``), the batch's id
    range: one small row per partition."""
    part = F.shiftright(F.col("txn_id"), 40)
    return [(r["lo"], r["hi"]) for r in rows.groupBy(part.alias("p"))
            .agg(F.min("txn_id").alias("lo"), F.max("txn_id").alias("hi")).collect()]


def append_exactly_once(batch: DataFrame, batch_id: int, target: str,
                        existing: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Append scored rows to the stored table at ``target`` as batch
    ``batch_id``; returns the rows this call appended.

    Rows whose ``txn_id`` is already stored there (under any batch, this one
    included) or in one of the ``existing`` tables are skipped, so a retried
    or replayed batch appends nothing new.  Stored ids are looked up only
    within the batch's id range of each topic partition: appended files are
    sorted by id, so Parquet statistics skip every row group outside those
    ranges and the lookup does not grow with the table.  The returned rows are
    read back from the table by their batch and storing time, so no second
    copy of them is kept.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["txn_id"])
    current = read_if_present(spark, target)
    others = list(existing) + ([current] if current is not None else [])
    if others:
        ranges = _id_ranges(rows)
        if ranges:
            cond = None
            for lo, hi in ranges:
                c = F.col("txn_id").between(lo, hi)
                cond = c if cond is None else cond | c
            ids = None
            for t in others:
                part = t.select("txn_id").where(cond)
                ids = part if ids is None else ids.unionByName(part)
            rows = rows.join(ids.distinct(), "txn_id", "left_anti")
    stored_at = F.lit(datetime.now(timezone.utc))
    new = (rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
           .withColumn("stored_at", stored_at).select(*STORED_COLUMNS))
    new.sortWithinPartitions("txn_id").write.mode("append").partitionBy("batch_id").parquet(target)
    return (read_or_empty(spark, target, new.schema)
            .where((F.col("batch_id") == int(batch_id)) & (F.col("stored_at") == stored_at))
            .select(*STORED_COLUMNS))


def write_partial(counts: DataFrame, batch_id: int, target: str) -> None:
    """Write one micro-batch's partial aggregates under its batch id."""
    counts.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (counts.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").partitionBy("batch_id").parquet(target))


def current_totals(spark: SparkSession, target: str, keys: list[str], values: list[str],
                   schema=None) -> DataFrame:
    """Current value of per-key counters kept as per-batch partials."""
    partials = read_or_empty(spark, target, schema) if schema is not None else spark.read.parquet(target)
    return partials.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(v) for v in values])


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts]) if "://" in root else os.path.join(root, *parts)
