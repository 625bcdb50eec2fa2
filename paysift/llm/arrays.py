"""Texts as flat byte arrays inside Arrow tasks.

Operators that look at every byte or word receive Arrow batches, cut them into
slices of bounded size and work on the whole slice at once, without a Python
loop over characters.  A null text counts as empty throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.session import checkpoint_root, use_utc

SLICE_BYTES = 2 << 20
NO_ID = np.iinfo(np.int64).min
ROW_KEY = "__row_key"

# Odd 64-bit constants of the mixing function.
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and text columns, named ``id`` and ``text``."""
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                       F.col(f"`{text_col}`").cast("string").alias("text"))


def with_row_keys(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with one more column, ROW_KEY: an integer that no two rows
    share, in the order of their ids, null ids first.

    Where no id repeats, the key is the id itself.  Otherwise the rows are
    sorted and numbered once, and stored, so that every reader sees the same
    numbers."""
    own = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(int(NO_ID)))
    keyed = docs.withColumn(ROW_KEY, own)
    if keyed.groupBy(ROW_KEY).count().where("count > 1").isEmpty():
        return keyed
    # The place in the input divides even the rows of one id over many tasks.
    placed = keyed.withColumn("__place", F.monotonically_increasing_id()).orderBy(ROW_KEY, "__place")
    return cut_lineage(placed.withColumn(ROW_KEY, F.monotonically_increasing_id()).drop("__place"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared checkpoint folder, so that later readers
    neither recompute it nor depend on the executors that made it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them."""
    if column.null_count:
        column = pc.fill_null(column, pa.scalar("", column.type))
    width = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, ends, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def id_array(column: pa.Array) -> np.ndarray:
    """Ids as integers; a null id becomes the smallest integer."""
    return np.asarray(pc.fill_null(column, int(NO_ID)).to_numpy(zero_copy_only=False), np.int64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text.  A longer
    text comes alone and whole."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names for ordered pairs of names."""
    return mix(left * _GOLDEN + (right ^ (right >> np.uint64(32))) * _M2 + _M1)
