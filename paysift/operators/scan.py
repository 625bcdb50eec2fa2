"""Running maximum over each key's earlier rows, without a per-key task.

``max`` over ``Window.partitionBy(key).orderBy(...)`` would sort and buffer a
hot key in a single task.  Here the rows are range-partitioned on
``(key, order)`` so a hot key is cut into many chunks; each chunk computes its
local running maximum, and because ``max`` is associative the value carried
into a chunk is simply the maximum of the preceding chunks of the same key,
derived from one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.timeparts import as_micros, from_micros, timestamp_columns
from paysift.session import checkpoint_root, materialize, use_utc

_FIELDS = [
    T.StructField("_prior", T.LongType()),
    T.StructField("_chunk", T.IntegerType()),
    T.StructField("_first_run", T.BooleanType()),
    T.StructField("_kind", T.IntegerType()),
    T.StructField("_s_first", T.LongType()),
    T.StructField("_s_last", T.LongType()),
    T.StructField("_s_max", T.LongType()),
]


def _local_prior(key: str, value: str, columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        chunk = TaskContext.get().partitionId()
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        keys = pdf[key]
        running = pdf[value].groupby(keys, sort=False).cummax()
        prior = running.groupby(keys, sort=False).shift(1)
        out = pdf.copy()
        out["_prior"] = pd.array(prior, dtype="Int64")
        out["_chunk"] = chunk
        out["_first_run"] = (keys == keys.iloc[0]).to_numpy()
        out["_kind"] = 0
        for c in ("_s_first", "_s_last", "_s_max"):
            out[c] = None
        yield out[columns]
        last_key = keys.iloc[-1]
        summary = {c: [None] for c in columns}
        summary.update({"_chunk": [chunk], "_kind": [1], "_s_first": [int(keys.iloc[0])],
                        "_s_last": [int(last_key)],
                        "_s_max": [int(pdf.loc[keys == last_key, value].max())]})
        yield pd.DataFrame(summary, columns=columns)
    return run


def prior_max(df: DataFrame, key: str, order: Sequence[str], value: str,
              chunks: int | None = None) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` (a bigint) among earlier rows
    of the same ``key`` in ``order``; null for a key's first row."""
    spark = use_utc(df.sparkSession)
    checkpoint_root(spark)
    n = int(chunks or spark.conf.get("spark.sql.shuffle.partitions"))
    stamps = timestamp_columns(df)
    df = as_micros(df, stamps)
    in_fields = [T.StructField(f.name, f.dataType, True) for f in df.schema.fields]
    schema = T.StructType(in_fields + _FIELDS)
    columns = schema.fieldNames()
    local = materialize(df.repartitionByRange(n, key, *order)
                        .sortWithinPartitions(key, *order)
                        .mapInPandas(_local_prior(key, value, columns), schema),
                        "prior-max-chunks")
    summaries = sorted((r.asDict() for r in local.where("_kind = 1")
                        .select("_chunk", "_s_first", "_s_last", "_s_max").collect()),
                       key=lambda r: r["_chunk"])
    carries = []
    prev, prev_carry = None, None
    for r in summaries:
        carry = None
        if prev is not None and prev["_s_last"] == r["_s_first"]:
            carry = prev["_s_max"]
            if prev["_s_first"] == prev["_s_last"] and prev_carry is not None:
                carry = max(carry, prev_carry)
        if carry is not None:
            carries.append((r["_chunk"], int(carry)))
        prev, prev_carry = r, carry
    rows = local.where("_kind = 0")
    if carries:
        carry_df = spark.createDataFrame(carries, "_chunk int, _carry long")
        rows = rows.join(F.broadcast(carry_df), "_chunk", "left")
        prior = F.when(F.col("_first_run") & F.col("_carry").isNotNull(),
                       F.greatest(F.col("_prior"), F.col("_carry"))).otherwise(F.col("_prior"))
    else:
        prior = F.col("_prior")
    return from_micros(rows.select(*df.columns, prior.alias("prior_max")), stamps)
