"""The streaming scorer: the two rules with per-user state across micro-batches.

``groupBy("user_id").applyInPandasWithState`` keeps each user's anchor
(location and time of the last NORMAL transaction) in the state store, which
is checkpointed with the query.  Within a micro-batch a user's rows are taken
in (timestamp, txn_id) order, so the result does not depend on how Spark
happens to deliver them; across micro-batches rows are taken as they arrive,
and time differences are signed, so a late row from another location is
FRAUD however old it is.  No watermark is used: late rows are scored, never
dropped, which keeps the reports reconcilable.

Each micro-batch brings one user at most the rows of that batch, which the
source's trigger limit (``maxOffsetsPerTrigger`` / ``maxFilesPerTrigger``)
bounds.  The high-value rule and the NaN bookkeeping run in the JVM; only the
sequential part crosses to Python, as Arrow batches.  A user's rows come unsorted,
so all of the micro-batch are held until the first can be judged: as plain columns
of 34 bytes a row, where texts are numbers and each different one is stored once.
They are judged and given back slice by slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paysift.functions.rules import HIGH_VALUE_THRESHOLD, LOCATION_WINDOW, high_value
from paysift.functions.timeparts import duration_us
from paysift.operators.scoring import Anchor, Judge

STATE_SCHEMA = T.StructType([
    T.StructField("has", T.BooleanType()),
    T.StructField("prev_location", T.StringType()),
    T.StructField("prev_us", T.LongType()),
])

_IN = ["txn_id", "user_id", "_t", "merchant_category", "amount", "location", "_hv", "_nan",
       "_init_loc", "_init_us"]

OUT_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("_t", T.LongType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("_nan", T.BooleanType()),
    T.StructField("is_high_value", T.BooleanType()),
    T.StructField("is_impossible_location", T.BooleanType()),
    T.StructField("fraud_flag", T.StringType()),
])

_NUMBERS = ["txn_id", "_t", "amount", "_hv", "_nan"]
_TEXTS = ["merchant_category", "location"]
# How many rows of a user are judged and given back at once.
SLICE_ROWS = 10_000


def _clean(v):
    if v is None or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    return v


def _hold(pdf: pd.DataFrame, held: dict[str, list[np.ndarray]], texts: dict[str | None, int]) -> None:
    """Add rows to the columns ``held``; ``texts`` numbers the different texts."""
    for c in _NUMBERS:
        # A copy, as a view would keep all the data that the rows came with.
        held[c].append(np.array(pdf[c]))
    for c in _TEXTS:
        held[c].append(np.fromiter((texts.setdefault(v, len(texts)) for v in pdf[c].tolist()), np.int32, len(pdf)))


def _state_function(within_us: int, ttl_ms: int | None, saved: bool):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            if saved:
                # An empty state keeps the saved anchor from coming back.
                state.update((False, None, None))
            else:
                state.remove()
            return
        held, texts, first = {c: [] for c in _NUMBERS + _TEXTS}, {}, None
        for pdf in batches:
            if len(pdf):
                first = first or (_clean(pdf["_init_loc"].iat[0]), _clean(pdf["_init_us"].iat[0]))
                _hold(pdf, held, texts)
        if first is None:
            return
        rows = {c: np.concatenate(held.pop(c)) for c in _NUMBERS + _TEXTS}
        words = np.array([_clean(v) for v in texts], object)
        if state.exists:
            has, loc, us = state.get
            entry = Anchor(loc, us) if has else None
        else:
            loc0, us0 = first
            usable = loc0 is not None and loc0 != "" and us0 is not None
            entry = Anchor(loc0, int(us0)) if usable else None
        judge = Judge(entry, key=0)
        order = np.lexsort((rows["txn_id"].astype(np.int64, copy=False), rows["_t"]))
        for start in range(0, len(order), SLICE_ROWS):
            part = {c: v[order[start:start + SLICE_ROWS]] for c, v in rows.items()}
            n, hv, places = len(part["_t"]), part["_hv"], words[part["location"]]
            fired = np.array(judge.rows([0] * n, part["_t"].tolist(), hv.tolist(), [within_us] * n, places.tolist(),
                                        [False] * n, [0] * n)[0], bool)
            yield pd.DataFrame({
                "txn_id": part["txn_id"],
                "user_id": np.full(n, key[0]),
                "_t": part["_t"],
                "merchant_category": words[part["merchant_category"]],
                "amount": part["amount"],
                "location": places,
                "_nan": part["_nan"],
                "is_high_value": hv,
                "is_impossible_location": fired,
                "fraud_flag": np.where(hv | fired, "FRAUD", "NORMAL"),
            })
        state.update((judge.anchor is not None, *(judge.anchor or (None, None))))
        if ttl_ms is not None:
            state.setTimeoutDuration(ttl_ms)
    return step


def score_stream(valid: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD,
                 within=LOCATION_WINDOW, state_ttl=None, anchors: DataFrame | None = None) -> DataFrame:
    """Score a stream (or table) of valid decoded transactions.

    ``state_ttl`` (for example ``"10 minutes"``) forgets a user's anchor after
    that much processing time without a row for the user; ``None`` keeps
    state forever, which bounded replays need.  ``anchors`` gives saved
    per-user state to start from (joined to the stream as a static table); an
    anchor is usable only with non-null time and non-empty location, and until
    the user's state is forgotten.
    """
    rows = valid.select(
        "txn_id", F.col("user_id").cast("long").alias("user_id"),
        F.unix_micros("timestamp").alias("_t"), "merchant_category", "amount", "location",
        high_value(F.col("amount"), threshold).alias("_hv"),
        F.coalesce(F.isnan("amount"), F.lit(False)).alias("_nan"))
    if anchors is not None:
        init = anchors.select(F.col("user_id").cast("long").alias("user_id"),
                              F.col("prev_location").alias("_init_loc"),
                              F.unix_micros("prev_time").alias("_init_us"))
        rows = rows.join(init, "user_id", "left")
    else:
        rows = rows.withColumn("_init_loc", F.lit(None).cast("string")).withColumn(
            "_init_us", F.lit(None).cast("long"))
    ttl_ms = None if state_ttl is None else duration_us(state_ttl) // 1000
    timeout = GroupStateTimeout.NoTimeout if ttl_ms is None else GroupStateTimeout.ProcessingTimeTimeout
    scored = rows.select(*_IN).groupBy("user_id").applyInPandasWithState(
        _state_function(duration_us(within), ttl_ms, anchors is not None), OUT_SCHEMA, STATE_SCHEMA, "append", timeout)
    return scored.select(
        "txn_id", "user_id", F.timestamp_micros("_t").alias("timestamp"), "merchant_category",
        F.when(F.col("_nan"), F.lit(float("nan"))).otherwise(F.col("amount")).alias("amount"),
        "location", "is_high_value", "is_impossible_location", "fraud_flag")
