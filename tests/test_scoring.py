"""The scoring fold: hand-derived edge cases, chunking invariance, a brute
force comparison on generated histories, and the streaming scorer."""

import csv
import io
import random
import tracemalloc
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysift.operators.scoring import Anchor, Judge, run_outcomes, score
from paysift.streaming.scorer import _state_function, score_stream

BASE = datetime(2026, 5, 7, 21, 0, 0, tzinfo=timezone.utc)

# txn_id, user_id, seconds after BASE, amount, location, expected verdict.
EDGE_CASES = """txn_id,user_id,seconds,amount,location,expected
1,1,0,5000,USA,NORMAL
2,1,60,5000.01,USA,FRAUD
3,1,120,NULL,USA,NORMAL
4,1,180,NaN,USA,NORMAL
5,2,0,10,USA,NORMAL
6,2,600,10,UK,FRAUD
7,3,0,10,USA,NORMAL
8,3,600.000001,10,UK,NORMAL
9,4,0,10,USA,NORMAL
10,4,60,10,UK,FRAUD
11,4,120,10,USA,NORMAL
12,5,0,10,USA,NORMAL
13,5,60,10,UK,FRAUD
14,5,120,10,UK,FRAUD
15,5,601,10,UK,NORMAL
16,5,660,10,USA,FRAUD
17,6,0,6000,UK,FRAUD
18,6,60,10,USA,NORMAL
19,7,0,10,China,NORMAL
20,7,60,10,USA,FRAUD
21,7,120,7000,USA,FRAUD
22,8,0,10,USA,NORMAL
23,8,540,10,USA,NORMAL
24,8,1080,10,UK,FRAUD
25,9,0,10,USA,NORMAL
26,9,60,10,NULL,FRAUD
27,9,700,10,NULL,NORMAL
28,9,720,10,UK,NORMAL
29,10,0,10,,NORMAL
30,10,60,10,UK,NORMAL
31,10,120,10,uk,FRAUD
32,11,0,10,USA,NORMAL
33,11,0,10,UK,FRAUD"""

SCHEMA = "txn_id long, user_id long, timestamp timestamp, amount double, location string"


def edge_rows():
    rows, expected = [], {}
    for r in csv.DictReader(io.StringIO(EDGE_CASES)):
        amount = None if r["amount"] == "NULL" else float(r["amount"])
        location = None if r["location"] == "NULL" else r["location"]
        rows.append((int(r["txn_id"]), int(r["user_id"]),
                     BASE + timedelta(seconds=float(r["seconds"])), amount, location))
        expected[int(r["txn_id"])] = r["expected"]
    return rows, expected


def brute_force(rows, threshold=5000.0, within_s=600.0, anchors=None, every_row=False,
                key=lambda r: (r[2], r[0])):
    """Plain Python reading of the rules, one user at a time."""
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, items in by_user.items():
        anchor = (anchors or {}).get(user)
        for txn_id, _, ts, amount, location in sorted(items, key=key):
            hv = amount is not None and amount == amount and amount > threshold
            il = (anchor is not None and anchor[0] not in (None, "") and location != anchor[0]
                  and (ts - anchor[1]).total_seconds() <= within_s)
            out[txn_id] = "FRAUD" if hv or il else "NORMAL"
            if every_row or not (hv or il):
                anchor = (location, ts)
    return out


@pytest.mark.parametrize("chunks", [1, 2, 5, 40])
def test_edge_cases_any_chunking(spark, chunks):
    rows, expected = edge_rows()
    got = {r.txn_id: r.fraud_flag for r in score(spark.createDataFrame(rows, SCHEMA), chunks=chunks).collect()}
    assert got == expected


def test_nan_amount_survives(spark):
    rows, _ = edge_rows()
    out = score(spark.createDataFrame(rows, SCHEMA)).where("txn_id = 4").first()
    assert out.amount != out.amount


def test_brute_force_on_generated_history(spark):
    # Made-up histories: one hot user with long bursts, several quiet ones,
    # repeated timestamps, null and empty locations.
    rng = random.Random(7)
    places = ["USA", "UK", "uk", "", None, "Japan"]
    rows, t = [], {u: BASE for u in range(6)}
    for i in range(3000):
        u = 0 if rng.random() < 0.6 else rng.randrange(1, 6)
        t[u] = t[u] + timedelta(seconds=rng.choice([0, 5, 60, 200, 590, 600, 601, 3600]))
        amount = rng.choice([10.0, 4999.99, 5000.0, 5000.01, 8000.0, None, float("nan")])
        loc = places[0] if rng.random() < 0.7 else rng.choice(places)
        rows.append((i, u, t[u], amount, loc))
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows)
    for chunks in (3, 16):
        got = {r.txn_id: r.fraud_flag for r in score(df, chunks=chunks).collect()}
        assert got == want
    prev = brute_force(rows, every_row=True)
    got = {r.txn_id: r.fraud_flag for r in score(df, every_row=True, chunks=7).collect()}
    assert got == prev


def test_saved_anchors_start_state(spark):
    rows = [(1, 1, BASE, 10.0, "UK"), (2, 2, BASE, 10.0, "UK"), (3, 3, BASE, 10.0, "UK"),
            (4, 4, BASE - timedelta(hours=1), 10.0, "UK")]
    anchors = spark.createDataFrame(
        [(1, "USA", BASE - timedelta(seconds=30)), (2, "", BASE - timedelta(seconds=30)),
         (3, "USA", None), (4, "USA", BASE - timedelta(seconds=30))],
        "user_id long, prev_location string, prev_time timestamp")
    got = {r.txn_id: r.fraud_flag for r in score(spark.createDataFrame(rows, SCHEMA),
                                                  anchors=anchors, chunks=3).collect()}
    # 1: anchor abroad 30 s ago; 2: empty anchor; 3: anchor without time;
    # 4: a row older than its anchor counts as within the bound.
    assert got == {1: "FRAUD", 2: "NORMAL", 3: "NORMAL", 4: "FRAUD"}


def test_explanations_carry_the_anchor(spark):
    rows, _ = edge_rows()
    out = {r.txn_id: r for r in score(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[16].anchor_location == "UK"
    assert out[16].anchor_time == (BASE + timedelta(seconds=601)).replace(tzinfo=None)
    assert out[5].anchor_location is None and out[5].anchor_time is None


def test_stream_scorer_carries_state_across_batches(spark, tmp_path):
    """Each step is its own micro-batch; state must carry over."""
    schema = "txn_id long, user_id long, timestamp timestamp, merchant_category string, amount double, location string"
    steps = [[(1, 1, BASE, "food", 10.0, "USA")], [(2, 1, BASE + timedelta(seconds=60), "food", 10.0, "UK")],
             [(3, 2, BASE + timedelta(seconds=3600), "food", 10.0, "USA")],
             [(4, 2, BASE, "food", 10.0, "UK")]]
    src = tmp_path / "in"
    src.mkdir()
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    out = tmp_path / "out"
    q = (score_stream(stream).writeStream.format("parquet").option("path", str(out))
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True))
    import pyarrow.parquet as pq
    arrow_schema = pa.schema([("txn_id", pa.int64()), ("user_id", pa.int64()),
                              ("timestamp", pa.timestamp("us", tz="UTC")),
                              ("merchant_category", pa.string()), ("amount", pa.float64()),
                              ("location", pa.string())])
    for i, step in enumerate(steps):
        cols = list(zip(*step))
        table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, arrow_schema)], schema=arrow_schema)
        pq.write_table(table, str(src / f"step{i}.parquet"))
        running = q.start()
        assert running.awaitTermination(120)
    got = {r.txn_id: r.fraud_flag for r in spark.read.parquet(str(out)).collect()}
    # Late row from elsewhere (txn 4) is FRAUD however old it is.
    assert got == {1: "NORMAL", 2: "FRAUD", 3: "NORMAL", 4: "FRAUD"}


def test_stream_scorer_holds_little_of_a_busy_user():
    """All rows of a micro-batch are one user's, in no order."""
    n, rng = 200_000, np.random.default_rng(3)
    # Made-up transactions.
    frame = pd.DataFrame({
        "txn_id": rng.permutation(n), "user_id": 7, "_t": rng.integers(0, n * 100, n) * 1_000_000,
        "merchant_category": rng.choice(np.array(["food", "travel", None], object), n), "amount": rng.random(n) * 5200,
        "location": rng.choice(np.array(["USA", "UK", "", None, "a\0b", "a\0c"], object), n, p=[0.6, 0.2, 0.05, 0.05, 0.05, 0.05]),
        "_nan": False, "_init_loc": None, "_init_us": None})
    frame["_hv"] = frame["amount"] > 5000
    stored = []
    state = SimpleNamespace(hasTimedOut=False, exists=False, update=stored.append)
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        out = _state_function(600_000_000, None, False)((7,), (frame.iloc[i:i + 10_000] for i in range(0, n, 10_000)), state)
        parts = [next(out)]
        held = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 100 * n
    got = pd.concat([*parts, *out], ignore_index=True)

    rows = [(txn, 7, BASE + timedelta(microseconds=us), amount, place)
            for txn, us, amount, place in zip(*(frame[c].tolist() for c in ("txn_id", "_t", "amount", "location")))]
    assert dict(zip(got["txn_id"], got["fraud_flag"])) == brute_force(rows)
    columns = ["txn_id", "user_id", "_t", "merchant_category", "amount", "location", "_nan"]
    want = frame.sort_values(["_t", "txn_id"], ignore_index=True)
    pd.testing.assert_frame_equal(got[columns], want[columns])
    last = got[got["fraud_flag"] == "NORMAL"].iloc[-1]
    assert stored == [(True, last["location"], last["_t"])]


def test_stream_equals_batch_on_topic(spark, sf01):
    from paysift.plans import rescoring, streams
    batch = {r.txn_id: r.fraud_flag for r in rescoring.event_order_score(spark, sf01).select("txn_id", "fraud_flag").collect()}
    stream = {r.txn_id: r.fraud_flag for r in streams.score_stream_job(spark, sf01).select("txn_id", "fraud_flag").collect()}
    assert stream == batch


def test_parameter_sweep_matches_single_runs(spark, sf001):
    from paysift.plans import rescoring
    sweep = {(r.threshold, r.within_seconds): r.fraud
             for r in rescoring.rule_parameter_sweep(spark, sf001).collect()}
    assert len(sweep) == 9
    one = rescoring.score_batch(spark, sf001, 7000.0, 300).where(F.col("fraud_flag") == "FRAUD").count()
    assert sweep[(7000.0, 300)] == one


def _write_step(path, rows):
    import pyarrow.parquet as pq
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary())])
    cols = list(zip(*rows))
    pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema), path)


def _record(offset, seconds, location):
    # Made-up payload in the wire format.
    body = ('{"user_id": 5, "timestamp": "%s", "merchant_category": ["food"], "amount": 10.0, "location": "%s"}'
            % ((BASE + timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S"), location))
    return ("transactions", 0, offset, BASE + timedelta(seconds=seconds), None, body.encode())


def test_restart_resumes_state_and_stores_once(spark, tmp_path):
    from paysift.plans.streams import finish, start_scoring
    from paysift.streaming.source import topic_file_stream
    src = tmp_path / "topic"
    src.mkdir()
    stored, ck = str(tmp_path / "stored"), str(tmp_path / "ck")
    _write_step(str(src / "txn_messages_0.parquet"), [_record(0, 0, "USA")])
    for q in start_scoring(topic_file_stream(spark, str(src), name="txn_messages_*"), stored, ck):
        finish(q, 300)
    # The query stopped; a new record lands and the query resumes from the
    # same checkpoint, so user state carries over and nothing is re-stored.
    _write_step(str(src / "txn_messages_1.parquet"), [_record(1, 60, "UK")])
    for q in start_scoring(topic_file_stream(spark, str(src), name="txn_messages_*"), stored, ck):
        finish(q, 300)
    got = sorted((r.txn_id, r.fraud_flag) for r in spark.read.parquet(stored).collect())
    assert got == [(0, "NORMAL"), (1, "FRAUD")]


@pytest.mark.parametrize("saved", [False, True])
def test_state_expires_after_idle_processing_time(spark, tmp_path, saved):
    """With a processing-time timeout Spark keeps running empty micro-batches
    to evaluate expiry, so the query never reports itself idle; the test
    polls the sink instead of waiting for the query to drain."""
    import time as _time
    schema = "txn_id long, user_id long, timestamp timestamp, merchant_category string, amount double, location string"
    src = tmp_path / "in"
    src.mkdir()
    out = tmp_path / "out"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    anchors = spark.createDataFrame([(1, "USA", BASE)], "user_id long, prev_location string, prev_time timestamp")
    q = (score_stream(stream, state_ttl="2 seconds", anchors=anchors if saved else None).writeStream.format("parquet")
         .option("path", str(out)).option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(processingTime="1 second").start())

    def wait_for(n):
        deadline = _time.time() + 120
        from pyspark.errors import AnalysisException
        while _time.time() < deadline:
            try:
                if spark.read.parquet(str(out)).count() >= n:
                    return
            except AnalysisException:
                pass
            _time.sleep(1)
        raise TimeoutError(f"sink never reached {n} rows")

    try:
        spark.createDataFrame([(1, 1, BASE, "food", 10.0, "USA")], schema).write.mode("append").parquet(str(src))
        wait_for(1)
        _time.sleep(6)
        spark.createDataFrame([(2, 1, BASE + timedelta(seconds=60), "food", 10.0, "UK")], schema) \
            .write.mode("append").parquet(str(src))
        wait_for(2)
    finally:
        q.stop()
    got = {r.txn_id: r.fraud_flag for r in spark.read.parquet(str(out)).collect()}
    # The anchor was forgotten while the user was idle, the saved one too, so the UK row is NORMAL.
    assert got == {1: "NORMAL", 2: "NORMAL"}


def test_verdicts_that_depend_on_all_chunks_before(spark):
    """A made-up user cycling through three places every 30 s never settles:
    each chunk's last anchor depends on its first one, through all chunks."""
    rows = [(i, 1, BASE + timedelta(seconds=30 * i), 10.0, ("USA", "UK", "Japan")[i % 3])
            for i in range(240)]
    rows += [(1000 + i, 2, BASE + timedelta(seconds=i), 10.0, "USA") for i in range(20)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows)
    assert sum(v == "FRAUD" for v in want.values()) == 160
    got = {r.txn_id: r.fraud_flag for r in score(df, chunks=6).collect()}
    assert got == want


def random_run(rng, n):
    """Made-up rows of one user: (time, rejected for its amount, location, clock)."""
    clock, rows = 0, []
    for _ in range(n):
        clock += rng.choice([0, 1, 3, 8, 11])
        rows.append((clock - rng.choice([0, 0, 2, 15]), rng.random() < 0.2, rng.choice(["a", "a", "b", "c", "", None]), clock))
    return rows


@pytest.mark.parametrize("idle_us", [None, 10])
def test_outcomes_of_a_run_match_its_fold(idle_us):
    rng = random.Random(12)
    for _ in range(1500):
        rows = random_run(rng, rng.randint(1, 12))
        times, high, places, clocks = map(list, zip(*rows))
        n = len(rows)
        table = pa.table({"_t": times, "_hv": high, "_mark": [False] * n, "_o0": clocks, "_w": [5] * n,
                          "location": pa.array(places, pa.string())})
        outcomes = run_outcomes(table, idle_us, False)
        for entry in [None, *(Anchor(place, us) for place in ("a", "c", "x", "", None) for us in (-9, 0, 4, 30))]:
            judge = Judge(entry, key=0, idle_us=idle_us)
            judge.rows([0] * n, times, high, [5] * n, places, [False] * n, clocks)
            assert outcomes.after(entry) == judge.anchor


def test_idle_users_are_forgotten_in_any_chunking(spark):
    rng = random.Random(3)
    rows = [(i, user, BASE + timedelta(microseconds=t), 9000.0 if hv else 1.0, place, BASE + timedelta(microseconds=clock))
            for user in (1, 2) for i, (t, hv, place, clock) in enumerate(random_run(rng, 300), 1000 * user)]
    want = {}
    for user in (1, 2):
        anchor, seen = None, None
        for i, _, t, amount, place, clock in (r for r in rows if r[1] == user):
            if seen is not None and clock - seen > timedelta(microseconds=10):
                anchor = None
            seen = clock
            fraud = amount > 5000 or (anchor is not None and anchor[0] not in (None, "") and place != anchor[0]
                                      and t - anchor[1] <= timedelta(microseconds=5))
            want[i] = "FRAUD" if fraud else "NORMAL"
            anchor = anchor if fraud else (place, t)
    df = spark.createDataFrame(rows, SCHEMA + ", arrival timestamp")
    for chunks in (1, 4, 30):
        got = {r.txn_id: r.fraud_flag for r in score(df, within=5e-6, order=("arrival", "txn_id"), idle=1e-5, chunks=chunks).collect()}
        assert got == want


def test_large_ids_survive_with_saved_anchors(spark):
    ids = [2 ** 53 + 1 + 2 * k for k in range(50)]
    rows = spark.createDataFrame([(i, i, BASE, 10.0, "UK") for i in ids], SCHEMA)
    anchors = spark.createDataFrame([(ids[0], "USA", BASE)], "user_id long, prev_location string, prev_time timestamp")
    got = {r.txn_id: (r.user_id, r.fraud_flag) for r in score(rows, anchors=anchors).collect()}
    assert got == {i: (i, "FRAUD" if i == ids[0] else "NORMAL") for i in ids}
