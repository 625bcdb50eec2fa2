"""Micro-batches scored in chunks against a plain walk over all rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from paysift.streaming import batches
from paysift.streaming.batches import score_micro_batch

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
SCHEMA = "txn_id long, user_id int, timestamp timestamp, merchant_category string, amount double, location string"
SAVED = [(7, "UK", START), (9, "", START)]


def made_up(n_batches, size, seed=3):
    rng, out, txn = random.Random(seed), [], 0
    for b in range(n_batches):
        rows = []
        for _ in range(size):
            txn += 1
            at = START + timedelta(seconds=b * 300 + rng.randint(-400, 400))
            rows.append((txn, rng.choice([7, 7, 7, 8, 9]), at, "food", rng.choice([10.0, 10.0, 9000.0, None, float("nan")]),
                         rng.choice(["UK", "UK", "France", "", None])))
        out.append(rows)
    return out


def plain_flags(many, clock, ttl=None):
    anchors = {u: (p, t) for u, p, t in SAVED}
    seen, flags = {}, {}
    for rows, now in zip(many, clock):
        for user in {r[1] for r in rows}:
            if ttl is not None and user in seen and now - seen[user] > ttl:
                anchors.pop(user, None)
            seen[user] = now
        for txn, user, at, _, amount, place in sorted(rows, key=lambda r: (r[2], r[0])):
            old, before = anchors.get(user, (None, None))
            fraud = (amount or 0) > 5000 or bool(old) and place != old and at - before <= timedelta(minutes=10)
            flags[txn] = "FRAUD" if fraud else "NORMAL"
            if not fraud:
                anchors[user] = place, at
    return flags


@pytest.mark.parametrize("ttl,chunks", [(None, 1), (None, 7), (timedelta(minutes=10), 5)])
def test_matches_a_plain_walk(spark, tmp_path, monkeypatch, ttl, chunks):
    monkeypatch.setattr(batches, "FULL_EVERY", 2)
    many = made_up(5, 60)
    # Users 8 and 9 are away for some batches.
    many[1] = [r for r in many[1] if r[1] == 7]
    many[2] = [r for r in many[2] if r[1] != 9]
    clock = [START + timedelta(minutes=6 * b) for b in range(5)]
    saved = spark.createDataFrame(SAVED, "user_id long, prev_location string, prev_time timestamp")
    got = {}
    for b, rows in enumerate(many):
        # The third batch is tried twice.
        for _ in range(2 if b == 2 else 1):
            scored = score_micro_batch(spark.createDataFrame(rows, SCHEMA), b, str(tmp_path), now=clock[b], chunks=chunks, saved=saved,
                                       state_ttl=None if ttl is None else ttl.total_seconds())
            found = {r.txn_id: r.fraud_flag for r in scored.collect()}
            scored.unpersist()
            assert found.items() >= {t: f for t, f in got.items() if t in found}.items()
            got |= found
    assert got == plain_flags(many, clock, ttl)


def test_an_empty_batch_keeps_the_anchors(spark, tmp_path):
    first, last = made_up(2, 30)
    for b, rows in enumerate([first, [], last]):
        scored = score_micro_batch(spark.createDataFrame(rows, SCHEMA), b, str(tmp_path))
        assert scored.count() == len(rows)
    state = spark.read.parquet(str(tmp_path))
    assert {r.batch_id for r in state.select("batch_id").distinct().collect()} == {0, 2}
