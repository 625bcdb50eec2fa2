"""The clean transaction table: one row per payload, across batches and restarts."""

import json
from datetime import datetime, timedelta, timezone

from paysift.plans.streams import clean_transactions
from paysift.sources.tables import TOPIC_SCHEMA, topic_records

START = datetime(2026, 5, 7, 21, tzinfo=timezone.utc)


def payload(user, amount=1.5):
    # A made-up payload in the wire format.
    return json.dumps({"user_id": user, "timestamp": "2026-05-07T21:04:00", "merchant_category": ["food"],
                       "amount": amount, "location": "UK"})


def land(spark, folder, rows):
    """Add one file of topic records, given as (partition, offset, seconds, payload)."""
    spark.createDataFrame([("t", p, o, START + timedelta(seconds=s), None, None if v is None else v.encode())
                           for p, o, s, v in rows], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/txn_messages.parquet")


def ids(df):
    return sorted((r.user_id, r.txn_id >> 40, r.txn_id & (1 << 40) - 1) for r in df.collect())


def test_copies_add_nothing_in_later_batches_and_after_restarts(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    land(spark, topic, [(0, 0, 5, payload(1)), (1, 0, 3, payload(1)), (0, 1, 6, payload(2)), (0, 2, 7, None),
                        (0, 3, 8, payload(1).replace(" ", "")), (0, 4, 9, "not json")])
    first = ids(clean_transactions(spark, topic, out))
    assert first == [(1, 0, 3), (1, 1, 0), (2, 0, 1)]
    # Copies at later offsets, one of them with an earlier record time, and one new payload.
    land(spark, topic, [(0, 5, 900_000, payload(2)), (1, 1, 0, payload(1)), (1, 2, 900_001, payload(3)), (1, 3, 900_002, payload(3))])
    second = ids(clean_transactions(spark, topic, out))
    assert second == sorted(first + [(3, 1, 2)])
    land(spark, topic, [(0, 6, 1_000_000, payload(3)), (0, 7, 1_000_001, payload(1))])
    assert ids(clean_transactions(spark, topic, out)) == second
    rejects = spark.read.parquet(f"{out}/rejects")
    assert sorted((r.partition, r.offset) for r in rejects.collect()) == [(0, 2), (0, 4)]


def test_whole_topic_matches_a_plain_walk(spark, sf001):
    from paysift.functions import wire
    records = topic_records(spark, sf001)
    decoded = {r.txn_id: r for r in wire.decode(records).where("is_valid").collect()}
    expected = {}
    for r in sorted(records.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        key = (r.partition << 40) + r.offset
        if key in decoded and r.value not in expected:
            d = decoded[key]
            expected[r.value] = (key, r.timestamp, d.user_id, d.timestamp, d.merchant_category, str(d.amount), d.location)
    got = [(*r[:5], str(r.amount), r.location) for r in clean_transactions(spark, sf001).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(expected.values(), key=lambda r: r[0])
