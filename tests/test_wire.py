"""Decoding, rejects and the encode/decode round trip."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from paysift.functions import wire
from paysift.operators import topic

# A made-up payload in the wire format; the tests vary one field at a time.
GOOD = {"user_id": 1042, "timestamp": "2026-05-07T21:04:00.123456",
        "merchant_category": ["food"], "amount": 42.5, "location": "UK"}


def records(spark, payloads):
    rows = [(0, i, datetime(2026, 5, 7, 21, 5, i, tzinfo=timezone.utc),
             None if p is None else (p if isinstance(p, bytes) else p.encode()))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")


def variant(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def decode_one(spark, payload):
    return wire.decode(records(spark, [payload])).first()


def test_decoding_rules(spark):
    r = decode_one(spark, variant(merchant_category=["food", "travel"]))
    assert r.merchant_category == "food,travel" and r.is_valid
    assert decode_one(spark, variant(merchant_category=...)).merchant_category == ""
    assert decode_one(spark, variant(merchant_category="food")).merchant_category == ""
    assert decode_one(spark, variant(amount="9.5")).amount is None
    assert decode_one(spark, variant(amount="NaN")).amount is None
    nan = decode_one(spark, variant().replace("42.5", "NaN"))
    assert nan.amount != nan.amount and nan.is_valid
    assert decode_one(spark, variant(extra=1)).is_valid
    assert decode_one(spark, variant(location=5)).location is None


def test_text_around_the_object_makes_a_record_unreadable(spark):
    # Deliberately broken payloads, made up for the test.
    good = variant()
    tails = ["]", "] junk", "} ", ",", "," + good, "],[" + good, " x", ' {"user_id":-1}', "]]"]
    decoded = wire.decode(records(spark, [good + tail for tail in tails] + ["[" + good, "[" + good + "]", f" {good}\n"])).collect()
    assert [r.is_valid for r in decoded] == [False] * (len(tails) + 2) + [True]


def test_timestamps(spark):
    def ts(text):
        return decode_one(spark, variant(timestamp=text)).timestamp

    assert ts("2026-05-07T21:04:00") == datetime(2026, 5, 7, 21, 4)
    assert ts("2026-05-07T21:04:00+05:30") == datetime(2026, 5, 7, 15, 34)
    assert ts("2026-05-07 21:04:00.5Z") == datetime(2026, 5, 7, 21, 4, 0, 500000)
    assert ts("2026-05-07T21:04:00-03:00") == datetime(2026, 5, 8, 0, 4)
    for bad in ["bad", "07/05/2026 21:04", "2026-02-30T21:04:00", "2026-05-07T21:04:00.1234567", None]:
        assert ts(bad) is None


def test_invalid_records_and_reasons(spark):
    # Deliberately broken payloads, made up for the test.
    payloads = [variant(user_id="7"), variant(user_id=3_000_000_000), variant(timestamp="bad"),
                "not json", None, variant()[:30], variant(user_id=None), variant()]
    rej = {r.offset: r.reason for r in topic.reject_rows(records(spark, payloads)).collect()}
    assert rej == {0: "no_user_id", 1: "no_user_id", 2: "no_timestamp", 3: "unreadable",
                   4: "unreadable", 5: "unreadable", 6: "no_user_id"}
    unreadable = decode_one(spark, "not json")
    assert unreadable.merchant_category == "" and unreadable.user_id is None


def test_rejects_plus_valid_is_everything(spark, sf01):
    from paysift.sources.tables import topic_records
    rec = topic_records(spark, sf01)
    valid = wire.decode(rec).where("is_valid").count()
    assert valid + topic.reject_rows(rec).count() == rec.count()


def test_encode_decode_round_trip(spark, sf01):
    from paysift.operators.stored import dedup_stored
    from paysift.sources.tables import stored_table
    stored = dedup_stored(stored_table(spark, sf01)).where(F.col("user_id").between(-(2 ** 31), 2 ** 31 - 1))
    enc = wire.encode(stored)
    as_records = enc.select(F.lit(0).alias("partition"), F.col("txn_id").alias("offset"), "value")
    back = wire.decode(as_records).select(F.col("txn_id"), *[F.col(c).alias("d_" + c) for c in
                                          ("user_id", "timestamp", "merchant_category", "amount", "location")])
    joined = stored.join(back, "txn_id")
    assert joined.count() == stored.where("user_id IS NOT NULL AND timestamp IS NOT NULL").count()
    bad = joined.where(
        ~F.col("d_user_id").cast("long").eqNullSafe(F.col("user_id"))
        | ~F.col("d_timestamp").eqNullSafe(F.col("timestamp"))
        | ~F.col("d_merchant_category").eqNullSafe(F.coalesce(F.col("merchant_category"), F.lit("")))
        | ~(F.col("d_amount").eqNullSafe(F.col("amount")) | (F.isnan("d_amount") & F.isnan("amount")))
        | ~F.col("d_location").eqNullSafe(F.col("location")))
    assert bad.count() == 0
    key = enc.select(F.col("key").cast("string")).first()[0]
    assert key.lstrip("-").isdigit()
