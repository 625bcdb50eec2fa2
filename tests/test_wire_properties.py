"""Property: decoding inverts encoding for any storable transaction."""

import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysift.functions import wire

SCHEMA = ("txn_id long, user_id long, timestamp timestamp, merchant_category string, amount double, "
          "location string")

# Made-up transactions: any text (quotes, backslashes, commas, non-ASCII),
# NaN and infinite amounts, microsecond times across a century.
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
rows = st.lists(st.tuples(
    st.integers(-(2 ** 31), 2 ** 31 - 1),
    st.integers(0, 3_000_000_000_000_000).map(
        lambda us: datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=us)),
    st.one_of(st.none(), texts),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
    st.one_of(st.none(), texts),
), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_decode_inverts_encode(spark, sample):
    data = [(i, *r) for i, r in enumerate(sample)]
    df = spark.createDataFrame(data, SCHEMA)
    enc = wire.encode(df)
    back = wire.decode(enc.select(F.lit(0).alias("partition"), F.col("txn_id").alias("offset"), "value"))
    got = {r.txn_id: r for r in back.collect()}
    assert len(got) == len(data)
    for txn_id, user, ts, category, amount, location in data:
        r = got[txn_id]
        assert r.is_valid
        assert r.user_id == user
        assert r.timestamp == ts.replace(tzinfo=None)
        assert r.merchant_category == (category or "")
        assert r.location == location
        if amount is None:
            assert r.amount is None
        elif math.isnan(amount):
            assert math.isnan(r.amount)
        else:
            assert r.amount == amount
