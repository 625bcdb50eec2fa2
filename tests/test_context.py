"""The context of transactions against a comparison of all pairs."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from paysift.operators.context import CELL_US, DAY, HOUR, transaction_context
from paysift.plans import review
from tests.conftest import assert_same_rows, sf_dir

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
SCHEMA = "txn_id long, user_id long, timestamp timestamp, fraud_flag string, location string, amount double"


def plain_context(rows):
    out = {}
    for txn, user, at, _, place, _ in rows:
        if user is None or at is None:
            continue
        past = [r for r in rows if r[1] == user and r[2] is not None and r[2] < at]
        day = [r for r in past if at - r[2] <= timedelta(days=1)]
        out[txn] = (sum(at - r[2] <= timedelta(hours=1) for r in past), len(day),
                    round(sum(r[5] for r in day if r[5] is not None and r[5] == r[5]), 6),
                    min(((at - r[2]).total_seconds() for r in past), default=None),
                    None if place is None else sum(r[4] == place for r in past))
    return out


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    rows, now = [(-1, None, START, "NORMAL", "UK", 1.0), (-2, 1, None, None, "UK", 1.0)], 0
    for i in range(500):
        # Steps around the ends of cells and spans, and many equal times.
        now += rng.choice([0, 0, 1, CELL_US - 1, CELL_US, CELL_US + 1, 7 * CELL_US, HOUR - 1, HOUR, HOUR + 1, DAY - HOUR, DAY]
                          if i % 10 == 0 else [0, 0, 1, 1_000_000, CELL_US])
        rows.append((i, rng.choice([7, 7, 7, 8, -3]), START + timedelta(microseconds=now), rng.choice(["NORMAL", "FRAUD", None]),
                     rng.choice(["UK", "uk", "", None]), rng.choice([1.25, None, float("nan"), 10.0])))
    got = transaction_context(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 500
    assert {r.txn_id: (r.hour_count, r.day_count, round(r.day_amount, 6), r.seconds_since_previous, r.same_location_count)
            for r in got} == plain_context(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_context_matches_reference_sql(spark, folder):
    assert_same_rows(review.transaction_context(spark, sf_dir(folder)), sf_dir(folder), review.TRANSACTION_CONTEXT_SQL)
