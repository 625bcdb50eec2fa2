"""Cases for review against a plain walk over each user's rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from paysift.operators.cases import cases
from paysift.plans import review
from tests.conftest import assert_same_rows

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
SCHEMA = "user_id long, timestamp timestamp, amount double, location string"


def plain_cases(rows, gap_us):
    out = []
    for user in {r[0] for r in rows if r[0] is not None}:
        own = sorted((r for r in rows if r[0] == user and r[1] is not None), key=lambda r: r[1])
        for i, r in enumerate(own):
            if i == 0 or (r[1] - own[i - 1][1]) / timedelta(microseconds=1) > gap_us:
                out.append([user, r[1], r[1], 0, 0.0, set()])
            case = out[-1]
            case[2], case[3] = r[1], case[3] + 1
            case[4] += r[2] if r[2] is not None and r[2] == r[2] else 0
            case[5] |= {r[3]} - {None}
    return sorted((u, a, b, n, round(s, 6), len(p)) for u, a, b, n, s, p in out)


@pytest.mark.parametrize("gap_us", [0, 1, 7, 600_000_000])
def test_matches_a_plain_walk(spark, gap_us):
    rng = random.Random(gap_us)
    rows, now = [(None, START, 1.0, "UK"), (1, None, 1.0, "UK")], 0
    for _ in range(400):
        # Gaps below, at and just above the limit.
        now += rng.choice([0, 0, max(gap_us - 1, 0), gap_us, gap_us + 1, 2 * gap_us + 3])
        rows.append((rng.choice([7, 7, 7, 8, -3]), START + timedelta(microseconds=now),
                     rng.choice([1.25, None, float("nan"), 10.0]), rng.choice(["UK", "uk", "", None, "France"])))
    rng.shuffle(rows)
    got = cases(spark.createDataFrame(rows, SCHEMA), gap_us / 1e6).collect()
    assert sorted((r[0], r[1].replace(tzinfo=timezone.utc), r[2].replace(tzinfo=timezone.utc), r[3], round(r[4], 6), r[5])
                  for r in got) == plain_cases(rows, gap_us)


def test_a_busy_user_shrinks_before_rows_are_put_in_order(spark):
    rows = spark.range(200_000).selectExpr("1L AS user_id", "timestamp_micros(id * 1000) AS timestamp", "1D AS amount", "'UK' AS location")
    found = cases(rows).collect()
    assert len(found) == 1 and found[0].transactions == 200_000


def test_stored_cases_match_reference_sql(spark, sf01):
    assert_same_rows(review.fraud_cases(spark, sf01), sf01, review.FRAUD_CASES_SQL)
