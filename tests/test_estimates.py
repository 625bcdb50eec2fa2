"""Values of the estimates and of the counters that streams keep up to date."""

import math
from collections import Counter, defaultdict

import pytest

from paysift.functions import wire
from paysift.operators import sketches
from paysift.plans import reports, streams
from paysift.sources.tables import stored_table, topic_records
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_are_within_five_deviations(spark, folder):
    exact = {r.window_start: r.users for r in reports.distinct_users_per_window(spark, sf_dir(folder)).collect()}
    found = {r.window_start: r.users_estimate for r in reports.approx_distinct_users_per_window(spark, sf_dir(folder)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[w] - n) <= max(1, 5 * sketches.DISTINCT_RSD * n) for w, n in exact.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_have_nearly_the_right_rank(spark, folder):
    amounts = defaultdict(list)
    for r in stored_table(spark, sf_dir(folder)).select("merchant_category", "amount").collect():
        if r.merchant_category is not None and r.amount is not None and not math.isnan(r.amount):
            amounts[r.merchant_category].append(r.amount)
    found = reports.approx_amount_quantiles(spark, sf_dir(folder)).collect()
    assert {r.merchant_category: r.rows for r in found} == {c: len(a) for c, a in amounts.items()}
    for r in found:
        own = amounts[r.merchant_category]
        slack = len(own) / sketches.QUANTILE_ACCURACY + 1
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(a < value for a in own) - slack <= share * len(own) <= sum(a <= value for a in own) + slack


def test_top_users_hold_their_share(spark, sf01):
    rows = Counter(r.user_id for r in stored_table(spark, sf01).select("user_id").collect() if r.user_id is not None)
    limit = 0.01 * sum(rows.values())
    assert {r.user_id: r.rows_estimate for r in reports.approx_top_users(spark, sf01).collect()} == {
        u: n for u, n in rows.items() if n >= limit}


def test_counters_add_up_to_the_scored_stream(spark, sf01):
    counts, fraud = defaultdict(lambda: [0, 0, 0]), Counter()
    for r in streams.score_stream_job(spark, sf01).selectExpr(
            "unix_micros(timestamp) AS us", "merchant_category", "fraud_flag").collect():
        window = r.us - r.us % 21_600_000_000
        counts[window][0] += 1
        counts[window][1 if r.fraud_flag == "NORMAL" else 2] += 1
        if r.fraud_flag == "FRAUD":
            fraud[window, r.merchant_category] += 1
    start = "unix_micros(window_start) AS w"
    assert {r[0]: list(r[1:]) for r in streams.stream_window_counts(spark, sf01).selectExpr(
        start, "total_ingress_count", "validated_count", "fraud_count").collect()} == counts
    assert {(r[0], r[1]): r[2] for r in streams.stream_fraud_by_category(spark, sf01).selectExpr(
        start, "merchant_category", "fraud_attempts").collect()} == fraud


def test_live_throughput_counts_valid_records(spark, sf01):
    times = wire.decode_valid(topic_records(spark, sf01)).selectExpr("unix_micros(timestamp) AS us").collect()
    found = streams.stream_throughput(spark, sf01).selectExpr("unix_micros(bucket_start) AS b", "transactions").collect()
    assert {r.b: r.transactions for r in found} == Counter(r.us - r.us % 60_000_000 for r in times)
