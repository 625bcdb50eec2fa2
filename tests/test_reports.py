"""Window reports: golden reconciliation samples, window edge cases, and the
files a window close writes."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from paysift.operators import windows
from paysift.plans import closing

SCHEMA = ("txn_id long, user_id long, timestamp timestamp, merchant_category string, amount double, "
          "location string, fraud_flag string, batch_id long, stored_at timestamp")
DAY = datetime(2026, 5, 7, tzinfo=timezone.utc)


def build(window_start, total, fraud_by_category):
    """Made-up rows of one window: the given fraud rows per category, the
    rest NORMAL."""
    rows, n = [], 0
    for category, k in fraud_by_category.items():
        for _ in range(k):
            rows.append((n, n, window_start + timedelta(seconds=n % 110), category, 10.0, "UK", "FRAUD", 1,
                         window_start))
            n += 1
    while n < total:
        rows.append((n, n, window_start + timedelta(seconds=n % 110), "food", 10.0, "UK", "NORMAL", 1,
                     window_start))
        n += 1
    return rows


# Reconciliation and category samples for three two-minute windows.
GOLDEN = [
    (DAY + timedelta(hours=21, minutes=4), 111, 104, 7, 93.69, 6.31,
     {"electronics": 3, "fashion": 1, "gaming": 2, "travel": 1}),
    (DAY + timedelta(hours=21, minutes=6), 57, 53, 4, 92.98, 7.02, {"fashion": 2, "gaming": 1, "travel": 1}),
    (DAY + timedelta(hours=21, minutes=8), 65, 58, 7, 89.23, 10.77,
     {"electronics": 1, "fashion": 1, "food": 2, "travel": 3}),
]


def test_golden_reconciliation(spark):
    for start, total, ok, bad, ok_pct, bad_pct, cats in GOLDEN:
        df = spark.createDataFrame(build(start, total, cats), SCHEMA)
        rep = windows.reconcile(df, "2 minutes").collect()
        assert len(rep) == 1
        r = rep[0]
        assert (r.total_ingress_count, r.validated_count, r.fraud_count) == (total, ok, bad)
        assert (r.validated_percentage, r.fraud_percentage) == (ok_pct, bad_pct)
        got = {x.merchant_category: x.fraud_attempts for x in windows.fraud_by_category(df, "2 minutes").collect()}
        assert got == cats


def test_one_in_thirty_two(spark):
    df = spark.createDataFrame(build(DAY, 32, {"food": 1}), SCHEMA)
    r = windows.reconcile(df).first()
    assert (r.validated_percentage, r.fraud_percentage) == (96.88, 3.12)


def test_window_edges_and_null_flags(spark):
    rows = [
        (1, 1, DAY + timedelta(hours=6), "food", 1.0, "UK", "NORMAL", 1, DAY),      # at the boundary
        (2, 1, DAY + timedelta(hours=6) - timedelta(microseconds=1), "food", 1.0, "UK", None, 1, DAY),
        (3, 1, None, "food", 1.0, "UK", "FRAUD", 1, DAY),
        (4, 1, DAY, None, 1.0, "UK", "FRAUD", 1, DAY),
        (5, 1, DAY, "", 1.0, "UK", "normal", 1, DAY),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    counts = {r.window_start: (r.total_ingress_count, r.validated_count, r.fraud_count)
              for r in windows.window_counts(df).collect()}
    assert counts == {datetime(2026, 5, 7, 0, 0): (3, 0, 3), datetime(2026, 5, 7, 6, 0): (1, 1, 0)}
    cats = {(r.merchant_category, r.fraud_attempts) for r in windows.fraud_by_category(df).collect()}
    # the null flag counts as fraud but not as an attempt; null category dropped
    assert cats == {("food", 0), ("", 1)}


def test_close_writes_named_outputs_and_reruns_replace(spark, tmp_path):
    # Window 00-06: all fraud; 06-12: mixed; 12-18: no fraud; 18-24: empty.
    rows = [
        (1, 1, DAY + timedelta(hours=1), "food", 9000.0, "UK", "FRAUD", 1, DAY),
        (2, 1, DAY + timedelta(hours=7), "travel", 10.0, "UK", "NORMAL", 1, DAY),
        (3, 2, DAY + timedelta(hours=7), "fuel", 10.0, "UK", "FRAUD", 1, DAY),
        (4, 2, DAY + timedelta(hours=13), "fuel", 10.0, "UK", "NORMAL", 1, DAY),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = str(tmp_path / "reports")
    rep = closing.close(df, out, generated_at="2026-05-08T00:00:00Z")
    assert rep.count() == 3
    names = set(os.listdir(out))
    for key in ("20260507_0000", "20260507_0600", "20260507_1200"):
        assert f"validated_transactions_{key}" in names
        assert f"reconciliation_report_{key}.csv" in names
    assert "fraud_by_category_20260507_1200.csv" not in names
    assert not any("20260507_1800" in n for n in names)
    assert spark.read.parquet(os.path.join(out, "validated_transactions_20260507_0000")).count() == 0
    assert spark.read.parquet(os.path.join(out, "validated_transactions_20260507_0600")).count() == 1
    text = open(os.path.join(out, "reconciliation_report_20260507_0600.csv")).read().splitlines()
    assert text[0] == ",".join(closing.RECONCILIATION_COLUMNS)
    assert text[1].startswith("2026-05-07 06:00:00+00:00,2026-05-07 12:00:00+00:00,2,1,1,50.0,50.0,")
    cat = open(os.path.join(out, "fraud_by_category_20260507_0600.csv")).read().splitlines()
    assert cat == [",".join(closing.CATEGORY_COLUMNS), "fuel,1,2026-05-07 06:00:00+00:00,2026-05-07 12:00:00+00:00"]
    # A rerun with a late row replaces that window's outputs only.
    late = spark.createDataFrame(rows + [(5, 3, DAY + timedelta(hours=8), "food", 10.0, "UK", "NORMAL", 2, DAY)],
                                 SCHEMA)
    before = os.path.getmtime(os.path.join(out, "reconciliation_report_20260507_0000.csv"))
    closing.close(late, out, start=DAY + timedelta(hours=6), end=DAY + timedelta(hours=12))
    assert spark.read.parquet(os.path.join(out, "validated_transactions_20260507_0600")).count() == 2
    assert os.path.getmtime(os.path.join(out, "reconciliation_report_20260507_0000.csv")) == before


def test_the_number_of_jobs_does_not_depend_on_the_windows(spark, tmp_path):
    def jobs(n, out):
        group = f"close-{n}"
        rows = [(i, 1, DAY + timedelta(hours=6 * i), "a,b" if i % 2 else 'say "hi"', 10.0, "UK", "FRAUD" if i % 3 else "NORMAL", 1, DAY)
                for i in range(n)]
        df = spark.createDataFrame(rows, SCHEMA)
        spark.sparkContext.setJobGroup(group, "close windows")
        closing.close(df, str(out))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(30, tmp_path / "many") <= jobs(6, tmp_path / "few") + 2
    text = open(tmp_path / "many" / "fraud_by_category_20260507_0600.csv").read().splitlines()
    assert text[1].startswith('"a,b",1,')
    text = open(tmp_path / "many" / "fraud_by_category_20260507_1200.csv").read().splitlines()
    assert text[1].startswith('"say ""hi""",1,')


def test_csv_jobs_render_text(spark, sf01, tmp_path):
    text = closing.reconciliation_csv(spark, sf01, out=str(tmp_path / "r"), generated_at="2026-04-05T00:00:00Z")
    r = text.orderBy("file_name").first()
    assert r.file_name == "reconciliation_report_20260302_0000.csv"
    assert r.window_start == "2026-03-02 00:00:00+00:00"
    assert "." in r.validated_percentage
    cats = closing.fraud_by_category_csv(spark, sf01, out=str(tmp_path / "c"))
    one = cats.where(F.col("file_name") == cats.first().file_name).orderBy("line").collect()
    assert [x.line for x in one] == list(range(1, len(one) + 1))
    assert [x.merchant_category for x in one] == sorted(x.merchant_category for x in one)
    assert len(os.listdir(tmp_path / "c")) == 2 * cats.select("file_name").distinct().count()
