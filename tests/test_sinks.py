"""Exactly-once appends to the stored table and per-batch counters."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from paysift.session import checkpoint_root
from paysift.streaming.sinks import append_exactly_once, current_totals, write_partial

T0 = datetime(2026, 5, 7, 21, 0, tzinfo=timezone.utc)
SCHEMA = ("txn_id long, user_id long, timestamp timestamp, merchant_category string, amount double, "
          "location string, fraud_flag string")


def rows(spark, ids):
    # ids spread over two topic partitions (high bits of the id)
    return spark.createDataFrame([(i, 1, T0, "food", 1.0, "UK", "NORMAL") for i in ids], SCHEMA)


def test_replays_and_retries_add_nothing(spark, tmp_path):
    target = str(tmp_path / "stored")
    p1 = 1 << 40
    first = append_exactly_once(rows(spark, [1, 2, p1 + 5]), 7, target)
    assert sorted(r.txn_id for r in first.collect()) == [1, 2, p1 + 5]
    assert append_exactly_once(rows(spark, [1, 2, p1 + 5]), 7, target).count() == 0   # retried batch
    assert append_exactly_once(rows(spark, [2, p1 + 5]), 9, target).count() == 0      # replay, new id
    more = append_exactly_once(rows(spark, [2, 3, 3, p1 + 6]), 10, target)
    assert sorted(r.txn_id for r in more.collect()) == [3, p1 + 6]
    stored = spark.read.parquet(target)
    assert stored.count() == 5 and stored.select("txn_id").distinct().count() == 5


def test_appends_leave_no_other_copy(spark, tmp_path):
    folder = checkpoint_root(spark).removeprefix("file:")
    before = sorted(os.walk(folder))
    for batch in range(3):
        assert append_exactly_once(rows(spark, [batch]), batch, str(tmp_path / "stored")).count() == 1
    assert sorted(os.walk(folder)) == before


def test_existing_table_counts_as_stored(spark, tmp_path):
    target = str(tmp_path / "stored")
    existing = rows(spark, [4]).withColumn("batch_id", F.lit(1))
    out = append_exactly_once(rows(spark, [4, 5]), 2, target, existing=(existing,))
    assert [r.txn_id for r in out.collect()] == [5]


def test_partial_counters_are_replaced_on_retry(spark, tmp_path):
    target = str(tmp_path / "counts")
    df = spark.createDataFrame([("a", 2), ("b", 1)], "k string, n long")
    write_partial(df, 0, target)
    write_partial(df, 0, target)          # retried batch replaces its partial
    write_partial(spark.createDataFrame([("a", 5)], "k string, n long"), 1, target)
    got = {r.k: r.n for r in current_totals(spark, target, ["k"], ["n"]).collect()}
    assert got == {"a": 7, "b": 1}
