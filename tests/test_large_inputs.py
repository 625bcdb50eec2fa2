"""Tables in several files, far dates, unusual payloads and reruns."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from paysift.functions import wire
from paysift.operators.scan import prior_max
from paysift.operators.scoring import score
from paysift.operators.topic import pending_records
from paysift.plans import closing, streams
from paysift.sources.tables import STORED_SCHEMA, offset_commits, topic_records

FAR = dt.datetime(9999, 12, 30, 1, 2, 3, 456789)


def test_streams_read_a_folder_of_files(spark, sf001, tmp_path):
    records = topic_records(spark, sf001)
    records.repartition(3).write.parquet(str(tmp_path / "txn_messages.parquet"))
    assert streams.stream_ingest(spark, str(tmp_path)).count() == records.count()
    assert streams.stream_ingest(spark, sf001).count() == records.count()
    split, whole = (streams.score_stream_job(spark, d).agg(F.count("*"), F.sum(F.hash("txn_id", "fraud_flag"))).first()
                    for d in (str(tmp_path), sf001))
    assert split == whole


GOOD = '"user_id": 7, "timestamp": "2026-03-02T01:02:03", "amount": 12.5, "location": "Peru"'


# Made-up payloads: text, readable, user, amount, location.
@pytest.mark.parametrize("text,readable,user,amount,location", [
    ("{" + GOOD + "}\r\n", True, 7, 12.5, "Peru"),
    ("{" + GOOD + "}\t", True, 7, 12.5, "Peru"),
    ("{" + GOOD + "} junk }", False, None, None, None),
    ("{" + GOOD + '}{"x": 1}', False, None, None, None),
    ("{" + GOOD, False, None, None, None),
    ("not json }", False, None, None, None),
    ("{" + GOOD + ', "device": {"amount": "5", "location": "x"}}', True, 7, 12.5, "Peru"),
    ('{"user_id": 7, "location": 5, "amount": "5", "device": {"location": "x"}}', True, 7, None, None),
    ('{"user_id": "7", "amount": 1}', True, None, 1.0, None),
    ('{"user_id": 7, "amount": "NaN"}', True, 7, None, None),
])
def test_payload_shapes(spark, text, readable, user, amount, location):
    record = spark.createDataFrame([(0, 1, text.encode())], "partition int, offset long, value binary")
    row = wire.decode(record).first()
    assert (row["_readable"], row.user_id, row.amount, row.location) == (readable, user, amount, location)


def test_far_event_times_are_scored(spark):
    rows = spark.createDataFrame([(1, 7, FAR, 10.0, "Peru"), (2, 7, FAR + dt.timedelta(minutes=1), 10.0, "Chile")],
                                 "txn_id long, user_id long, timestamp timestamp, amount double, location string")
    got = {r.txn_id: (r.timestamp, r.fraud_flag) for r in score(rows).collect()}
    assert got == {1: (FAR, "NORMAL"), 2: (FAR + dt.timedelta(minutes=1), "FRAUD")}
    prior = prior_max(rows.withColumn("v", F.col("txn_id")), "user_id", ["txn_id"], "v").where("txn_id = 2").first()
    assert (prior.timestamp, prior.prior_max) == (FAR + dt.timedelta(minutes=1), 1)


def test_pending_messages_do_not_shuffle_payloads(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = pending_records(topic_records(spark, sf001), offset_commits(spark, sf001))._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    inner = [line for line in plan.splitlines() if "MergeJoin" in line or "HashJoin" in line if ", Inner" in line]
    assert inner and all("BroadcastHashJoin" in line for line in inner)


def test_a_rerun_leaves_no_outdated_categories(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, 1)

    def stored(flag):
        return spark.createDataFrame([(1, 7, at, "food", 9.0, "Peru", flag, 1, at)], STORED_SCHEMA)
    closing.close(stored("FRAUD"), str(tmp_path))
    name = os.path.join(tmp_path, "fraud_by_category_20260302_0000.csv")
    assert "food" in open(name).read()
    closing.close(stored("NORMAL"), str(tmp_path))
    assert not os.path.exists(name)
    # The replaced file is kept aside.
    assert len(glob.glob(os.path.join(tmp_path, "_superseded", "*", os.path.basename(name)))) == 1
