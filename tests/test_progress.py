"""Progress of micro-batches and the profile of payload formats."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from paysift.operators import topic
from paysift.plans import operations, topic_audit
from paysift.sources.tables import TOPIC_SCHEMA, offset_commits, topic_records
from tests.conftest import sf_dir

START = datetime(2026, 3, 2, 23, 59, 59, tzinfo=timezone.utc)
COMMITS = "batch_id long, partition int, start_offset long, end_offset long, committed_at timestamp"
# Made-up payloads.
GOOD = '{"user_id": 1, "timestamp": "2026-03-02T10:00:00", "amount": 5}'


def test_batches_take_the_records_of_their_offsets(spark):
    records = [("t", p, o, START + timedelta(seconds=o), None, None if o % 100 == 0 else GOOD.encode())
               for p in (0, 1) for o in range(1000, 3100)]
    late = START + timedelta(seconds=3000.5)
    commits = [(0, 0, 1000, 1024, late), (0, 1, 1000, 1001, late), (1, 0, 1024, 3000, late), (2, 0, 3000, 3000, late),
               (3, 0, 3000, 3100, None), (4, 1, 1000, 1010, START)]
    found = topic.batch_progress(spark.createDataFrame(records, TOPIC_SCHEMA), spark.createDataFrame(commits, COMMITS))
    waits = [3000.5 - o for o in [*range(1000, 1024), 1000]]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        0: (25, 2, pytest.approx(sum(waits) / 25), 2000.5), 1: (1976, 19, pytest.approx(3000.5 - (1024 + 2999) / 2), 1976.5),
        2: (0, 0, None, None), 3: (100, 1, None, None), 4: (10, 1, pytest.approx(-1004.5), -1000.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_progress_matches_a_plain_count(spark, folder):
    by_partition = {}
    for r in topic.decoded_with_position(topic_records(spark, sf_dir(folder))).select("partition", "offset", "is_valid").collect():
        by_partition.setdefault(r.partition, {})[r.offset] = r.is_valid
    want = {}
    for c in offset_commits(spark, sf_dir(folder)).collect():
        own = by_partition.get(c.partition, {})
        taken = [own[o] for o in range(c.start_offset, c.end_offset) if o in own]
        total = want.setdefault(c.batch_id, [0, 0])
        total[0] += len(taken)
        total[1] += taken.count(False)
    got = {r.batch_id: [r.records, r.unusable] for r in operations.batch_progress(spark, sf_dir(folder)).collect()}
    assert got == want and any(n for n, _ in got.values())


def test_types_are_those_written(spark):
    texts = ['{"user_id": 1, "amount": NaN, "Amount ": "5", "location": {"a": [1]}, "note": null}',
             '{"user_id": "1", "merchant_category": [], "x": true, "x": 1.5, "\\u0061mount": 12345678901234567890123}',
             GOOD + "]", GOOD + " {}", "[1]", "null", "", None, "{}"]
    rows = [("t", 0, i, START + timedelta(seconds=i), None, None if t is None else t.encode()) for i, t in enumerate(texts)]
    got = {(r.arrival_date.day, r.field, r.json_type): r.records
           for r in topic.format_profile(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()}
    missing = {(3, f, "missing"): 1 for f in ("user_id", "merchant_category", "amount")}
    assert got == {
        (2, "user_id", "number"): 1, (2, "amount", "number"): 1, (2, "Amount ", "string"): 1, (2, "location", "object"): 1,
        (2, "note", "null"): 1, (2, "timestamp", "missing"): 1, (2, "merchant_category", "missing"): 1,
        (3, "user_id", "string"): 1, (3, "merchant_category", "array"): 1, (3, "x", "number"): 1, (3, "amount", "number"): 1,
        **missing, (3, "timestamp", "missing"): 2, (3, "location", "missing"): 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_a_plain_parse(spark, folder):
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", list: "array", dict: "object", type(None): "null"}
    want = Counter()
    readable = topic.decoded_with_position(topic_records(spark, sf_dir(folder))).where("_readable")
    for r in readable.select(F.to_date("arrival").alias("day"), F.col("value").cast("string").alias("text")).collect():
        fields = {name: kinds[type(value)] for name, value in json.loads(r.text).items()}
        want.update((r.day, name, kind) for name, kind in ({f: "missing" for f in topic.WIRE_FIELDS} | fields).items())
    got = {(r.arrival_date, r.field, r.json_type): r.records
           for r in topic_audit.payload_format_profile(spark, sf_dir(folder)).collect()}
    assert got == want
