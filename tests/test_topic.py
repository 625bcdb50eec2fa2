"""Topic audits and arrival-order scoring against brute-force references."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from paysift.operators import topic
from paysift.operators.scan import prior_max
from paysift.plans import rescoring, streams, topic_audit
from paysift.sources.tables import topic_records
from tests.test_scoring import brute_force


def test_prior_max_any_chunking(spark):
    # Made-up sequence: one key holds most rows so it spans many chunks.
    rows = [(0 if i % 5 else i % 3 + 1, i, (i * 7919) % 1000) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.o: r.m for r in df.select("o", F.max("v").over(w).alias("m")).collect()}
    for chunks in (1, 4, 13):
        got = {r.o: r.prior_max for r in prior_max(df, "k", ["o"], "v", chunks).collect()}
        assert got == want


def test_out_of_order_rows_match_window_reference(spark, sf01):
    d = topic.decoded_with_position(topic_records(spark, sf01)).where("is_valid")
    w = (Window.partitionBy("user_id").orderBy("arrival", "partition", "offset")
         .rowsBetween(Window.unboundedPreceding, -1))
    ref = (d.select("txn_id", "timestamp", F.max("timestamp").over(w).alias("m"))
           .where(F.col("m") > F.col("timestamp")))
    want = {r.txn_id: r.m for r in ref.collect()}
    got = {r.txn_id: r.max_prior_timestamp for r in topic_audit.out_of_order_rows(spark, sf01).collect()}
    assert got == want and len(got) > 0


def test_arrival_order_matches_brute_force(spark, sf01):
    valid = rescoring.topic_transactions(spark, sf01).where("user_id IS NOT NULL AND timestamp IS NOT NULL").collect()
    rows = [(r.txn_id, r.user_id, r.timestamp, r.amount, r.location) for r in valid]
    arrival = {r.txn_id: (r.arrival, r.partition, r.offset) for r in valid}
    want = brute_force(rows, key=lambda r: arrival[r[0]])
    got = {r.txn_id: r.fraud_flag for r in rescoring.arrival_order_score(spark, sf01).collect()}
    assert got == want
    diff = {r.txn_id for r in rescoring.order_sensitive_verdicts(spark, sf01).collect()}
    event = brute_force(rows)
    assert diff == {t for t in want if want[t] != event[t]}


def test_reject_summary_counts_rejects(spark, sf01):
    rejects = topic.reject_rows(topic_records(spark, sf01))
    by_reason = {r.reason: r.cnt for r in rejects.groupBy("reason").agg(F.count("*").alias("cnt")).collect()}
    summary = {r.reason: r.records for r in topic_audit.reject_summary(spark, sf01).collect()}
    assert summary == by_reason and set(summary) <= {"unreadable", "no_user_id", "no_timestamp"}


def test_stream_ingest_lands_every_record(spark, sf01):
    landed = streams.stream_ingest(spark, sf01)
    table = topic_records(spark, sf01)
    assert landed.count() == table.count()
    assert landed.select("partition", "offset").distinct().count() == table.count()


def test_stream_resume_matches_batch_from_anchors(spark, sf01):
    from paysift.operators.scoring import score
    from paysift.sources.tables import offset_commits, saved_anchors
    from paysift.functions import wire
    pending = topic.pending_records(topic_records(spark, sf01), offset_commits(spark, sf01))
    batch = score(wire.decode_valid(pending), anchors=saved_anchors(spark, sf01))
    want = {r.txn_id: r.fraud_flag for r in batch.collect()}
    got = {r.txn_id: r.fraud_flag for r in streams.stream_resume(spark, sf01).collect()}
    assert got == want and len(got) > 0


def test_classifier_beats_majority_on_held_out_rows(spark, sf01):
    from paysift.plans import model
    from paysift.sources.tables import stored_table
    feats = model.features(stored_table(spark, sf01)).persist()
    fitted = model.train(feats)
    auc = model.holdout_auc(fitted, feats)
    assert auc > 0.9
    scored = model.fraud_flag_classifier(spark, sf01)
    held = scored.where("is_holdout")
    acc = held.where(F.col("predicted_flag") == F.when(F.col("stored_flag") == "NORMAL", "NORMAL")
                     .otherwise("FRAUD")).count() / held.count()
    majority = held.where(F.col("stored_flag") == "NORMAL").count() / held.count()
    assert acc >= majority


def test_idle_state_expiry_lists_long_gaps(spark, sf01):
    out = streams.idle_state_expiry(spark, sf01).collect()
    assert out and all(r.idle_seconds > 600 for r in out)
    d = topic.decoded_with_position(topic_records(spark, sf01)).where("is_valid")
    w = Window.partitionBy("user_id").orderBy("arrival", "partition", "offset")
    ref = (d.select("txn_id", "arrival", F.lag("arrival").over(w).alias("p"))
           .where((F.unix_micros("arrival") - F.unix_micros("p")) > 600_000_000))
    assert {r.txn_id for r in out} == {r.txn_id for r in ref.collect()}


def test_expiry_verdict_effect_matches_brute_force(spark, sf01):
    valid = rescoring.topic_transactions(spark, sf01).where(
        "user_id IS NOT NULL AND timestamp IS NOT NULL").collect()
    rows = sorted(valid, key=lambda r: (r.user_id, r.arrival, r.partition, r.offset))
    want, plain = {}, {}
    last_user, anchor, anchor_plain, last_arrival = None, None, None, None
    for r in rows:
        if r.user_id != last_user:
            last_user, anchor, anchor_plain, last_arrival = r.user_id, None, None, None
        if last_arrival is not None and (r.arrival - last_arrival).total_seconds() > 600:
            anchor = None
        last_arrival = r.arrival
        for kind in ("expiry", "plain"):
            a = anchor if kind == "expiry" else anchor_plain
            hv = r.amount is not None and r.amount == r.amount and r.amount > 5000
            il = (a is not None and a[0] not in (None, "") and r.location != a[0]
                  and (r.timestamp - a[1]).total_seconds() <= 600)
            (want if kind == "expiry" else plain)[r.txn_id] = "FRAUD" if hv or il else "NORMAL"
            if not (hv or il):
                if kind == "expiry":
                    anchor = (r.location, r.timestamp)
                else:
                    anchor_plain = (r.location, r.timestamp)
    expected = {t for t in want if want[t] != plain[t]}
    got = {r.txn_id: (r.without_expiry, r.with_expiry) for r in rescoring.expiry_verdict_effect(spark, sf01).collect()}
    assert set(got) == expected
    assert all(got[t] == (plain[t], want[t]) for t in got)


def test_live_replay_matches_a_plain_replay(spark, sf01):
    from collections import defaultdict
    from datetime import timedelta
    rows = rescoring.topic_transactions(spark, sf01).where("user_id IS NOT NULL AND timestamp IS NOT NULL").collect()
    want, anchors, seen = defaultdict(lambda: [0, 0, 0, 0]), {}, {}
    for r in sorted(rows, key=lambda r: (r.arrival, r.partition, r.offset)):
        if r.user_id in seen and r.arrival - seen[r.user_id] > timedelta(seconds=600):
            anchors.pop(r.user_id, None)
        seen[r.user_id] = r.arrival
        place, time = anchors.get(r.user_id, (None, None))
        high = r.amount is not None and r.amount == r.amount and r.amount > 5000
        fraud = high or (bool(place) and r.location != place and r.timestamp - time <= timedelta(seconds=600))
        if not fraud:
            anchors[r.user_id] = (r.location, r.timestamp)
        start = r.timestamp.replace(hour=r.timestamp.hour // 6 * 6, minute=0, second=0, microsecond=0)
        if r.arrival < start + timedelta(hours=6):
            want[start][0] += 1
            want[start][2 if fraud else 1] += 1
        else:
            want[start][3] += 1
    got = {r.window_start: [r.total_ingress_count, r.validated_count, r.fraud_count, r.late_rows]
           for r in rescoring.live_replay_report(spark, sf01).collect()}
    assert got == want and sum(w[3] for w in want.values()) > 0
