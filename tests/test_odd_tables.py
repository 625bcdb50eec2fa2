"""Every job runs over the small tables with nulls, repeated rows and
repeated keys, and keeps its documented laws there."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from paysift.plans import (closing, dashboard, maintenance, model, operations, reports, rescoring,
                           streams, topic_audit)

MODULES = [closing, dashboard, maintenance, model, operations, reports, rescoring, streams, topic_audit]


def jobs():
    found = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.append((f"{mod.__name__.split('.')[-1]}.{name}", fn))
    return found


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name,job", jobs(), ids=[n for n, _ in jobs()])
def test_job_runs_on_odd_tables(spark, odd, name, job):
    job(spark, odd).count()


def test_laws_on_odd_tables(spark, odd):
    from paysift.sources.tables import stored_table, topic_records
    stored = stored_table(spark, odd)
    n = stored.count()
    assert reports.validated_rows(spark, odd).count() + reports.fraud_rows(spark, odd).count() == n
    counts = reports.window_counts(spark, odd).agg(
        F.sum("total_ingress_count").alias("t"), F.sum("validated_count").alias("v"),
        F.sum("fraud_count").alias("f")).first()
    assert counts.v + counts.f == counts.t == stored.where("timestamp IS NOT NULL").count()
    distinct_ids = stored.select("txn_id").distinct().count()
    assert maintenance.dedup_stored_rows(spark, odd).count() == distinct_ids
    assert rescoring.rule_breakdown(spark, odd).count() == 4
    assert streams.stream_ingest(spark, odd).count() == topic_records(spark, odd).count()
    total = {r.merchant_category: r.fraud_attempts for r in dashboard.fraud_attempts_total(spark, odd).collect()}
    by_window = (reports.fraud_by_category(spark, odd).groupBy("merchant_category")
                 .agg(F.sum("fraud_attempts").alias("n")))
    untimed = (reports.fraud_rows(spark, odd).where("timestamp IS NULL AND merchant_category IS NOT NULL")
               .groupBy("merchant_category").agg(F.count("fraud_flag").alias("m")))
    merged = by_window.join(untimed, "merchant_category", "full_outer").select(
        "merchant_category", (F.coalesce("n", F.lit(0)) + F.coalesce("m", F.lit(0))).alias("s"))
    assert {r.merchant_category: r.s for r in merged.collect()} == total


def test_jobs_run_on_empty_tables(spark, tmp_path):
    import pyarrow.parquet as pq
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for t in ("txn_messages", "scored_txns", "anchors", "offset_commits", "export_runs"):
        pq.write_table(pq.read_table(os.path.join(source, f"{t}.parquet")).slice(0, 0),
                       str(tmp_path / f"{t}.parquet"))
    for name, job in jobs():
        if name == "model.fraud_flag_classifier":
            with pytest.raises(ValueError):
                job(spark, str(tmp_path))
            continue
        assert job(spark, str(tmp_path)).count() >= 0, name
    assert rescoring.rule_breakdown(spark, str(tmp_path)).count() == 4
    assert dashboard.total_processed(spark, str(tmp_path)).first().total == 0
