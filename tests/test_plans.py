"""Physical-plan properties that matter at scale: filters and column
pruning reach the Parquet scan, keyed reductions combine map-side before
the shuffle, and only small run-record tables are broadcast."""

import contextlib
import io

from paysift.plans import maintenance, operations, reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_slice_pushes_bounds_into_scan(spark, sf01):
    text = plan(reports.window_slice(spark, sf01))
    assert "GreaterThanOrEqual(timestamp," in text and "LessThan(timestamp," in text
    assert "Exchange" not in text


def test_window_counts_prunes_columns_and_aggregates_partially(spark, sf01):
    text = plan(reports.window_counts(spark, sf01))
    assert "ReadSchema: struct<timestamp:timestamp,fraud_flag:string>" in text
    assert text.count("HashAggregate") >= 2
    assert text.index("Exchange") > 0


def test_dedup_combines_copies_before_the_shuffle(spark, sf01):
    text = plan(maintenance.dedup_stored_rows(spark, sf01))
    assert "partial_min" in text


def test_stale_windows_broadcasts_only_run_records(spark, sf01):
    text = plan(operations.stale_windows(spark, sf01))
    assert "BroadcastHashJoin" in text and "BroadcastExchange" in text
    # the broadcast side is the pruned scan of the run records
    assert "ReadSchema: struct<window_start:timestamp,finished_at:timestamp,state:string>" in text
    assert "SortMergeJoin" not in text
