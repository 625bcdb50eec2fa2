"""Restated history: its report, the corrected table and the replaced outputs."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from paysift.operators.stored import STORED_COLUMNS
from paysift.plans import closing, restating
from paysift.sources.tables import STORED_SCHEMA
from tests.conftest import assert_same_rows, sf_dir

DAY = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, folder, tmp_path):
    assert_same_rows(restating.restate_history(spark, sf_dir(folder), str(tmp_path)), sf_dir(folder), restating.RESTATE_HISTORY_SQL)


def test_only_changed_windows_are_replaced(spark, tmp_path):
    def row(txn, hours, amount, flag, batch=0):
        at = DAY + timedelta(hours=hours)
        return (txn, txn, at, "food", amount, "UK", flag, batch, at)

    # Windows: unchanged; a changed flag; a lost copy; nothing but a copy of another window's row.
    rows = [row(1, 1, 10.0, "NORMAL"), row(2, 7, 9000.0, "NORMAL"), row(3, 13, 10.0, "NORMAL"), row(3, 13, 10.0, "NORMAL", 1),
            row(3, 19, 10.0, "NORMAL", 2), (4, None, DAY, "food", 9000.0, "UK", None, 0, DAY)]
    stored, out = spark.createDataFrame(rows, STORED_SCHEMA), str(tmp_path)
    reports = os.path.join(out, "reports")
    closing.close(stored, reports)
    before = {n: os.stat(os.path.join(reports, n)).st_ino for n in os.listdir(reports)}

    report = sorted(tuple(r)[2:] for r in restating.restate(stored, out).collect())
    assert report == sorted([(2, 1, 2, 1, 0), (1, 0, 1, 1, 1), (2, 0, 1, 0, 0), (1, 0, 0, 0, 0)])
    after = {n: os.stat(os.path.join(reports, n)).st_ino for n in os.listdir(reports)}
    assert {n for n in before if after.get(n) == before[n] and n[0] not in "_."} == {
        "validated_transactions_20260302_0000", "reconciliation_report_20260302_0000.csv", "fraud_by_category_20260302_0000.csv"}
    assert "fraud_by_category_20260302_0600.csv" in after and not [n for n in after if "_1800" in n]

    corrected = spark.read.parquet(os.path.join(out, "scored_txns"))
    assert corrected.columns == STORED_COLUMNS
    assert {r.txn_id: r.fraud_flag for r in corrected.collect()} == {1: "NORMAL", 2: "FRAUD", 3: "NORMAL", 4: None}
    again = restating.restate(corrected, str(tmp_path / "again")).collect()
    assert all(r.old_ingress_count == r.new_ingress_count and r.changed_flags == 0 for r in again)
    assert os.listdir(tmp_path / "again" / "reports") == []
