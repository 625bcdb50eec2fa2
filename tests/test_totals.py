"""Per-minute totals: refreshed batch by batch, and the panels taken from them."""

import pytest
from pyspark.sql import functions as F

from paysift.operators import totals
from paysift.plans import dashboard
from paysift.sources.tables import stored_table
from tests.conftest import assert_same_rows, duck_rows


def test_totals_match_reference_sql(spark, sf01):
    assert_same_rows(dashboard.dashboard_totals(spark, sf01), sf01, dashboard.DASHBOARD_TOTALS_SQL)


def test_refreshes_read_only_new_batches_and_count_once(spark, sf01, tmp_path):
    stored, target = stored_table(spark, sf01), str(tmp_path / "totals")
    low, middle, high = stored.agg(F.min("batch_id"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)"),
                                   F.max("batch_id")).first()
    totals.refresh(stored.where("false"), target)
    assert totals.current(spark, target).count() == 0
    totals.refresh(stored.where(F.col("batch_id") <= middle), target)
    totals.refresh(stored.where(F.col("batch_id") <= middle), target)
    # Batches counted before need not be there any more.
    totals.refresh(stored.where(F.col("batch_id") >= middle), target)
    totals.refresh(stored, target)
    assert low < middle < high
    assert_same_rows(totals.current(spark, target), sf01, dashboard.DASHBOARD_TOTALS_SQL)


@pytest.mark.parametrize("panel, sql", [
    (totals.throughput, dashboard.THROUGHPUT_SQL), (totals.total_processed, dashboard.TOTAL_PROCESSED_SQL),
    (totals.fraud_attempts, dashboard.FRAUD_ATTEMPTS_TOTAL_SQL), (totals.flag_breakdown, dashboard.FLAG_BREAKDOWN_SQL),
    (totals.ingress_vs_validated, dashboard.INGRESS_VS_VALIDATED_SQL)])
def test_panels_from_totals_match_the_table(spark, sf01, panel, sql):
    assert_same_rows(panel(totals.minute_totals(stored_table(spark, sf01))), sf01, sql)


def test_a_range_of_minutes(spark, sf01):
    some = totals.between(totals.minute_totals(stored_table(spark, sf01)), "2026-03-05T10:07:00Z", "2026-03-09T00:00:00Z")
    want = duck_rows(sf01, """SELECT count(*) FROM scored_txns WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 10:07:00+00'
                              AND "timestamp" < TIMESTAMPTZ '2026-03-09 00:00:00+00'""")[1]
    assert [tuple(r) for r in totals.total_processed(some).collect()] == want
