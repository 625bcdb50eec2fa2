from tests.conftest import assert_same_rows
from paysift.plans import dashboard, reports, rescoring


def test_window_counts_matches_sql(spark, sf01):
    assert_same_rows(reports.window_counts(spark, sf01), sf01, reports.WINDOW_COUNTS_SQL)


def test_score_batch_matches_recursive_walk(spark, sf01):
    assert_same_rows(rescoring.score_batch(spark, sf01), sf01, rescoring.SCORE_BATCH_SQL)


def test_throughput(spark, sf01):
    assert_same_rows(dashboard.throughput(spark, sf01), sf01, dashboard.THROUGHPUT_SQL)
