"""Ingestion, quality counts, the daily run and the approximate queries."""
from flowdeck.plans import quality as Q
from flowdeck.sources.user_flow import read_user_flow
from tests.conftest import assert_same_rows, duckdb_rows


def test_quality_report(spark, sf001):
    got = Q.user_flow_quality_report(read_user_flow(spark, sf001))
    assert_same_rows(got, duckdb_rows(sf001, Q.USER_FLOW_QUALITY_REPORT_SQL))


def test_ingest(spark, sf001, tmp_path):
    got = Q.ingest_user_flow(read_user_flow(spark, sf001), str(tmp_path / "t"), str(tmp_path / "q"))
    assert_same_rows(got, duckdb_rows(sf001, Q.INGEST_USER_FLOW_SQL))
    quarantined = spark.read.parquet(str(tmp_path / "q")).count()
    assert quarantined == duckdb_rows(sf001, "SELECT count(*) FROM user_flow WHERE Date IS NULL")[0][0]


def test_daily_reports_run(spark, sf001):
    assert_same_rows(Q.daily_reports_run_job(spark, sf001), duckdb_rows(sf001, Q.DAILY_REPORTS_RUN_SQL))


def _within(estimates, exact, tol=0.05):
    assert set(estimates) == set(exact)
    for k, v in exact.items():
        if v == 0:
            assert estimates[k] == 0
        else:
            assert abs(estimates[k] - v) <= tol * v, (k, estimates[k], v)
