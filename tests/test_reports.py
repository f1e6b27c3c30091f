"""Report jobs against their SQL statements, range edges and the report laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtide.plans import reports as P
from tests.conftest import assert_matches_sql, assert_rows_equal, plan_text, rows_of

CASES = [
    ("pv_day", P.PV_DAY_SQL), ("pv_hour", P.PV_HOUR_SQL), ("pv_minute", P.PV_MINUTE_SQL), ("pv_total", P.PV_TOTAL_SQL),
    ("uv_day", P.UV_DAY_SQL), ("uv_hour", P.UV_HOUR_SQL), ("uv_minute", P.UV_MINUTE_SQL), ("uv_total", P.UV_TOTAL_SQL),
    ("latency_day", P.LATENCY_DAY_SQL), ("latency_hour", P.LATENCY_HOUR_SQL),
    ("latency_minute", P.LATENCY_MINUTE_SQL), ("latency_total", P.LATENCY_TOTAL_SQL),
    ("scan_log_table", P.SCAN_LOG_TABLE_SQL), ("bucket_time", P.BUCKET_TIME_SQL),
    ("visitor_hits", P.VISITOR_HITS_SQL), ("request_counts_rows", P.REQUEST_COUNTS_SQL),
    ("all_tenants_daily_summary", P.ALL_TENANTS_DAILY_SUMMARY_SQL),
    ("status_class_day", P.STATUS_CLASS_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(P, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES[:12], ids=[c[0] for c in CASES[:12]])
def test_report_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_matches_sql(getattr(P, name)(spark, odd), sql, odd)


def test_pv_buckets_sum_to_total(spark, sf001):
    total = P.pv_total(spark, sf001).collect()[0].totalnum
    for job in (P.pv_day, P.pv_hour, P.pv_minute):
        assert job(spark, sf001).agg(F.sum("totalnum")).collect()[0][0] == total


def test_uv_never_exceeds_pv(spark, sf001):
    pv = dict(rows_of(P.pv_hour(spark, sf001)))
    for label, uv in rows_of(P.uv_hour(spark, sf001)):
        assert 1 <= uv <= pv[label]


def test_empty_range_gives_zero_and_nulls(spark, sf001):
    rows = P.latency_total(spark, sf001, start="2020-01-01 00:00:00", end="2020-01-01 00:00:00").collect()
    assert [tuple(r) for r in rows] == [(0, None, None, None)]
    assert P.pv_day(spark, sf001, start="2020-01-01 00:00:00", end="2020-01-02 00:00:00").count() == 0


def test_unknown_grain_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        P.report(spark, sf001, "pv", "week")
    with pytest.raises(ValueError):
        P.report(spark, sf001, "hits", "day")


def test_report_plan_pushes_tenant_and_range_to_the_scan(spark, sf001):
    plan = plan_text(P.pv_day(spark, sf001))
    assert "EqualTo(namespace,mart)" in plan and "GreaterThan(create_time" in plan
    uv_plan = plan_text(P.uv_day(spark, sf001))
    assert "ReadSchema: struct<namespace:string,servername:string,remoteaddr:string,create_time:timestamp>" in uv_plan


def test_uv_estimate_within_bounds(spark, sf001):
    exact = {(r[0], r[1], r[2]): r[4] for r in P.all_tenants_daily_summary(spark, sf001).collect()}
    est = {(r[0], r[1], r[2]): r[3] for r in P.uv_day_approx(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    for k, n in exact.items():
        tol = 1 if n < 20 else 0.05 * n
        assert abs(est[k] - n) <= tol


def test_reports_on_cleaned_partitioned_table_prune_and_agree(spark, odd, tmp_path):
    from logtide.operators import reports as R
    from logtide.plans.maintenance import dedupe_parsed_log
    from logtide.sources.tables import read_stored_log

    dedupe_parsed_log(spark, odd, out_dir=str(tmp_path))
    stored = read_stored_log(spark, str(tmp_path / "nginx_base_log.parquet"))
    for cmd in ("pv", "uv", "avgtime"):
        fast = R.report(stored, cmd, "hour", "mart", "storefront", P.DEFAULT_START, P.DEFAULT_END, distinct=False)
        slow = P.report(spark, odd, cmd, "hour")
        assert_rows_equal(rows_of(fast), rows_of(slow))
    plan = plan_text(R.report(stored, "pv", "day", "mart", "storefront", "2026-03-05 00:00:00", "2026-03-06 00:00:00", distinct=False))
    assert "PartitionFilters: [isnotnull(namespace" in plan and "dt#" in plan.split("PartitionFilters:")[1].split("\n")[0]
