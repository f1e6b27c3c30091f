"""Stored summaries: visitors of day ranges, windows compacted day by day, and pages far down a table."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from logtide.plans import listings, maintenance, visitors
from logtide.sources import slices
from tests.conftest import assert_rows_equal, plan_text, rows_of


@pytest.mark.parametrize("spans", [(1, 7, 30), (2,)])
def test_visitor_estimates_of_every_range(spark, sf001, spans):
    days = defaultdict(set)
    for r in spark.read.parquet(os.path.join(sf001, "nginx_base_log.parquet")).collect():
        days[r.namespace, r.servername, r.create_time.date()].add(r.remoteaddr)
    found = {tuple(r[:4]): r.uv_estimate for r in visitors.active_visitors(spark, sf001, spans).collect()}
    assert found.keys() == {(ns, sn, str(day), span) for ns, sn, day in days for span in spans}
    for (ns, sn, day, span), estimate in found.items():
        last = date.fromisoformat(day)
        exact = len(set().union(*[days.get((ns, sn, last - timedelta(days=d)), ()) for d in range(span)]))
        assert abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_later_rows_renew_only_their_own_day(spark, tmp_path):
    rows = lambda day, hosts: spark.createDataFrame(
        [("mart", "web", f"10.0.0.{h}", f"2026-03-{day:02} 12:00:00") for h in hosts], "namespace string, servername string, remoteaddr string, t string"
    ).selectExpr("*", "timestamp(t) as create_time")
    table = str(tmp_path)
    visitors.add_visitors(rows(1, range(5)).union(rows(3, range(3))), table)
    before = slices.current_slices(spark, table)
    for _ in range(2):
        visitors.add_visitors(rows(3, range(2, 9)), table, "late")
    added = set(slices.current_slices(spark, table)) - set(before)
    assert {one.day for one in added} == {"2026-03-03"} and len(added) == 1
    found = {(r.create_time, r.days): r.uv_estimate for r in visitors.visitors_in_ranges(spark, table, (1, 3)).collect()}
    assert {k: round(v) for k, v in found.items()} == {("2026-03-01", 1): 5, ("2026-03-01", 3): 5, ("2026-03-03", 1): 9, ("2026-03-03", 3): 9}
    plan = plan_text(visitors.visitors_in_ranges(spark, table))
    assert "nginx_base_log" not in plan


@pytest.mark.parametrize("job, sql, name", [
    (maintenance.compact_status_windows, maintenance.COMPACT_STATUS_WINDOWS_SQL, "status_real_statics"),
    (maintenance.compact_request_windows, maintenance.COMPACT_REQUEST_WINDOWS_SQL, "request_real_statics"),
])
def test_compaction_writes_only_days_with_new_emissions(spark, odd, tmp_path, job, sql, name):
    from tests.conftest import _norm, duck

    source, run = str(tmp_path / "in"), str(tmp_path / "run")
    os.makedirs(source)
    table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
    changed = max(table["start_time"].to_pylist())[:10]
    late = [r for r in table.to_pylist() if r["start_time"][:10] == changed]
    early = table.filter([not start.startswith(changed) for start in table["start_time"].to_pylist()])
    pq.write_table(early, os.path.join(source, f"{name}.parquet"))
    job(spark, source, out_dir=run)
    first = slices.current_slices(spark, os.path.join(run, f"{name}.parquet"))
    job(spark, source, out_dir=run)
    assert slices.all_slices(spark, os.path.join(run, f"{name}.parquet")) == first
    grown = table.to_pylist() + [late[0] | {"num": late[0]["num"] + 5, "create_time": max(r["create_time"] for r in late)}]
    pq.write_table(type(table).from_pylist(grown, table.schema), os.path.join(source, f"{name}.parquet"))
    found = job(spark, source, out_dir=run)
    second = slices.current_slices(spark, os.path.join(run, f"{name}.parquet"))
    assert {one.day for one in set(second) - set(first)} == {changed} and set(first) <= set(second)
    assert_rows_equal(rows_of(found), [tuple(map(_norm, r)) for r in duck(source).execute(sql).fetchall()])


@pytest.mark.parametrize("start, size", [(1, 5), (7, 20), (100, 3), (250, 400), (100_000, 10)])
def test_deep_pages_equal_plain_ones(spark, sf001, odd, start, size):
    for base_dir in (sf001, odd):
        plain = rows_of(listings.latest_page(spark, base_dir, start=start, size=size))
        assert sorted(rows_of(listings.latest_page(spark, base_dir, start=start, size=size, deep=5))) == sorted(plain)


def test_a_deep_page_reads_its_own_range(spark, sf001):
    plan = plan_text(listings.latest_page(spark, sf001, start=200, size=5, deep=5))
    assert "GreaterThanOrEqual(create_time," in plan and "LessThan(create_time," in plan
