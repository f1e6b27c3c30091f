"""Route versions that change while messages stream in, and the live feed of all collectors."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from logtide.operators.asof import latest_before
from logtide.plans import collect as batch_collect
from logtide.streaming import collect
from tests.conftest import assert_rows_equal, plan_text, rows_of

START = datetime(2026, 3, 1)


def stored(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def add_version(spark, folder: str, minute: int, tenant: str) -> None:
    """A made-up route file version with a single route."""
    row = (minute, START + timedelta(minutes=minute), 1, f"edge-logs:access.log:{tenant}")
    stored(spark, folder, "route_lines", [row], "line_id long, loaded_at timestamp, line_no int, value string")


def add_message(spark, folder: str, minute: int) -> None:
    value = '{"file_name": "access.log", "message": "line"}'
    row = ("edge-logs", 0, minute, START + timedelta(minutes=minute), value)
    stored(spark, folder, "shipper_messages", [row], "topic string, kafka_partition int, kafka_offset long, arrival_time timestamp, value string")


def test_a_version_that_appears_between_two_batches_applies_at_once(spark, tmp_path):
    """One query runs on while a route file version and then messages from before and after it are added."""
    folder, run = str(tmp_path / "in"), str(tmp_path / "run")
    add_version(spark, folder, 0, "old shop")
    add_message(spark, folder, 5)
    seen = []

    def during(stream, process, checkpoint):
        query = collect.start(stream, process, checkpoint, trigger_seconds=0)
        query.processAllAvailable()
        add_version(spark, folder, 10, "new shop")
        add_message(spark, folder, 9)
        add_message(spark, folder, 10)
        query.processAllAvailable()
        seen.append(query.lastProgress.batchId)
        query.stop()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(collect, "run_to_completion", during)
        found = collect.stream_route_refresh(spark, folder, out_dir=run).collect()
    assert seen[0] >= 1
    assert {r.kafka_offset: r.namespace for r in found} == {5: "old", 9: "old", 10: "new"}


@pytest.mark.parametrize("moments", [0, 1, 10_000])
def test_latest_before_equals_brute_force(spark, moments):
    pick = random.Random(moments)
    second = lambda: START + timedelta(microseconds=pick.choice([1, 250_000, 10**6]) * pick.randrange(10**6))
    versions = sorted({second() for _ in range(moments)})
    rows = [(i, second()) for i in range(2000)] + [(i, v) for i, v in enumerate(versions[:50], 5000)] + [(9999, None)]
    found = latest_before(
        spark.createDataFrame(rows, "id int, at timestamp"), "at", spark.createDataFrame([(v,) for v in versions], "version timestamp"), "version"
    )
    expected = [(i, at, max((v for v in versions if at and v <= at), default=None)) for i, at in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    plan = plan_text(found)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def expected_feed(spark, folder: str) -> list[tuple]:
    """The batch job's rows, with shipper messages as the routing stream gives them."""
    merged = batch_collect.merged_lines(spark, folder).where("source <> 'shipper'")
    times = {
        ("form", str(r.form_id)): r.received_at for r in spark.read.parquet(os.path.join(folder, "pushed_forms.parquet")).collect()
    } | {("frame", str(r.capture_id)): r.captured_at for r in spark.read.parquet(os.path.join(folder, "frame_captures.parquet")).collect()}
    rows = [(r.source, r.ref, times.get((r.source, r.ref)), *r[2:]) for r in merged.collect()]
    arrivals = {tuple(r[:3]): r.arrival_time for r in spark.read.parquet(os.path.join(folder, "shipper_messages.parquet")).collect()}
    for r in collect.stream_route_refresh(spark, folder).collect():
        ref = ":".join(map(str, r[:3]))
        rows.append(("shipper", ref, arrivals[tuple(r[:3])], r.namespace, r.servername, r.log, f"{r.namespace} {r.servername} {r.log}"))
    return rows


def test_feed_of_all_collectors_survives_a_stop_between_deliveries(spark, sf0001, tmp_path):
    source, run = str(tmp_path / "in"), str(tmp_path / "run")
    halves = {}
    for name in ("shipper_messages", "pushed_forms", "frame_captures", "access_files", "route_lines"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        os.makedirs(os.path.join(source, f"{name}.parquet"))
        cut = {"route_lines": table.num_rows, "pushed_forms": 0}.get(name, table.num_rows // 2)
        pq.write_table(table.slice(0, cut), os.path.join(source, f"{name}.parquet", "a.parquet"))
        halves[name] = table.slice(max(0, cut - 5)) if name == "shipper_messages" else table.slice(cut)
    first = collect.live_collected_feed(spark, source, out_dir=run)
    assert {r.source for r in first.select("source").distinct().collect()} == {"shipper", "frame", "file"}
    for name, rest in halves.items():
        pq.write_table(rest, os.path.join(source, f"{name}.parquet", "b.parquet"))
    found = collect.live_collected_feed(spark, source, out_dir=run)
    assert_rows_equal(rows_of(found), [tuple(v for v in r) for r in rows_of(SimpleNamespace(collect=lambda: expected_feed(spark, sf0001)))])
    refused = spark.read.parquet(os.path.join(run, "quarantine"))
    forms = refused.where("source = 'form'").select("ref", "reason")
    assert sorted(map(tuple, forms.collect())) == sorted((str(r[0]), r[1]) for r in batch_collect.rejected_forms(spark, sf0001).collect())
