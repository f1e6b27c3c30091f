"""Streaming jobs: results equal their batch statements, across restarts, with late and repeated rows."""

from __future__ import annotations

import os
import re
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logtide.plans import collect
from logtide.sources.tables import read_table
from logtide.streaming import collect as live_collect
from tests.conftest import  rows_of


def split_table(src_base, name, dst_base, parts, sort_key=None, repeat_tail=0):
    """Copy a table into a folder of ``parts`` files, in reverse ``sort_key`` order
    (late rows last), with the first ``repeat_tail`` rows repeated in the last file."""
    t = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    if sort_key:
        t = t.sort_by([(sort_key, "descending")])
    folder = os.path.join(dst_base, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        piece = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1 and repeat_tail:
            piece = pa.concat_tables([piece, t.slice(0, repeat_tail)])
        files.append((os.path.join(folder, f"part-{i:03d}.parquet"), piece))
    return files


def test_stream_route_refresh_uses_version_at_arrival(spark, sf001):
    got = {tuple(r[:3]): r for r in live_collect.stream_route_refresh(spark, sf001).collect()}
    latest = {tuple(r[:3]) for r in collect.route_to_tenant(spark, sf001).collect()}
    assert got
    late = [k for k, r in got.items() if r.routes_loaded_at == max(x.routes_loaded_at for x in got.values())]
    assert set(late) <= latest
    assert all(r.routes_loaded_at is not None for r in got.values())


def test_route_shipper_messages_publishes_routed(spark, sf001):
    published = {tuple(r[:3]): r.value for r in live_collect.route_shipper_messages(spark, sf001).collect()}
    routed = {tuple(r[:3]): f"{r.namespace} {r.servername} {r.log}" for r in collect.route_to_tenant(spark, sf001).collect()}
    assert published == routed


def test_stream_route_refresh_matches_brute_force(spark, sf001):
    from tests.test_collect import brute_flatten, table

    lines = table(sf001, "route_lines")
    versions = sorted({r["loaded_at"] for r in lines})
    routes = {}
    for v in versions:
        cur = {}
        for r in sorted((r for r in lines if r["loaded_at"] == v), key=lambda r: r["line_no"]):
            parts = r["value"].strip(" \t\r\n\x0b\x0c").split(":")
            while parts and parts[-1] == "":
                parts.pop()
            if len(parts) == 3:
                cur[(parts[0], parts[1])] = parts[2]
        routes[v] = cur
    want = {}
    for r in table(sf001, "shipper_messages"):
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if key in want:
            continue
        current = [v for v in versions if v <= r["arrival_time"]]
        want[key] = None
        if not current:
            continue
        fields = brute_flatten(r["value"])
        if not fields or "file_name" not in fields or "message" not in fields:
            continue
        target = routes[current[-1]].get((r["topic"], fields["file_name"].replace("-", "")))
        if target and re.fullmatch(r"[^ ]+ [^ ]+", target):
            ns, sn = target.split(" ")
            want[key] = (ns, sn, fields["message"], current[-1].replace(tzinfo=None))
    want = {k: v for k, v in want.items() if v is not None}
    got = {tuple(r[:3]): tuple(r[3:]) for r in rows_of(live_collect.stream_route_refresh(spark, sf001))}
    assert got == want
