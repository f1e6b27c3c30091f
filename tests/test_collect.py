"""Collectors and routing against plain-Python readings of each transport."""

from __future__ import annotations

import gzip
import json
import os
import re
import urllib.parse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtide.plans import collect as C
from tests.conftest import rows_of


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def brute_form(body: bytes, encoding):
    """(reason, namespace, servername, log) of one push body."""
    if encoding == "gzip":
        try:
            body = gzip.decompress(body)
        except Exception:
            return ("bad_encoding", None, None, None)
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_encoding", None, None, None)
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return ("bad_encoding", None, None, None)
    got = {}
    for pair in text.split("&"):
        name, _, value = pair.partition("=")
        try:
            name = urllib.parse.unquote_to_bytes(name.replace("+", " ")).decode("utf-8")
            value = urllib.parse.unquote_to_bytes(value.replace("+", " ")).decode("utf-8")
        except UnicodeDecodeError:
            return ("bad_encoding", None, None, None)
        got.setdefault(name, value)
    if not all(k in got for k in ("namespace", "serviceName", "msg")):
        return ("missing_field", None, None, None)
    return (None, got["namespace"], got["serviceName"], got["msg"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pushed_forms_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = {r["form_id"]: brute_form(r["body"], r["content_encoding"]) for r in table(base, "pushed_forms")}
    ok = {r[0]: (None, *r[1:]) for r in rows_of(C.pushed_form_lines(spark, base))}
    bad = {r[0]: (r[1], None, None, None) for r in rows_of(C.rejected_forms(spark, base))}
    assert not ok.keys() & bad.keys()
    assert {**ok, **bad} == want


def test_form_cases(spark):
    from logtide.sources.collectors import form_fields

    # Bodies made up for the test.
    bodies = [
        (1, None, b"namespace=shop&serviceName=web&msg=a+b%26c"),
        (2, None, b"namespace=shop&msg=x"),
        (3, None, b"msg=one&namespace=shop&serviceName=&msg=two&extra=1"),
        (4, None, b"namespace=shop&serviceName=web&msg=%zz"),
        (5, None, b"namespace=shop&serviceName=web&msg=%C3%28"),
        (6, "gzip", gzip.compress(b"namespace=s&serviceName=w&msg=%EF%BF%BD")),
        (7, "gzip", b"not gzip at all"),
    ]
    df = spark.createDataFrame(bodies, "form_id bigint, content_encoding string, body binary")
    got = {r.form_id: (r.reason, r.namespace, r.servername, r.log) for r in form_fields(df).collect()}
    assert got[1] == (None, "shop", "web", "a b&c")
    assert got[2][0] == "missing_field"
    assert got[3] == (None, "shop", "", "one")
    assert got[4][0] == "bad_encoding" and got[5][0] == "bad_encoding" and got[7][0] == "bad_encoding"
    assert got[6] == (None, "s", "w", "\ufffd")


def test_frames(spark, sf001):
    want = {}
    for r in table(sf001, "frame_captures"):
        f = r["frames"]
        if len(f) >= 2:
            want[r["capture_id"]] = (
                f[0].decode("utf-8", "replace"), f[1].decode("utf-8", "replace"),
                (f[2] if len(f) > 2 else f[1]).decode("utf-8", "replace"),
            )
    got = {r[0]: tuple(r[1:]) for r in rows_of(C.ingest_frame_captures(spark, sf001))}
    assert got == want
    prefixed = {r[0] for r in rows_of(C.ingest_frame_captures(spark, sf001, prefix="ma"))}
    assert prefixed == {k for k, v in want.items() if v[0].startswith("ma")}


def brute_flatten(value):
    """Leaf-name map of a JSON text, by the flattening rules."""
    text = value if value is not None else ""

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        doc = json.loads(text, object_pairs_hook=no_dupes)
    except ValueError:
        return {"": text}
    if isinstance(doc, list):
        return {}
    if not isinstance(doc, dict):
        return {"": text}
    leaves = []

    def walk(obj, path, depth):
        if depth > 8:
            raise OverflowError
        for k, v in obj.items():
            p = path + [k]
            if isinstance(v, dict):
                if v:
                    walk(v, p, depth + 1)
                else:
                    leaves.append((depth, p, ""))
            elif isinstance(v, str):
                leaves.append((depth, p, v))
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                leaves.append((depth, p, java_double(float(v))))

    try:
        walk(doc, [], 1)
    except OverflowError:
        return None
    out = {}
    for depth, path, text_value in sorted(leaves, key=lambda t: (t[0], t[1])):
        out.setdefault(path[-1], text_value)
    return out


def java_double(x: float) -> str:
    """Java's Double.toString for the values that occur in shipper messages."""
    if x == int(x) and abs(x) < 1e7:
        return f"{int(x)}.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    mant, exp = f"{x:.17e}".split("e")
    digits = repr(x / 10 ** int(exp))
    return f"{digits}E{int(exp)}"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flatten_json_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = {}
    for r in table(base, "shipper_messages"):
        want.setdefault((r["topic"], r["kafka_partition"], r["kafka_offset"]), brute_flatten(r["value"]))
    got = {(r[0], r[1], r[2]): (dict(r[3]) if r[3] is not None else None) for r in C.flatten_json(spark, base).collect()}
    assert got.keys() == want.keys()
    diff = [k for k in want if got[k] != want[k]]
    assert not diff, [(k, got[k], want[k]) for k in diff[:3]]


def brute_routes(base, at=None):
    lines = table(base, "route_lines")
    versions = sorted({r["loaded_at"] for r in lines if at is None or r["loaded_at"] <= at})
    if not versions:
        return {}
    cur = versions[-1]
    routes = {}
    for r in sorted((r for r in lines if r["loaded_at"] == cur), key=lambda r: r["line_no"]):
        parts = r["value"].strip(" \t\r\n\x0b\x0c").split(":")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) == 3:
            routes[(parts[0], parts[1])] = (parts[2], r["line_no"])
    return routes


def test_load_routes(spark, sf001):
    got = {(r.topic, r.file_key): (r.target, r.line_no) for r in C.load_routes(spark, sf001).collect()}
    assert got == brute_routes(sf001)
    import datetime as dt

    at = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)
    older = {(r.topic, r.file_key): (r.target, r.line_no) for r in C.load_routes(spark, sf001, at="2026-03-06 00:00:00").collect()}
    assert older == brute_routes(sf001, at)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_routing_partitions_messages(spark, request, folder):
    base = request.getfixturevalue(folder)
    routes = brute_routes(base)
    want_ok, want_bad = {}, {}
    for r in table(base, "shipper_messages"):
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if key in want_ok or key in want_bad:
            continue
        fields = brute_flatten(r["value"])
        if not fields or "file_name" not in fields or "message" not in fields:
            want_bad[key] = (r["value"], "no_fields")
            continue
        route = routes.get((r["topic"], fields["file_name"].replace("-", "")))
        if route is None:
            want_bad[key] = (r["value"], "no_route")
        elif not re.fullmatch(r"[^ ]+ [^ ]+", route[0]):
            want_bad[key] = (r["value"], "bad_target")
        else:
            ns, sn = route[0].split(" ")
            want_ok[key] = (ns, sn, fields["message"])
    got_ok = {tuple(r[:3]): tuple(r[3:]) for r in rows_of(C.route_to_tenant(spark, base))}
    got_bad = {tuple(r[:3]): tuple(r[3:]) for r in rows_of(C.unrouted_messages(spark, base))}
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_merge_and_parse(spark, sf001, tmp_path):
    merged = C.merge_collected_sources(spark, sf001, out_dir=str(tmp_path))
    n_files = len(table(sf001, "access_files"))
    counts = {r.source: r["count"] for r in merged.groupBy("source").count().collect()}
    assert counts["file"] == n_files
    assert counts["shipper"] == C.route_to_tenant(spark, sf001).count()
    published = spark.read.parquet(str(tmp_path / "unified_topic"))
    assert published.count() == merged.count()
    parsed = C.collected_to_parsed_log(spark, sf001)
    assert 0 < parsed.count() <= merged.count()
    assert parsed.where(F.col("create_time").isNull()).count() == 0


def test_broadcast_only_within_checked_size(spark):
    from logtide.operators.joins import checked_broadcast

    small = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    hinted = checked_broadcast(small)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    plain = checked_broadcast(small, limit=1)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plain.lower()
    too_wide = checked_broadcast(small, byte_limit=10)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in too_wide.lower()


def test_route_join_is_a_broadcast_hash_join(spark, sf001):
    from tests.conftest import plan_text

    plan = plan_text(C.route_to_tenant(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_collected_to_parsed_log_matches_brute_force(spark, sf001):
    from tests.test_ingest import brute_parse

    merged = {(r.source, r.ref): r.value for r in C.merged_lines(spark, sf001).collect()}
    want = {}
    for key, value in merged.items():
        reason, fields = brute_parse(value)
        if reason is None:
            want[key] = fields
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows_of(C.collected_to_parsed_log(spark, sf001))}
    assert got == want
