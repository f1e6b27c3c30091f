"""Parsing inverts rendering: any line built from valid fields parses back to them."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from logtide.operators.parsing import with_parse

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
token = st.text(st.characters(blacklist_characters=' \t\n\x0b\x0c\r"\x01', blacklist_categories=("Cs",)), min_size=1, max_size=12)
quoted = st.text(st.characters(blacklist_characters='"\x01', blacklist_categories=("Cs",)), max_size=40)
octet = st.integers(0, 999).map(str)


@st.composite
def fields(draw):
    # Every value here is generated for the test.
    local = draw(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))).replace(microsecond=0)
    off = draw(st.integers(-14 * 60, 14 * 60))
    sign = "+" if off >= 0 else "-"
    tl = f"{local.day:02d}/{MONTHS[local.month - 1]}/{local.year}:{local:%H:%M:%S} {sign}{abs(off) // 60:02d}{abs(off) % 60:02d}"
    latency = draw(st.one_of(st.just("-"), st.decimals(0, 1000, places=3).map(str)))
    return {
        "namespace": draw(token), "servername": draw(token),
        "remoteaddr": ".".join(draw(octet) for _ in range(4)), "remoteuser": draw(token), "timelocal": tl,
        "request": draw(quoted), "status": draw(st.integers(100, 2**31 - 1)), "bodysize": draw(st.integers(0, 2**63 - 1)),
        "httpreferer": draw(quoted), "httpuseragent": draw(quoted), "httpxforwardedfor": draw(quoted),
        "requestlength": draw(st.integers(0, 2**63 - 1)), "latency": latency, "upstreamaddr": draw(token),
        "create_time": local - dt.timedelta(minutes=off),
    }


def render(f):
    return (
        f'{f["namespace"]} {f["servername"]} {f["remoteaddr"]} - {f["remoteuser"]} [{f["timelocal"]}] "{f["request"]}" '
        f'{f["status"]} {f["bodysize"]} "{f["httpreferer"]}" "{f["httpuseragent"]}" "{f["httpxforwardedfor"]}" '
        f'{f["requestlength"]} {f["latency"]} {f["upstreamaddr"]}'
    )


@settings(max_examples=4, deadline=None)
@given(st.lists(fields(), min_size=1, max_size=60))
def test_parse_inverts_render(spark, rows):
    df = spark.createDataFrame([(i, render(f)) for i, f in enumerate(rows)], "id long, value string")
    got = {r.id: r for r in with_parse(df).collect()}
    for i, f in enumerate(rows):
        r = got[i]
        assert r.reason is None, (render(f), r.reason)
        for k in ("namespace", "servername", "remoteaddr", "remoteuser", "timelocal", "request", "status", "bodysize",
                  "httpreferer", "httpuseragent", "httpxforwardedfor", "requestlength", "upstreamaddr", "create_time"):
            assert getattr(r, k) == f[k], k
        assert r.upstreamresponsetime == (None if f["latency"] == "-" else float(f["latency"]))
