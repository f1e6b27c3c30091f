"""Validation, parsing and file backfill against a plain-Python reading of the layout."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

# Java's \S: anything but space, tab, newline, vertical tab, form feed, carriage return.
NS = r"[^ \t\n\x0b\x0c\r]+"
LAYOUT = re.compile(
    rf"({NS}) ({NS}) (\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}\.\d{{1,3}}) - ({NS}) \[([^\]]*)\] "
    rf'"([^"]*)" (\d{{3,}}) (\d+) "([^"]*)" "([^"]*)" "([^"]*)" ({NS}) ({NS}) ({NS})',
    re.ASCII,
)
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
TIME = re.compile(r"(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})", re.ASCII)
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1


def brute_parse(value: str | None):
    """(reason, fields) for one envelope value, read straight from the layout rules."""
    m = LAYOUT.fullmatch(value or "")
    if not m:
        return "no_match", None
    g = list(m.groups())
    status, body, reqlen, lat = g[6], g[7], g[11], g[12]
    if int(status) > INT_MAX or int(body) > LONG_MAX:
        return "bad_number", None
    if not re.fullmatch(r"\d+", reqlen, re.ASCII) or int(reqlen) > LONG_MAX:
        return "bad_number", None
    if lat != "-" and not re.fullmatch(r"\d+(\.\d+)?", lat, re.ASCII):
        return "bad_number", None
    t = TIME.fullmatch(g[4])
    if not t or t.group(2).lower() not in MONTHS:
        return "bad_time", None
    d, mon, y, hh, mi, ss, sign, oh, om = t.groups()
    try:
        local = dt.datetime(int(y), MONTHS.index(mon.lower()) + 1, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return "bad_time", None
    if int(oh) > 18 or int(om) > 59:
        return "bad_time", None
    offset = dt.timedelta(hours=int(oh), minutes=int(om)) * (1 if sign == "+" else -1)
    created = local - offset
    fields = g[:6] + [int(status), int(body)] + g[8:11] + [int(reqlen), None if lat == "-" else float(lat), g[13], created]
    return None, tuple(fields)


def distinct_envelopes(base):
    t = pq.read_table(os.path.join(base, "envelopes.parquet")).to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["kafka_partition"], r["kafka_offset"]), r)
    return seen


def golden(spark, lines):
    """Envelopes built for the test; addresses and hosts are made-up documentation values."""
    rows = [(0, i, dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc), v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, arrival_time timestamp, value string")


GOLDEN = 'shop web 192.0.2.1 - - [05/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 100 "-" "curl/8.0" "-" 50 0.010 10.1.0.1:80'


@pytest.mark.parametrize(
    "change,reason",
    [
        (lambda s: "", "no_match"),
        (lambda s: s.split(" ", 2)[2], "no_match"),
        (lambda s: s.replace("192.0.2.1", "2001:db8::1"), "no_match"),
        (lambda s: s.replace("192.0.2.1", "1x2x3x4"), "no_match"),
        (lambda s: s.replace("/a HTTP", '/a"b HTTP'), "no_match"),
        (lambda s: s.replace(" 200 ", " 20 "), "no_match"),
        (lambda s: s.replace(" 0.010 ", " - "), None),
        (lambda s: s.replace(" 0.010 ", " abc "), "bad_number"),
        (lambda s: s.replace(" 0.010 ", " NaN "), "bad_number"),
        (lambda s: s.replace(" 0.010 ", " 0.010, 0.020 "), "no_match"),
        (lambda s: s.replace(" 100 ", " 3000000000 "), None),
        (lambda s: s.replace(" 200 ", " 99999999999 "), "bad_number"),
        (lambda s: s.replace("05/Jan/2024:10:00:00 +0000", "junk"), "bad_time"),
        (lambda s: s.replace("05/Jan", "31/Feb"), "bad_time"),
        (lambda s: s + "\r", "no_match"),
        (lambda s: s + " ", "no_match"),
        (lambda s: s.replace("shop web", "shop\tweb"), "no_match"),
    ],
)
def test_malformed_lines(spark, change, reason):
    from logtide.operators.parsing import with_parse

    got = with_parse(golden(spark, [change(GOLDEN)])).collect()[0]
    assert got.reason == reason


def test_noon_stays_noon_and_offset_applies(spark):
    from logtide.operators.parsing import accepted, with_parse

    line = GOLDEN.replace("10:00:00 +0000", "12:30:00 +0800")
    row = accepted(with_parse(golden(spark, [line]))).collect()[0]
    assert row.create_time == dt.datetime(2024, 1, 5, 4, 30)


def test_read_log_files_tags_every_line(spark, tmp_path):
    from logtide.sources.collectors import read_log_files

    # Lines made up for the test.
    (tmp_path / "access.log").write_text(GOLDEN.split(" ", 2)[2] + "\r\n" + "second line\n")
    rows = read_log_files(spark, str(tmp_path / "access.log"), "shop", "web").collect()
    assert [(r.namespace, r.servername) for r in rows] == [("shop", "web")] * 2
    assert rows[0].log == GOLDEN.split(" ", 2)[2]


def test_create_tables_gives_empty_readable_tables(spark, tmp_path):
    from logtide import schemas
    from logtide.sources.tables import create_tables, read_partitioned

    paths = create_tables(spark, str(tmp_path))
    for name, path in paths.items():
        df = read_partitioned(spark, path, schemas.TABLES[name])
        assert df.count() == 0 and df.columns == schemas.TABLES[name].fieldNames()


def test_line_holding_the_separator_character_still_parses(spark):
    from logtide.operators.parsing import accepted, with_parse

    line = GOLDEN.replace("/a HTTP", "/a\u0001b HTTP")
    row = accepted(with_parse(golden(spark, [line, line.replace(" 200 ", " 20 ")]))).collect()
    assert len(row) == 1 and row[0].request == "GET /a\u0001b HTTP/1.1" and row[0].status == 200
