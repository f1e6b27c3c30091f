"""UTC labels from epoch arithmetic agree with date_format in a UTC session."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtide.functions.timelabels import utc_date, utc_label, window_label, window_start_seconds

INSTANTS = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2999, 12, 31)).map(
    lambda d: d.replace(tzinfo=dt.timezone.utc)
)


@settings(max_examples=5, deadline=None)
@given(st.lists(INSTANTS, min_size=1, max_size=200))
def test_labels_match_date_format(spark, instants):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    got = df.select(
        utc_label(F.col("t"), "day").alias("d"),
        utc_label(F.col("t"), "hour").alias("h"),
        utc_label(F.col("t"), "minute").alias("m"),
        utc_date(F.col("t")).alias("date"),
        window_label(window_start_seconds(F.col("t"), 15)).alias("w"),
        F.date_format("t", "yyyy-MM-dd").alias("d2"),
        F.date_format("t", "yyyy-MM-dd HH").alias("h2"),
        F.date_format("t", "yyyy-MM-dd HH:mm").alias("m2"),
        F.to_date("t").alias("date2"),
        F.date_format(F.window("t", "15 seconds").start, "yyyy-MM-dd HH:mm:ss.SSS").alias("w2"),
    ).collect()
    for r in got:
        assert (r.d, r.h, r.m, r.date, r.w) == (r.d2, r.h2, r.m2, r.date2, r.w2)


def test_labels_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        t = dt.datetime(2026, 3, 7, 23, 59, 59, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(t,)], "t timestamp").select(utc_label(F.col("t"), "minute").alias("m")).collect()[0]
        assert row.m == "2026-03-07 23:59"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
