"""Joining each row with what was current at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timelabels import window_start_seconds
from logtide.operators.joins import checked_broadcast

#: Length of the spans of time that the join matches on.
SPAN_SECONDS = 60


def latest_before(rows: DataFrame, time: str, moments: DataFrame, name: str, seconds: int = SPAN_SECONDS) -> DataFrame:
    """``rows`` with ``name``: the latest of ``moments`` at or before ``time``, NULL if there is none.

    ``moments`` has the one column ``name``, a timestamp. The spans of time that
    hold rows or moments are merged in order, which gives every span its own
    moments and the last one before. Rows then find theirs by an equality join on
    the span, whose size depends on the length of time covered and not on the
    number of rows, and compare only with the few moments in it.
    """
    span = lambda column: window_start_seconds(F.col(column), seconds).alias("_span")
    inside = moments.where(F.col(name).isNotNull()).groupBy(span(name)).agg(F.collect_set(name).alias("_inside"), F.max(name).alias("_last"))
    asked = rows.where(F.col(time).isNotNull()).select(span(time)).distinct()
    before = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    opening: Column = F.last("_last", ignorenulls=True).over(before)
    spans = asked.join(inside, "_span", "full").select("_span", "_inside", opening.alias("_opening"))
    found = rows.withColumn("_span", span(time)).join(checked_broadcast(spans), "_span", "left")
    latest = F.array_max(F.filter("_inside", lambda moment: moment <= F.col(time)))
    return found.withColumn(name, F.coalesce(latest, "_opening")).drop("_span", "_inside", "_opening")
