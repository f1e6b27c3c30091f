"""Historical reports over the stored parsed log.

A report scans one tenant's rows in a time range (open on the left, closed on
the right), drops exact duplicate rows left by retried writes, labels each row
with its UTC day, hour or minute, and aggregates per label:

* page views (``pv``): rows per bucket;
* unique visitors (``uv``): exact distinct ``remoteaddr`` per bucket;
* latency (``avgtime``): count, sum, max and min of ``upstreamresponsetime``
  (no average, despite the command's name).

Grain ``total`` aggregates the whole range into one row. Everything is one
lazy plan from the Parquet scan to the final aggregate: the tenant and range
predicates reach the scan, only the columns a report needs are read, and
aggregates combine map-side before each shuffle, so a hot tenant, address or
bucket is collapsed inside every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.timelabels import check_grain, utc_label

REPORT_GRAINS = ("day", "hour", "minute", "total")
COMMANDS = ("pv", "uv", "avgtime")
SCAN_COLUMNS = ["namespace", "servername", "remoteaddr", "request", "status", "upstreamresponsetime", "create_time"]
LATENCY = "upstreamresponsetime"


def utc_instant(text: str) -> dt.datetime:
    """A 'yyyy-MM-dd HH:mm:ss' bound read as a UTC instant."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)


def tenant_filter(namespace: str | None, servername: str | None) -> Column:
    cond = F.lit(True)
    if namespace is not None:
        cond = cond & (F.col("namespace") == F.lit(namespace))
    if servername is not None:
        cond = cond & (F.col("servername") == F.lit(servername))
    return cond


def range_filter(start: str | None, end: str | None, col: str = "create_time") -> Column:
    """``start < col <= end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) > F.lit(utc_instant(start)))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(utc_instant(end)))
    return cond


def scan_rows(
    logs: DataFrame,
    namespace: str | None,
    servername: str | None,
    start: str | None,
    end: str | None,
    distinct: bool = True,
) -> DataFrame:
    """Stored rows of a tenant (``None`` = every tenant) in ``(start, end]``.

    With ``distinct`` exact duplicate rows count once; rows that differ only in
    their ingest time stay separate. Pass ``distinct=False`` for a table already
    cleaned by :func:`logtide.plans.maintenance.dedupe_parsed_log`. When the
    table carries its ``dt`` partition column, the range is also stated on
    ``dt`` so whole days outside it are never listed or read.
    """
    cond = tenant_filter(namespace, servername) & range_filter(start, end)
    if "dt" in logs.columns:
        if start is not None:
            cond = cond & (F.col("dt") >= F.lit(utc_instant(start).date()))
        if end is not None:
            cond = cond & (F.col("dt") <= F.lit(utc_instant(end).date()))
    rows = logs.where(cond)
    if "dt" in logs.columns:
        rows = rows.drop("dt")
    return rows.distinct() if distinct else rows


def bucket_rows(rows: DataFrame, grain: str) -> DataFrame:
    """The seven report columns with ``create_time`` replaced by its UTC label."""
    check_grain(grain)
    return rows.select(*SCAN_COLUMNS[:-1], utc_label(F.col("create_time"), grain).alias("create_time"))


def _label(grain: str) -> list[Column]:
    if grain == "total":
        return []
    return [utc_label(F.col("create_time"), check_grain(grain)).alias("create_time")]


def check_report_grain(grain: str) -> str:
    if grain not in REPORT_GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {REPORT_GRAINS}")
    return grain


def latency_measures() -> list[Column]:
    lat = F.col(LATENCY)
    return [
        F.count(F.lit(1)).alias("totalnum"),
        F.sum(lat).alias("totaltime"),
        F.max(lat).alias("maxtime"),
        F.min(lat).alias("mintime"),
    ]


def aggregate(rows: DataFrame, cmd: str, grain: str, by: list[str] | None = None) -> DataFrame:
    """Aggregate scanned rows for one report command at one grain.

    ``by`` adds grouping columns (the tenant, for reports over all tenants).
    Grain ``total`` without ``by`` gives exactly one row, even for no input.
    """
    check_report_grain(grain)
    keys = [F.col(c) for c in (by or [])] + _label(grain)
    if cmd == "pv":
        measures = [F.count(F.lit(1)).alias("totalnum")]
    elif cmd == "uv":
        measures = [F.count_distinct(F.col("remoteaddr")).alias("totalnum")]
    elif cmd == "avgtime":
        measures = latency_measures()
    else:
        raise ValueError(f"unknown command {cmd!r}; expected one of {COMMANDS}")
    return rows.groupBy(*keys).agg(*measures)


def report(
    logs: DataFrame,
    cmd: str,
    grain: str,
    namespace: str | None,
    servername: str | None,
    start: str | None,
    end: str | None,
    distinct: bool = True,
) -> DataFrame:
    """One report: scan, de-duplicate where it matters, bucket and aggregate.

    Without a tenant the result is grouped by ``namespace, servername`` too.
    Distinct visitors do not change when a row is repeated, so ``uv`` skips the
    row de-duplication and its shuffle.
    """
    by = [] if namespace is not None and servername is not None else ["namespace", "servername"]
    rows = scan_rows(logs, namespace, servername, start, end, distinct=distinct and cmd != "uv")
    if cmd == "uv":
        rows = rows.select("namespace", "servername", "remoteaddr", "create_time")
    return aggregate(rows, cmd, grain, by)


def visitor_hits(rows: DataFrame, grain: str) -> DataFrame:
    """Hits per bucket and address: the first stage of unique-visitor counting."""
    label = utc_label(F.col("create_time"), check_grain(grain)).alias("create_time")
    return rows.groupBy(label, F.col("remoteaddr")).agg(F.count(F.lit(1)).alias("num"))


def request_counts(rows: DataFrame) -> DataFrame:
    """Hits per tenant and whole request line."""
    return rows.groupBy("namespace", "servername", "request").agg(F.count(F.lit(1)).alias("num"))


def daily_summary(rows: DataFrame) -> DataFrame:
    """Per tenant and UTC day: page views, exact unique visitors, latency stats.

    ``rows`` must already be free of exact duplicates.
    """
    lat = F.col(LATENCY)
    return rows.groupBy("namespace", "servername", utc_label(F.col("create_time"), "day").alias("create_time")).agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct(F.col("remoteaddr")).alias("uv"),
        F.sum(lat).alias("totaltime"),
        F.max(lat).alias("maxtime"),
        F.min(lat).alias("mintime"),
    )


def daily_uv_estimate(logs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per tenant and UTC day (HyperLogLog++).

    Each task keeps one small sketch per group, so the cost does not grow with
    the number of distinct addresses. At ``relative_sd=0.01`` the typical error
    is 1%; small counts are exact in practice, because the sketch counts
    linearly until it fills.
    """
    return logs.groupBy("namespace", "servername", utc_label(F.col("create_time"), "day").alias("create_time")).agg(
        F.approx_count_distinct(F.col("remoteaddr"), rsd=relative_sd).cast("double").alias("uv_estimate")
    )


__all__ = [
    "aggregate",
    "bucket_rows",
    "daily_summary",
    "daily_uv_estimate",
    "report",
    "request_counts",
    "scan_rows",
    "visitor_hits",
]
