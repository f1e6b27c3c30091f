"""Report jobs over the stored parsed log (``nginx_base_log``).

Each job takes the folder holding the tables plus its parameters and returns a
lazy DataFrame. Defaults: tenant ``mart``/``storefront``, range
``(2026-03-01 00:00:00, 2026-03-15 00:00:00]`` in UTC.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(DuckDB dialect); the tests compare each job with its statement.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timelabels import utc_label
from logtide.operators import reports as R
from logtide.session import new_run_dir, table_path
from logtide.sources.tables import append_log, read_log, stage

DEFAULT_NS, DEFAULT_SN = "mart", "storefront"
DEFAULT_START, DEFAULT_END = "2026-03-01 00:00:00", "2026-03-15 00:00:00"


def _logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir)


def scan_log_table(
    spark: SparkSession, base_dir: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN,
    start: str = DEFAULT_START, end: str = DEFAULT_END,
) -> DataFrame:
    """One tenant's distinct stored rows in (start, end], seven report columns."""
    return R.scan_rows(_logs(spark, base_dir), namespace, servername, start, end).select(*R.SCAN_COLUMNS)


def bucket_time(
    spark: SparkSession, base_dir: str, grain: str = "hour", namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN,
    start: str = DEFAULT_START, end: str = DEFAULT_END,
) -> DataFrame:
    """Scanned rows with the event time replaced by its UTC day, hour or minute label."""
    rows = R.scan_rows(_logs(spark, base_dir), namespace, servername, start, end)
    return R.bucket_rows(rows, grain)


def report(
    spark: SparkSession, base_dir: str, cmd: str, grain: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN,
    start: str = DEFAULT_START, end: str = DEFAULT_END,
) -> DataFrame:
    """A report of one tenant: ``cmd`` in pv/uv/avgtime, ``grain`` in day/hour/minute/total."""
    return R.report(_logs(spark, base_dir), cmd, grain, namespace, servername, start, end)


def pv_day(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Requests per UTC day."""
    return report(spark, base_dir, "pv", "day", **kw)


def pv_hour(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Requests per UTC hour."""
    return report(spark, base_dir, "pv", "hour", **kw)


def pv_minute(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Requests per UTC minute."""
    return report(spark, base_dir, "pv", "minute", **kw)


def pv_total(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Requests over the whole range, one row."""
    return report(spark, base_dir, "pv", "total", **kw)


def uv_day(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Exact distinct client addresses per UTC day."""
    return report(spark, base_dir, "uv", "day", **kw)


def uv_hour(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Exact distinct client addresses per UTC hour."""
    return report(spark, base_dir, "uv", "hour", **kw)


def uv_minute(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Exact distinct client addresses per UTC minute."""
    return report(spark, base_dir, "uv", "minute", **kw)


def uv_total(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Distinct client addresses over the whole range (not a sum of buckets)."""
    return report(spark, base_dir, "uv", "total", **kw)


def latency_day(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Count, sum, max and min of latency per UTC day."""
    return report(spark, base_dir, "avgtime", "day", **kw)


def latency_hour(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Count, sum, max and min of latency per UTC hour."""
    return report(spark, base_dir, "avgtime", "hour", **kw)


def latency_minute(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Count, sum, max and min of latency per UTC minute."""
    return report(spark, base_dir, "avgtime", "minute", **kw)


def latency_total(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """Count, sum, max and min of latency over the whole range, one row."""
    return report(spark, base_dir, "avgtime", "total", **kw)


def visitor_hits(
    spark: SparkSession, base_dir: str, grain: str = "day", namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN,
    start: str = DEFAULT_START, end: str = DEFAULT_END,
) -> DataFrame:
    """Hits per bucket and client address for one tenant."""
    rows = R.scan_rows(_logs(spark, base_dir), namespace, servername, start, end)
    return R.visitor_hits(rows, grain)


def request_counts_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per tenant and whole request line over all distinct stored rows."""
    return R.request_counts(_logs(spark, base_dir).distinct())


def request_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill ``request_bath_statics``: hits per tenant and request line, stamped with the run time.

    The counts are staged once; the stored table and the returned rows both read them.
    """
    run = out_dir or new_run_dir(spark, "request_counts")
    staged = stage(request_counts_rows(spark, base_dir).withColumn("create_time", F.current_timestamp()), os.path.join(run, "_staged"))
    append_log(staged, table_path(run, "request_bath_statics"))
    return staged.select("namespace", "servername", "request", "num")


def all_tenants_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tenant and UTC day: pv, exact uv and latency statistics over the whole log."""
    return R.daily_summary(_logs(spark, base_dir).distinct())


def status_class_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per tenant, UTC day and status class (2xx, 3xx, 4xx, 5xx ...)
    over all distinct stored rows: the daily rollup of the live status-class
    windows."""
    rows = _logs(spark, base_dir).distinct()
    cls = F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx"))
    day = utc_label(F.col("create_time"), "day")
    return rows.groupBy("namespace", "servername", day.alias("create_time"), cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("num")
    )


def uv_day_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct visitors per tenant and UTC day, at bounded memory per group."""
    return R.daily_uv_estimate(_logs(spark, base_dir))


# -- the same results in SQL (DuckDB dialect), for tests --------------------

_IN_RANGE = (
    "namespace = 'mart' AND servername = 'storefront' "
    "AND create_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' "
    "AND create_time <= TIMESTAMPTZ '2026-03-15 00:00:00+00'"
)
_SCANNED = f"(SELECT DISTINCT * FROM nginx_base_log WHERE {_IN_RANGE})"
_FORMATS = {"day": "%Y-%m-%d", "hour": "%Y-%m-%d %H", "minute": "%Y-%m-%d %H:%M"}


def _label_sql(grain: str) -> str:
    return f"strftime(create_time AT TIME ZONE 'UTC', '{_FORMATS[grain]}')"


# Latency sums add each value's shortest decimal form exactly. The jobs add doubles,
# whose last digits depend on the order of the rows.
_EXACT_SUM = "CAST(CAST(sum(CAST(CAST(upstreamresponsetime AS VARCHAR) AS DECIMAL(24,15))) AS VARCHAR) AS DOUBLE)"
_LATENCY_SQL = (
    f"count(*) AS totalnum, {_EXACT_SUM} AS totaltime, max(upstreamresponsetime) AS maxtime, "
    "min(upstreamresponsetime) AS mintime"
)

# Page views per bucket for the default tenant and range.
PV_DAY_SQL = f"SELECT {_label_sql('day')} AS create_time, count(*) AS totalnum FROM {_SCANNED} GROUP BY 1"
PV_HOUR_SQL = f"SELECT {_label_sql('hour')} AS create_time, count(*) AS totalnum FROM {_SCANNED} GROUP BY 1"
PV_MINUTE_SQL = f"SELECT {_label_sql('minute')} AS create_time, count(*) AS totalnum FROM {_SCANNED} GROUP BY 1"
PV_TOTAL_SQL = f"SELECT count(*) AS totalnum FROM {_SCANNED}"

# Distinct client addresses per bucket.
UV_DAY_SQL = f"SELECT {_label_sql('day')} AS create_time, count(DISTINCT remoteaddr) AS totalnum FROM {_SCANNED} GROUP BY 1"
UV_HOUR_SQL = f"SELECT {_label_sql('hour')} AS create_time, count(DISTINCT remoteaddr) AS totalnum FROM {_SCANNED} GROUP BY 1"
UV_MINUTE_SQL = f"SELECT {_label_sql('minute')} AS create_time, count(DISTINCT remoteaddr) AS totalnum FROM {_SCANNED} GROUP BY 1"
UV_TOTAL_SQL = f"SELECT count(DISTINCT remoteaddr) AS totalnum FROM {_SCANNED}"

# Latency count, sum, max and min per bucket.
LATENCY_DAY_SQL = f"SELECT {_label_sql('day')} AS create_time, {_LATENCY_SQL} FROM {_SCANNED} GROUP BY 1"
LATENCY_HOUR_SQL = f"SELECT {_label_sql('hour')} AS create_time, {_LATENCY_SQL} FROM {_SCANNED} GROUP BY 1"
LATENCY_MINUTE_SQL = f"SELECT {_label_sql('minute')} AS create_time, {_LATENCY_SQL} FROM {_SCANNED} GROUP BY 1"
LATENCY_TOTAL_SQL = f"SELECT {_LATENCY_SQL} FROM {_SCANNED}"

# The seven report columns of the scanned rows, and their hour labels.
SCAN_LOG_TABLE_SQL = (
    "SELECT namespace, servername, remoteaddr, request, status, upstreamresponsetime, create_time "
    f"FROM {_SCANNED}"
)
BUCKET_TIME_SQL = (
    "SELECT namespace, servername, remoteaddr, request, status, upstreamresponsetime, "
    f"{_label_sql('hour')} AS create_time FROM {_SCANNED}"
)

# Hits per day and client address.
VISITOR_HITS_SQL = f"SELECT {_label_sql('day')} AS create_time, remoteaddr, count(*) AS num FROM {_SCANNED} GROUP BY 1, 2"

# Hits per tenant and request line over all distinct rows.
REQUEST_COUNTS_SQL = (
    "SELECT namespace, servername, request, count(*) AS num "
    "FROM (SELECT DISTINCT * FROM nginx_base_log) GROUP BY 1, 2, 3"
)

# Daily pv, uv and latency per tenant over all distinct rows.
ALL_TENANTS_DAILY_SUMMARY_SQL = (
    f"SELECT namespace, servername, {_label_sql('day')} AS create_time, count(*) AS pv, "
    f"count(DISTINCT remoteaddr) AS uv, {_EXACT_SUM} AS totaltime, "
    "max(upstreamresponsetime) AS maxtime, min(upstreamresponsetime) AS mintime "
    "FROM (SELECT DISTINCT * FROM nginx_base_log) GROUP BY 1, 2, 3"
)

# Requests per tenant, day and status class over all distinct rows.
STATUS_CLASS_DAY_SQL = (
    f"SELECT namespace, servername, {_label_sql('day')} AS create_time, "
    "CAST(floor(status / 100) AS BIGINT) || 'xx' AS status_class, count(*) AS num "
    "FROM (SELECT DISTINCT * FROM nginx_base_log) GROUP BY 1, 2, 3, 4"
)
