"""Listing jobs: the first or latest rows of a tenant from a stored table.

``list_*`` return the first ``n`` rows in ascending key order (the oldest, as
the stored order gives them); ``list_latest_page`` pages newest first from a
1-based start row; ``listing_json`` renders such a page as one JSON array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.listing import DEEP, ascending, check_page, descending, json_array, listing, narrowed
from logtide.operators.parsing import accepted, split_envelope, with_parse
from logtide.operators.records import ENVELOPE_KEY
from logtide.operators.reports import tenant_filter
from logtide.schemas import LISTED_COLUMNS, NGINX_BASE_LOG, REQUEST_REAL_STATICS, STATUS_REAL_STATICS
from logtide.sources.tables import read_log, read_table

DEFAULT_NS, DEFAULT_SN = "mart", "storefront"
_BASE_COLUMNS = NGINX_BASE_LOG.fieldNames()


def _raw_rows(spark, base_dir, namespace, servername):
    """A tenant's records in the raw archive: those with a valid line.

    Only records whose value starts with the tenant prefix can belong to it, and
    that prefix test reaches the Parquet scan, so no other tenant's lines are parsed.
    """
    prefix = f"{namespace} {servername} "
    env = read_table(spark, base_dir, "envelopes").where(F.col("value").startswith(prefix))
    valid = accepted(with_parse(env.select(*ENVELOPE_KEY, "arrival_time", "value")))
    # The prefix test is necessary, not sufficient: the exact split decides.
    tenant, server, log = split_envelope(F.col("value"))
    return valid.select(
        *ENVELOPE_KEY,
        tenant.alias("namespace"),
        server.alias("servername"),
        F.col("arrival_time").alias("create_time"),
        log.alias("log"),
    ).where(tenant_filter(namespace, servername))


def list_raw_log(spark: SparkSession, base_dir: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN, n: int = 10) -> DataFrame:
    """First ``n`` archived raw lines of a tenant, oldest arrival first, ties by line."""
    rows = _raw_rows(spark, base_dir, namespace, servername)
    order = [F.col("create_time").asc_nulls_first(), F.col("log").asc_nulls_first()] + [F.col(c) for c in ENVELOPE_KEY]
    return listing(rows, order, LISTED_COLUMNS["nginx_log"], 1, n, key=ENVELOPE_KEY)


def list_latest_raw_page(
    spark: SparkSession, base_dir: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN, start: int = 1, size: int = 10
) -> DataFrame:
    """A page of a tenant's archived raw lines, newest arrival first, from a 1-based start row."""
    rows = _raw_rows(spark, base_dir, namespace, servername)
    order = [F.col("create_time").desc_nulls_last(), F.col("log").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ENVELOPE_KEY
    ]
    return listing(rows, order, LISTED_COLUMNS["nginx_log"], start, size, key=ENVELOPE_KEY)


def _tenant_rows(spark, base_dir, table, namespace, servername):
    rows = read_log(spark, base_dir) if table == "nginx_base_log" else read_table(spark, base_dir, table)
    return rows.where(tenant_filter(namespace, servername))


def list_parsed_log(spark: SparkSession, base_dir: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN, n: int = 10) -> DataFrame:
    """First ``n`` stored parsed rows of a tenant by event time, then ingest time."""
    rows = _tenant_rows(spark, base_dir, "nginx_base_log", namespace, servername)
    order = ascending(["create_time", "update_time"], _BASE_COLUMNS)
    return listing(rows, order, LISTED_COLUMNS["nginx_base_log"], 1, n)


def list_status_windows(spark: SparkSession, base_dir: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN, n: int = 10) -> DataFrame:
    """First ``n`` stored status windows of a tenant by emit time, then status."""
    rows = _tenant_rows(spark, base_dir, "status_real_statics", namespace, servername)
    order = ascending(["create_time", "status"], STATUS_REAL_STATICS.fieldNames())
    return listing(rows, order, LISTED_COLUMNS["status_real_statics"], 1, n)


def list_request_windows(spark: SparkSession, base_dir: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN, n: int = 10) -> DataFrame:
    """First ``n`` stored request windows of a tenant by emit time, then request."""
    rows = _tenant_rows(spark, base_dir, "request_real_statics", namespace, servername)
    order = ascending(["create_time", "request"], REQUEST_REAL_STATICS.fieldNames())
    return listing(rows, order, LISTED_COLUMNS["request_real_statics"], 1, n)


def list_request_counts(spark: SparkSession, base_dir: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN, n: int = 10) -> DataFrame:
    """First ``n`` batch request counts of a tenant, by request line.

    Counts come from one run over the stored log, so they share one run time
    and the request line alone orders them.
    """
    logs = _tenant_rows(spark, base_dir, "nginx_base_log", namespace, servername).distinct()
    counts = logs.groupBy("namespace", "servername", "request").agg(F.count(F.lit(1)).alias("num"))
    order = ascending(["request"], ["namespace", "servername", "request", "num"])
    return listing(counts, order, LISTED_COLUMNS["request_bath_statics"], 1, n, unique=True)


_PAGE_ORDER = {
    "nginx_base_log": (["create_time", "update_time"], _BASE_COLUMNS),
    "status_real_statics": (["create_time", "status"], STATUS_REAL_STATICS.fieldNames()),
    "request_real_statics": (["create_time", "request"], REQUEST_REAL_STATICS.fieldNames()),
}


def latest_page(
    spark: SparkSession, base_dir: str, table: str = "nginx_base_log", namespace: str = DEFAULT_NS,
    servername: str = DEFAULT_SN, start: int = 1, size: int = 10, deep: int = DEEP,
) -> DataFrame:
    """Rows ``start`` .. ``start + size - 1`` of a tenant's table, newest first.

    Pages beyond row ``deep`` are looked for in their own range of time.
    """
    if table not in _PAGE_ORDER:
        raise ValueError(f"unknown table {table!r}; expected one of {sorted(_PAGE_ORDER)}")
    first, columns = _PAGE_ORDER[table]
    check_page(start, size)
    rows = _tenant_rows(spark, base_dir, table, namespace, servername)
    near, place = narrowed(rows, first[0], start, size, rows.columns, deep)
    page = listing(near, descending(first, columns), LISTED_COLUMNS[table], place, size)
    return page.withColumn("row_no", (F.col("row_no") + F.lit(start - place)).cast("int"))


def list_latest_page(
    spark: SparkSession, base_dir: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN, start: int = 1, size: int = 10
) -> DataFrame:
    """A page of a tenant's stored parsed rows, newest first, from a 1-based start row."""
    return latest_page(spark, base_dir, "nginx_base_log", namespace, servername, start, size)


def listing_json(
    spark: SparkSession, base_dir: str, table: str = "nginx_base_log", namespace: str = DEFAULT_NS,
    servername: str = DEFAULT_SN, start: int = 1, size: int = 10,
) -> DataFrame:
    """A page of a tenant's rows from ``table`` as one JSON array document."""
    page = latest_page(spark, base_dir, table, namespace, servername, start, size)
    return json_array(page, LISTED_COLUMNS[table])


# -- the same results in SQL (DuckDB dialect), for tests --------------------

_T = "namespace = 'mart' AND servername = 'storefront'"
_BASE_REST = ", ".join(c for c in _BASE_COLUMNS if c not in ("create_time", "update_time"))
_BASE_ASC = ", ".join(f"{c} NULLS FIRST" for c in ["create_time", "update_time"] + _BASE_REST.split(", "))

# First ten distinct parsed rows of the default tenant, oldest first.
LIST_PARSED_LOG_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY {_BASE_ASC}) AS INT) AS row_no, {_BASE_REST} "
    f"FROM (SELECT DISTINCT * FROM nginx_base_log WHERE {_T}) "
    f"ORDER BY {_BASE_ASC} LIMIT 10"
)

# Ten newest distinct parsed rows of the default tenant.
LIST_LATEST_PAGE_SQL = (
    "SELECT row_no, " + _BASE_REST + " FROM (SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in ["create_time", "update_time"] + _BASE_REST.split(", "))
    + f") AS INT) AS row_no, * FROM (SELECT DISTINCT * FROM nginx_base_log WHERE {_T})) WHERE row_no <= 10"
)

# First ten distinct status windows by emit time and status.
LIST_STATUS_WINDOWS_SQL = (
    "SELECT row_no, namespace, servername, status, start_time, end_time, num FROM ("
    "SELECT CAST(row_number() OVER (ORDER BY create_time, status, namespace, servername, start_time, end_time, num) AS INT) AS row_no, * "
    f"FROM (SELECT DISTINCT * FROM status_real_statics WHERE {_T})) WHERE row_no <= 10"
)

# First ten distinct request windows by emit time and request.
LIST_REQUEST_WINDOWS_SQL = (
    "SELECT row_no, namespace, servername, request, start_time, end_time, num, avg_time FROM ("
    "SELECT CAST(row_number() OVER (ORDER BY create_time, request, namespace, servername, start_time, end_time, num, avg_time NULLS FIRST) AS INT) AS row_no, * "
    f"FROM (SELECT DISTINCT * FROM request_real_statics WHERE {_T})) WHERE row_no <= 10"
)

# First ten request counts of the default tenant by request line.
LIST_REQUEST_COUNTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY request) AS INT) AS row_no, namespace, servername, request, num FROM ("
    f"SELECT namespace, servername, request, count(*) AS num FROM (SELECT DISTINCT * FROM nginx_base_log WHERE {_T}) "
    "GROUP BY 1, 2, 3) ORDER BY request LIMIT 10"
)
