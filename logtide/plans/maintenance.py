"""Maintenance jobs over stored tables: compaction and duplicate removal.

Parquet has no upsert, so every job writes its result to a new location under
the run folder (never into a streaming sink's folder, whose ``_spark_metadata``
log owns the files there) and returns a read of what it wrote. Compacted windows
are kept by day, so that a later run renews only the days with new emissions.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import schemas
from logtide.operators.joins import checked_broadcast
from logtide.operators.records import latest_per_key
from logtide.session import new_run_dir, table_path
from logtide.sources.slices import current_slices, read_slices, replace_days
from logtide.sources.tables import read_log, read_partitioned, read_table, stage, write_partitioned


def _write_partitioned(df: DataFrame, path: str) -> DataFrame:
    write_partitioned(df, path, mode="errorifexists")
    return read_partitioned(df.sparkSession, path, df.schema)


def compact_status_rows(windows: DataFrame) -> DataFrame:
    """Latest emission of each status window: greatest emit time, then greatest count."""
    return latest_per_key(
        windows,
        ["namespace", "servername", "status", "start_time"],
        [F.col("create_time"), F.col("num")],
    )


def compact_request_rows(windows: DataFrame) -> DataFrame:
    """Latest emission of each request window: emit time, count, then mean latency (NULL loses)."""
    return latest_per_key(
        windows,
        ["namespace", "servername", "request", "start_time"],
        [F.col("create_time"), F.col("num"), F.col("avg_time")],
    )


def changed_days(windows: DataFrame, digests: str) -> DataFrame:
    """Days (``dt``) whose emissions differ from those that ``digests`` describes, with their new digest.

    A day's digest is the number of its rows and the sum of their hashes, which
    doesn't depend on their order and costs one small row per task and day.
    """
    spark = windows.sparkSession
    rows = windows.withColumn("_hash", F.xxhash64(*[c for c in windows.columns if c != "dt"]) % (1 << 40))
    now = rows.groupBy("dt").agg(F.count(F.lit(1)).alias("emissions"), F.sum("_hash").alias("hashes"))
    known = read_slices(spark, digests, now.drop("dt").schema, current_slices(spark, digests))
    return now.join(known, ["dt", "emissions", "hashes"], "left_anti")


def _compact(spark: SparkSession, base_dir: str, out_dir: str | None, name: str, kind: str, latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the compacted table below ``out_dir`` up to date: only days with new emissions are written again."""
    run = out_dir or new_run_dir(spark, f"compact_{name}")
    table, digests = table_path(run, name), os.path.join(run, f"_{name}_digests")
    windows = read_table(spark, base_dir, name)
    dated = windows.withColumn("dt", F.to_date(F.substring("start_time", 1, 10)))
    changed = stage(changed_days(dated, digests), os.path.join(run, "_staged"))
    rows = dated.join(checked_broadcast(changed.select("dt")), "dt", "left_semi").select(windows.columns)
    key = [*schemas.TENANT, "start_time", kind]
    replace_days(latest(rows), table, "latest", F.to_date(F.substring("start_time", 1, 10)), key)
    replace_days(changed, digests, "latest", F.col("dt"))
    return read_slices(spark, table, windows.schema, current_slices(spark, table)).select(windows.columns)


def compact_status_windows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse re-emitted and duplicated status windows into a table of its own.

    With the same ``out_dir``, a later run renews only the days that changed.
    """
    return _compact(spark, base_dir, out_dir, "status_real_statics", "status", compact_status_rows)


def compact_request_windows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse re-emitted and duplicated request windows, as :func:`compact_status_windows` does."""
    return _compact(spark, base_dir, out_dir, "request_real_statics", "request", compact_request_rows)


def dedupe_parsed_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove exact duplicate parsed rows; replays with another ingest time stay.

    The result is written partitioned by tenant and UTC date, so reports on it
    can prune partitions and skip their own de-duplication.
    """
    run = out_dir or new_run_dir(spark, "dedupe_parsed_log")
    rows = read_log(spark, base_dir).distinct().drop("record")
    return _write_partitioned(rows, table_path(run, "nginx_base_log"))


# -- the same results in SQL (DuckDB dialect), for tests --------------------

# Latest emission per status window.
COMPACT_STATUS_WINDOWS_SQL = (
    "SELECT namespace, servername, status, start_time, end_time, num, create_time FROM ("
    "SELECT *, row_number() OVER (PARTITION BY namespace, servername, status, start_time "
    "ORDER BY create_time DESC, num DESC, end_time DESC) AS rn FROM status_real_statics) WHERE rn = 1"
)

# Latest emission per request window.
COMPACT_REQUEST_WINDOWS_SQL = (
    "SELECT namespace, servername, request, start_time, end_time, num, avg_time, create_time FROM ("
    "SELECT *, row_number() OVER (PARTITION BY namespace, servername, request, start_time "
    "ORDER BY create_time DESC, num DESC, avg_time DESC NULLS LAST, end_time DESC) AS rn FROM request_real_statics) WHERE rn = 1"
)

# The parsed log without exact duplicate rows.
DEDUPE_PARSED_LOG_SQL = "SELECT DISTINCT * FROM nginx_base_log"
