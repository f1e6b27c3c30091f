"""Reading and creating the stored tables.

Every read declares its schema, so Spark never samples files to infer one and a
batch read and a file-stream read of the same folder agree.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide import schemas
from logtide.functions.timelabels import utc_date
from logtide.session import table_path
from logtide.sources import slices


#: Tables that streams and batch loads append to, in slices.
STANDING = ("nginx_log", "nginx_base_log", "request_bath_statics")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of table ``name`` stored under ``base_dir``."""
    path, schema = table_path(base_dir, name), schema or schemas.TABLES[name]
    if name in STANDING and (held := slices.current_slices(spark, path)):
        return slices.read_slices(spark, path, schema, held).select(schema.fieldNames())
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def read_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed log with ``record``: its distinct rows are the requests that it holds."""
    return read_table(spark, base_dir, "nginx_base_log", schemas.STORED_LOG)


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File-stream read of table ``name``: new files become new micro-batches.

    A table stored as a folder is watched as is; a table stored as a single
    file is read by watching its folder for that file name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


BATCH_COL = "batch_id"


def new_load_id() -> int:
    """A slice number for a batch load, negative so that it never meets one of a stream."""
    return -(uuid.uuid4().int >> 66)


def commit_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill the folder ``path``, once and completely or not at all.

    Each attempt writes to a hidden folder of its own, which takes its final
    name when every task has ended well. A failed attempt leaves nothing that
    readers see; a repeated one keeps the folder that it finds.
    """
    attempt = os.path.join(os.path.dirname(path), "_attempts", uuid.uuid4().hex)
    write(attempt)
    slices.take_name(spark, attempt, path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = (), order_by: Sequence[str] = ()) -> None:
    """Append the slice ``<path>/batch_id=N`` to a table, unless it is there.

    Rows are spread by ranges of ``partition_by`` and ``order_by``, so a value
    that holds most of them is written by several tasks.
    """
    columns = [*partition_by, *[c for c in order_by if c not in partition_by]]
    out = df.repartitionByRange(*columns).sortWithinPartitions(*columns) if columns else df
    commit_folder(df.sparkSession, os.path.join(path, f"{BATCH_COL}={batch_id}"), out.write.partitionBy(*partition_by).parquet)


def with_dt(df: DataFrame, time_col: str = "create_time") -> DataFrame:
    """Add the ``dt`` partition column: the UTC calendar date of ``time_col``."""
    return df.withColumn("dt", utc_date(F.col(time_col)))


def write_partitioned(df: DataFrame, path: str, mode: str = "append", time_col: str = "create_time") -> None:
    """Write rows to a stored table laid out by tenant and UTC date.

    Rows are range-partitioned on (tenant, date, time) before the write: each
    task writes one contiguous slice, so files stay few and large, and a hot
    tenant-day is split across tasks by the sampled range bounds instead of
    landing in one.
    """
    keys = [F.col(c) for c in schemas.PARTITION_COLUMNS] + [F.col(time_col)]
    (
        with_dt(df, time_col)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .partitionBy(*schemas.PARTITION_COLUMNS)
        .parquet(path)
    )


def append_log(df: DataFrame, path: str, load: str | None = None) -> None:
    """Append a batch load to a standing log table, next to what streams and earlier loads stored.

    A load that is repeated under the same name, after a failure, adds only what
    is missing. Without a name it is a new one.
    """
    day = utc_date(F.col("create_time"))
    slices.append_slice(df, path, f"load-{load or uuid.uuid4().hex}", 0, day, schemas.TENANT, ["create_time"])


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`write_partitioned` with its declared column types."""
    full = T.StructType(list(schema.fields) + [T.StructField("dt", T.DateType(), True)])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def create_tables(spark: SparkSession, location: str) -> dict[str, str]:
    """Create the five stored tables under ``location`` if they are absent.

    An empty table has its schema in a metadata-only Parquet file, so listings
    and reports work before the first write. Returns table name -> path.
    """
    paths = {}
    for name in ("nginx_log", "nginx_base_log", "status_real_statics", "request_real_statics", "request_bath_statics"):
        path = table_path(location, name)
        paths[name] = path
        empty = spark.createDataFrame([], schemas.TABLES[name])
        with_dt(empty).write.mode("ignore").partitionBy(*schemas.PARTITION_COLUMNS).parquet(path)
    return paths


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a folder of its own below ``path`` and return a read of it.

    Later steps read the written files instead of recomputing the lineage, and a
    lost executor costs a re-read rather than a re-run of everything upstream.
    """
    own = os.path.join(path, uuid.uuid4().hex)
    df.write.parquet(own)
    return df.sparkSession.read.schema(df.schema).parquet(own)


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """A parsed-log table written partitioned by tenant and UTC date, with ``dt``.

    Reports over it prune whole tenant and date folders.
    """
    full = T.StructType(list(schemas.NGINX_BASE_LOG.fields) + [T.StructField("dt", T.DateType(), True)])
    return spark.read.schema(full).parquet(path)
