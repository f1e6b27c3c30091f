"""Status counts that are published once, when their window closes, and corrected when late requests arrive.

A live count grows while its window is open, so whoever reads it early reads too
little. Here a window of event time is published as a whole, a while after its
end, and never touched again. Requests that arrive later add a row of their own,
with what they added and the new total.

Each count has a moment at which it is due. Batches keep theirs in a *pending*
table, and a clock tells which are due: the arrival time that every partition of
the topic has reached, as records arrive in order within a partition. A batch
publishes the moments that the clock passed since the batch before. All state is
in numbered slices, so a batch that is repeated publishes the same rows.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtide import schemas
from logtide.functions.timelabels import utc_date, window_label, window_start_seconds
from logtide.operators.parsing import accepted, with_parse
from logtide.operators.records import ENVELOPE_KEY
from logtide.session import new_run_dir, table_path
from logtide.sources.slices import append_slice, current_slices, read_slices
from logtide.sources.tables import stream_table
from logtide.streaming.incremental import STREAM, earlier_rows, fresh_rows, run_to_completion, start
from logtide.streaming.windows import WINDOW_SECONDS

GRACE_SECONDS = 30
TABLE = "closed_status_windows"
KEYS = ["namespace", "servername", "status", "bucket"]
_LONG = {name: T.StructField(name, T.LongType()) for name in ("bucket", "moment", "added", "num", "reached")}
COUNTS = T.StructType([*[schemas.NGINX_BASE_LOG[k] for k in KEYS[:3]], _LONG["bucket"], _LONG["moment"], _LONG["added"]])
PUBLISHED = T.StructType([*COUNTS.fields, _LONG["num"]])
CLOCKS = T.StructType([schemas.ENVELOPES["kafka_partition"], _LONG["reached"]])
#: The clocks of all partitions are one small table; its slices share this day.
CLOCK_DAY = date(1970, 1, 1)


def due_at(bucket: Column, arrival: Column, grace: int) -> Column:
    """When a record is published: at its window's end plus ``grace``, or at the end of the window it arrives in if that is over."""
    closes = bucket + F.lit(WINDOW_SECONDS + grace)
    late = window_start_seconds(arrival, WINDOW_SECONDS) + F.lit(WINDOW_SECONDS)
    return F.when(F.unix_micros(arrival) < closes * 1_000_000, closes).otherwise(late)


def published_rows(due: DataFrame, earlier: DataFrame) -> DataFrame:
    """Counts that are due, with ``num``: all that was published of the window up to then."""
    added = due.groupBy(*KEYS, "moment").agg(F.sum("added").alias("added"))
    before = earlier.groupBy(*KEYS).agg(F.sum("added").alias("_before"))
    upto = Window.partitionBy(*KEYS).orderBy("moment")
    total = F.coalesce("_before", F.lit(0)) + F.sum("added").over(upto)
    return added.join(before, KEYS, "left").select(*COUNTS.fieldNames(), total.alias("num"))


def as_windows(rows: DataFrame) -> DataFrame:
    """Published counts with the labels of their window and their moment as ``create_time``."""
    return rows.select(
        *KEYS[:3], window_label(F.col("bucket")).alias("start_time"), window_label(F.col("bucket") + WINDOW_SECONDS).alias("end_time"),
        "added", "num", F.timestamp_seconds("moment").alias("create_time"),
    )


def _days(first: int, last: int) -> list[date]:
    day = 86400
    return [CLOCK_DAY + timedelta(days=d) for d in range(first // day, last // day + 1)]


def _day(seconds: str) -> Column:
    return utc_date(F.timestamp_seconds(seconds))


def clock(clocks: DataFrame) -> int | None:
    """The second that all partitions have reached, None before the first record."""
    reached = clocks.groupBy("kafka_partition").agg(F.max("reached").alias("reached"))
    return reached.agg(F.min("reached")).first()[0]


def close_batch(batch: DataFrame, batch_id: int, run: str, grace: int) -> None:
    """Count one micro-batch's new records and publish what has become due."""
    spark = batch.sparkSession
    seen, clocks, pending, published = (os.path.join(run, name) for name in ("_seen", "_clocks", "_pending", f"{TABLE}.parquet"))
    batch.persist()
    try:
        latest = lambda rows: rows.groupBy("kafka_partition", *[c for c in rows.columns if c == "dt"]).agg(F.max("reached").alias("reached"))
        earlier_clocks = earlier_rows(spark, clocks, CLOCKS, [CLOCK_DAY], batch_id, combine=latest)
        own = latest(batch.select("kafka_partition", F.unix_seconds("arrival_time").alias("reached")))
        before, now = clock(earlier_clocks), clock(earlier_clocks.unionByName(own))
        if now is None:
            return
        records = accepted(with_parse(fresh_rows(batch, seen, batch_id, ENVELOPE_KEY, "arrival_time")))
        bucket = window_start_seconds(F.col("create_time"), WINDOW_SECONDS).alias("bucket")
        moment = due_at(F.col("bucket"), F.col("arrival_time"), grace)
        if before is not None:  # a record out of order joins the next rows, as published ones stay
            moment = F.greatest(moment, F.lit((before // WINDOW_SECONDS + 1) * WINDOW_SECONDS))
        counts = records.select("*", bucket).groupBy(*KEYS, moment.alias("moment")).agg(F.count(F.lit(1)).alias("added")).persist()
        due = counts.where(F.col("moment") <= now)
        if before is not None:
            waiting = earlier_rows(spark, pending, COUNTS, _days(before, now), batch_id, ["moment"])
            due = due.unionByName(waiting.where((F.col("moment") > before) & (F.col("moment") <= now)))
        days = [row[0] for row in due.select(_day("bucket")).distinct().collect()]
        rows = published_rows(due, earlier_rows(spark, published, PUBLISHED, days, batch_id, KEYS))
        append_slice(rows, published, STREAM, batch_id, _day("bucket"), order_by=KEYS)
        append_slice(counts, pending, STREAM, batch_id, _day("moment"), order_by=["moment"])
        append_slice(own, clocks, STREAM, batch_id, F.lit(CLOCK_DAY))
        counts.unpersist()
    finally:
        batch.unpersist()


def published_windows(spark: SparkSession, run: str) -> DataFrame:
    """What has been published so far."""
    table = table_path(run, TABLE)
    return as_windows(read_slices(spark, table, PUBLISHED, current_slices(spark, table)))


def closed_status_windows(
    spark: SparkSession, base_dir: str, grace: int = GRACE_SECONDS, out_dir: str | None = None, source: DataFrame | None = None,
    keep_running: bool = False,
) -> DataFrame | StreamingQuery:
    """Hits per tenant and status in 15-second windows of event time, each published when its window closes.

    Returns the running query with ``keep_running``. Otherwise processes what is
    there and returns the published rows together with those still due, as they
    will be published when the clock reaches their moment.
    """
    run = out_dir or new_run_dir(spark, TABLE)
    stream = source if source is not None else stream_table(spark, base_dir, "envelopes")
    process = lambda batch, batch_id: close_batch(batch, batch_id, run, grace)
    if keep_running:
        return start(stream, process, os.path.join(run, "_checkpoint"))
    run_to_completion(stream, process, os.path.join(run, "_checkpoint"))
    read = lambda path, schema: read_slices(spark, path, schema, current_slices(spark, path)).drop("dt")
    now = clock(read(os.path.join(run, "_clocks"), CLOCKS))
    due = read(os.path.join(run, "_pending"), COUNTS).where(F.col("moment") > F.lit(now))
    return published_windows(spark, run).unionByName(as_windows(published_rows(due, read(table_path(run, TABLE), PUBLISHED))))
