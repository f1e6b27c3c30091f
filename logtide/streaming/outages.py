"""Outages of backends, watched over the live log.

An outage opens when many of a backend's latest requests failed, and closes when
none of them did. Whether one is open depends on the order of all requests, and
records of different partitions reach the job out of order. So batches only store
who answered, when, and whether it failed; outages are found from these short rows
whenever someone asks, and don't depend on how records were dealt to batches.

A request's place among those of its backend makes this a matter of failures
alone: failures that lie no more than ``size`` places apart belong together, an
outage opens at the first that has ``limit - 1`` others within the ``size`` places
up to it, and closes ``size`` places after the last. Places are counted per second
and failures are compared in blocks of places, so a busy backend is spread over
many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtide import schemas
from logtide.functions.timelabels import utc_date, window_start_seconds
from logtide.operators.joins import checked_broadcast
from logtide.operators.parsing import accepted, with_parse
from logtide.operators.records import ENVELOPE_KEY
from logtide.session import new_run_dir
from logtide.sources.slices import append_slice, current_slices, merge_slices, read_slices, slices_to_merge
from logtide.sources.tables import stage, stream_table
from logtide.streaming.incremental import STREAM, fresh_rows, run_to_completion, start

SIZE, LIMIT = 20, 3
#: Places of a backend whose failures one task compares.
BLOCK = 1_000_000
ANSWERS = T.StructType([
    schemas.NGINX_BASE_LOG["upstreamaddr"], *[schemas.ENVELOPES[c] for c in ("arrival_time", *ENVELOPE_KEY)],
    T.StructField("failed", T.BooleanType()),
])
ORDER = ["upstreamaddr", "arrival_time"]


def store_answers(batch: DataFrame, batch_id: int, run: str) -> None:
    """Store how backends answered the new requests of one micro-batch."""
    spark, table = batch.sparkSession, os.path.join(run, "_answers")
    batch.persist()
    try:
        records = accepted(with_parse(fresh_rows(batch, os.path.join(run, "_seen"), batch_id, ENVELOPE_KEY, "arrival_time")))
        answers = records.where(F.col("upstreamaddr") != "-").withColumn("failed", F.col("status").between(500, 599))
        append_slice(answers.select(*ANSWERS.fieldNames()), table, STREAM, batch_id, utc_date(F.col("arrival_time")), order_by=ORDER)
    finally:
        batch.unpersist()
    if many := slices_to_merge(current_slices(spark, table)):
        merge_slices(spark, table, ANSWERS, many, order_by=ORDER)


def placed_answers(answers: DataFrame) -> DataFrame:
    """``answers`` with their ``place`` among those of the backend, the failures up to it (``fails``) and the backend's ``total``."""
    second = window_start_seconds(F.col("arrival_time"), 1).alias("second")
    rows = answers.select("upstreamaddr", second, "arrival_time", *ENVELOPE_KEY, "failed", F.col("failed").cast("long").alias("fail"))
    backend = Window.partitionBy("upstreamaddr")
    before = backend.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("upstreamaddr", "second").agg(F.count(F.lit(1)).alias("n"), F.sum("fail").alias("f"))
    starts = counts.select(
        "upstreamaddr", "second", F.sum("n").over(backend).alias("total"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "f")],
    )
    upto = Window.partitionBy("upstreamaddr", "second").orderBy("arrival_time", *ENVELOPE_KEY).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumns({"n": F.row_number().over(upto), "f": F.sum("fail").over(upto)})
    return within.join(starts, ["upstreamaddr", "second"]).select(
        "upstreamaddr", "arrival_time", "failed", (F.col("n_before") + F.col("n")).alias("place"),
        (F.col("f_before") + F.col("f")).alias("fails"), "total",
    )


def find_outages(answers: DataFrame, work_dir: str, size: int = SIZE, limit: int = LIMIT, block: int = BLOCK) -> DataFrame:
    """One row per outage of each backend: its number, when it opened and closed, all requests and the failed ones.

    An outage opens when ``limit`` of the last ``size`` requests failed and
    closes when none did; until then ``closed_at`` is null.
    """
    if not 1 <= limit <= size <= block:
        raise ValueError(f"needs 1 <= limit <= size <= block, got limit={limit}, size={size}, block={block}")
    placed = stage(placed_answers(answers), work_dir)
    place = F.col("place")
    blocks = F.array_distinct(F.array(*[F.floor((place + shift) / block) for shift in (-size, 0, size)]))
    # A failure also shows in the next block if it lies near, so that each block sees what its own failures need.
    failures = placed.where("failed").select("*", F.explode(blocks).alias("block"))
    in_order = Window.partitionBy("upstreamaddr", "block").orderBy("place")
    following = F.lead("place").over(in_order)
    compared = failures.withColumns({
        "opens": F.coalesce(place - F.lag("place", limit - 1).over(in_order) < size, F.lit(False)),
        "last": F.when(following.isNull() | (following - place > size), F.struct("place", "fails")),
    }).where(F.col("block") == F.floor(place / block))
    ends = compared.groupBy("upstreamaddr", "block").agg(F.min("last").alias("last"))
    later = Window.partitionBy("upstreamaddr").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    after = ends.select("upstreamaddr", "block", F.min("last").over(later).alias("later"))
    ahead = in_order.rowsBetween(0, Window.unboundedFollowing)
    opening = compared.withColumn("last", F.min("last").over(ahead)).where("opens").join(after, ["upstreamaddr", "block"])
    found = opening.groupBy("upstreamaddr", F.coalesce("last", "later").alias("last")).agg(
        F.min(F.struct("place", "fails", "arrival_time")).alias("first"), F.first("total").alias("total")
    )
    found = stage(found.withColumn("closes", F.col("last.place") + size), work_dir)
    closing = checked_broadcast(found.select("upstreamaddr", F.col("closes").alias("place")))
    closed = placed.join(closing, ["upstreamaddr", "place"]).select("upstreamaddr", place.alias("closes"), F.col("arrival_time").alias("closed_at"))
    number = F.row_number().over(Window.partitionBy("upstreamaddr").orderBy("closes"))
    return found.join(closed, ["upstreamaddr", "closes"], "left").select(
        "upstreamaddr",
        number.cast("long").alias("outage_no"),
        F.col("first.arrival_time").alias("opened_at"),
        "closed_at",
        (F.least("closes", F.col("total") + 1) - F.col("first.place")).alias("num"),
        (F.col("last.fails") - F.col("first.fails") + 1).alias("failed"),
    )


def outages_so_far(spark: SparkSession, run: str, size: int = SIZE, limit: int = LIMIT) -> DataFrame:
    """The outages in what a job with ``out_dir=run`` has stored, open ones included; the job may be running."""
    table = os.path.join(run, "_answers")
    answers = read_slices(spark, table, ANSWERS, current_slices(spark, table))
    return find_outages(answers, new_run_dir(spark, "backend_outages"), size, limit)


def backend_outages(
    spark: SparkSession, base_dir: str, size: int = SIZE, limit: int = LIMIT, out_dir: str | None = None,
    source: DataFrame | None = None, keep_running: bool = False,
) -> DataFrame | StreamingQuery:
    """Watch the envelope topic for backends that fail, and return their outages.

    Returns the running query with ``keep_running``; :func:`outages_so_far` then
    tells the outages at any time. A job that is started again with the same
    ``out_dir`` goes on where it stopped.
    """
    run = out_dir or new_run_dir(spark, "backend_outages")
    stream = source if source is not None else stream_table(spark, base_dir, "envelopes")
    process = lambda batch, batch_id: store_answers(batch, batch_id, run)
    if keep_running:
        return start(stream, process, os.path.join(run, "_checkpoint"))
    run_to_completion(stream, process, os.path.join(run, "_checkpoint"))
    return outages_so_far(spark, run, size, limit)
