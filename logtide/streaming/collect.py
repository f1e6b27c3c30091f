"""Collecting while running: routing shipper messages, and one live feed of all collectors.

The route file is a small table that grows by whole versions. Every micro-batch
reads it again, so a version that appears between two batches applies to the
next one, and each message is routed by the version that was current when it
arrived. A batch reads only the versions that its own messages span.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtide import schemas
from logtide.operators import routing as RT
from logtide.operators.asof import latest_before
from logtide.operators.parsing import encode_envelope, strip_line_end
from logtide.operators.records import SHIPPER_KEY
from logtide.plans.collect import DEFAULT_NS, DEFAULT_SN, TAGGED, load_routes
from logtide.session import new_run_dir
from logtide.sources.collectors import form_fields, frame_lines
from logtide.sources.tables import BATCH_COL, read_table, stream_table, write_batch
from logtide.streaming.incremental import fresh_rows, read_batches, run_to_completion, start

FEED = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("ref", T.StringType()), T.StructField("received_at", T.TimestampType())]
    + [T.StructField(name, T.StringType()) for name in (*TAGGED, "value")]
)


def lines_in_use(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """The lines of those route file versions that were current while ``messages`` arrived."""
    first, last = messages.agg(F.min("arrival_time"), F.max("arrival_time")).first()
    if first is None:
        return lines.limit(0)
    opening = lines.where(F.col("loaded_at") <= F.lit(first)).agg(F.max("loaded_at")).first()[0]
    used = F.col("loaded_at") <= F.lit(last)
    return lines.where(used if opening is None else used & (F.col("loaded_at") >= F.lit(opening)))


def classify_as_of(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`logtide.operators.routing.classify` with the route file version current at each message's arrival.

    Adds that version's ``loaded_at``. A message that came before the first
    version has none and no route.
    """
    used = lines_in_use(lines, messages)
    current = latest_before(messages, "arrival_time", used.select("loaded_at").distinct(), "loaded_at")
    return RT.classify(current, RT.routes_from_lines(used), keys=[*RT.ROUTE_KEY, "loaded_at"])


def stream_route_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route shipper messages as they stream in, each by the route file version current at its arrival."""
    run = out_dir or new_run_dir(spark, "stream_route_refresh")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fresh = fresh_rows(batch, os.path.join(run, "_seen"), batch_id, SHIPPER_KEY, "arrival_time")
            messages = RT.shipper_fields(RT.with_fields(fresh))
            routed = classify_as_of(messages, read_table(spark, base_dir, "route_lines")).where(F.col("reason").isNull())
            version = F.col("loaded_at").alias("routes_loaded_at")
            write_batch(routed.select(*SHIPPER_KEY, *TAGGED, version), os.path.join(run, "routed"), batch_id)
        finally:
            batch.unpersist()

    run_to_completion(stream_table(spark, base_dir, "shipper_messages"), process, os.path.join(run, "_checkpoint"))
    schema = T.StructType(
        [schemas.SHIPPER_MESSAGES[c] for c in SHIPPER_KEY]
        + [T.StructField(c, T.StringType(), True) for c in TAGGED]
        + [T.StructField("routes_loaded_at", T.TimestampType(), True)]
    )
    return read_batches(spark, os.path.join(run, "routed"), schema).drop(BATCH_COL)


def route_shipper_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The collector job: route source-topic messages with the current route file
    and publish them as envelopes; unrouted messages go to a quarantine."""
    run = out_dir or new_run_dir(spark, "route_shipper_messages")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fresh = fresh_rows(batch, os.path.join(run, "_seen"), batch_id, SHIPPER_KEY, "arrival_time")
            classified = RT.classify(RT.shipper_fields(RT.with_fields(fresh)), load_routes(spark, base_dir)).persist()
            ok = classified.where(F.col("reason").isNull())
            envelopes = ok.select(*SHIPPER_KEY, encode_envelope(*map(F.col, TAGGED)).alias("value"))
            write_batch(envelopes, os.path.join(run, "unified_topic"), batch_id)
            bad = classified.where(F.col("reason").isNotNull()).select(*SHIPPER_KEY, "value", "reason")
            write_batch(bad, os.path.join(run, "quarantine"), batch_id)
            classified.unpersist()
        finally:
            batch.unpersist()

    run_to_completion(stream_table(spark, base_dir, "shipper_messages"), process, os.path.join(run, "_checkpoint"))
    schema = T.StructType([schemas.SHIPPER_MESSAGES[c] for c in SHIPPER_KEY] + [T.StructField("value", T.StringType(), True)])
    return read_batches(spark, os.path.join(run, "unified_topic"), schema).drop(BATCH_COL)


# -- one feed of all collectors ----------------------------------------------

def collected(
    shipper: DataFrame, forms: DataFrame, frames: DataFrame, files: DataFrame, prefix: str = "", namespace: str = DEFAULT_NS,
    servername: str = DEFAULT_SN,
) -> DataFrame:
    """The rows of all four transports in one frame, streaming or not, as one more micro-batch each.

    Forms, frames and files are decoded into tagged lines here, with the ``reason``
    why a form is refused. Shipper messages keep their topic and text, as their
    route depends on when they arrived.
    """

    def rows(df: DataFrame, source: str, ref: Column, received_at: Column, **own: Column) -> DataFrame:
        known = {"topic": F.lit(None), **dict.fromkeys(TAGGED, F.lit(None)), "reason": F.lit(None), "text": F.lit(None), **own}
        columns = [column.cast("string").alias(name) for name, column in known.items()]
        return df.select(F.lit(source).alias("source"), ref.cast("string").alias("ref"), received_at.alias("arrival_time"), *columns)

    kept, first, second, line = frame_lines(F.col("frames"), prefix)
    tagged = {name: F.col(name) for name in TAGGED}
    fixed = {"namespace": F.lit(namespace), "servername": F.lit(servername), "log": strip_line_end(F.col("line"))}
    parts = [
        rows(shipper, "shipper", F.concat_ws(":", *SHIPPER_KEY), F.col("arrival_time"), topic=F.col("topic"), text=F.col("value")),
        rows(form_fields(forms), "form", F.col("form_id"), F.col("received_at"), **tagged, reason=F.col("reason")),
        rows(frames.where(kept), "frame", F.col("capture_id"), F.col("captured_at"), namespace=first, servername=second, log=line),
        rows(files, "file", F.concat_ws(":", "path", "line_no"), F.lit(None).cast("timestamp"), **fixed),
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base_dir: str, run: str) -> None:
    """Publish one micro-batch's lines as envelopes and quarantine what cannot be used, with the reason."""
    batch.persist()
    try:
        shipped = batch.where(F.col("source") == "shipper")
        fresh = fresh_rows(shipped, os.path.join(run, "_seen"), batch_id, ["ref"], "arrival_time").drop("log", "namespace", "servername", "reason")
        messages = RT.shipper_fields(RT.with_fields(fresh.withColumnRenamed("text", "value"))).withColumnRenamed("value", "text")
        routed = classify_as_of(messages, read_table(spark, base_dir, "route_lines")).select(batch.columns)
        lines = batch.where(F.col("source") != "shipper").unionByName(routed).persist()
        usable = F.col("reason").isNull()
        feed = lines.where(usable).select(
            "source", "ref", F.col("arrival_time").alias("received_at"), *TAGGED, encode_envelope(*map(F.col, TAGGED)).alias("value")
        )
        write_batch(feed, os.path.join(run, "unified_topic"), batch_id)
        refused = lines.where(~usable).select("source", "ref", "arrival_time", "text", "reason")
        write_batch(refused, os.path.join(run, "quarantine"), batch_id)
        lines.unpersist()
    finally:
        batch.unpersist()


def live_collected_feed(
    spark: SparkSession, base_dir: str, prefix: str = "", namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN,
    out_dir: str | None = None, keep_running: bool = False,
) -> DataFrame | StreamingQuery:
    """All collectors at once: what shippers, pushes, captures and landed files deliver becomes one feed of envelopes.

    One query reads the four sources side by side, so one that is idle holds up
    none. Returns the feed once caught up, or the running query with ``keep_running``.
    """
    run = out_dir or new_run_dir(spark, "live_collected_feed")
    names = ("shipper_messages", "pushed_forms", "frame_captures", "access_files")
    stream = collected(*[stream_table(spark, base_dir, name) for name in names], prefix, namespace, servername)
    process = lambda batch, batch_id: feed_batch(spark, batch, batch_id, base_dir, run)
    if keep_running:
        return start(stream, process, os.path.join(run, "_checkpoint"))
    run_to_completion(stream, process, os.path.join(run, "_checkpoint"))
    return read_batches(spark, os.path.join(run, "unified_topic"), FEED).drop(BATCH_COL)
