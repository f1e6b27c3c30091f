"""Collector jobs: routing shipper messages, decoding pushes and frames, one merged feed.

Every job reads the raw transport tables under ``base_dir``. Jobs that must
leave something behind - a quarantine, or envelopes published to the unified
topic - write under a fresh run folder unless a destination is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import routing as RT
from logtide.operators.parsing import PARSED_COLUMNS, accepted, encode_envelope, strip_line_end, with_parse
from logtide.operators.records import SHIPPER_KEY
from logtide.operators.reports import utc_instant
from logtide.session import new_run_dir
from logtide.sources.collectors import form_fields, frame_lines
from logtide.sources.tables import read_table, stage

DEFAULT_NS, DEFAULT_SN = "mart", "storefront"
TAGGED = ["namespace", "servername", "log"]


def shipper_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct shipper records: redelivered copies (same topic, partition, offset) once."""
    return read_table(spark, base_dir, "shipper_messages").distinct()


def flatten_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct shipper message's JSON as a map from leaf name to text."""
    return RT.with_fields(shipper_records(spark, base_dir)).select(*SHIPPER_KEY, "fields")


def extracted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages with their file key and log line (NULL when missing)."""
    return RT.shipper_fields(RT.with_fields(shipper_records(spark, base_dir)))


def extract_shipper_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """File key (hyphens removed) and log line of each message that has both."""
    return extracted(spark, base_dir).where(RT.has_fields()).select(*SHIPPER_KEY, "file_key", "log")


def load_routes(spark: SparkSession, base_dir: str, at: str | None = None) -> DataFrame:
    """The route file version current at ``at`` ('yyyy-MM-dd HH:mm:ss' UTC; default latest)."""
    lines = read_table(spark, base_dir, "route_lines")
    when = None if at is None else F.lit(utc_instant(at))
    return RT.routes_from_lines(RT.version_at(lines, when).drop("loaded_at"))


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return RT.classify(extracted(spark, base_dir), load_routes(spark, base_dir))


def route_to_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages matched to a usable route of the current route file, with their tenant."""
    return _classified(spark, base_dir).where(F.col("reason").isNull()).select(*SHIPPER_KEY, *TAGGED)


def unrouted_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that cannot be routed, verbatim, with the first reason."""
    return _classified(spark, base_dir).where(F.col("reason").isNotNull()).select(*SHIPPER_KEY, "value", "reason")


def _forms(spark: SparkSession, base_dir: str) -> DataFrame:
    return form_fields(read_table(spark, base_dir, "pushed_forms"))


def pushed_form_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged lines of the decodable pushes that carry every required field."""
    return _forms(spark, base_dir).where(F.col("reason").isNull()).select("form_id", *TAGGED)


def rejected_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pushes that cannot be decoded or lack a required field, with the reason."""
    return _forms(spark, base_dir).where(F.col("reason").isNotNull()).select("form_id", "reason")


def ingest_pushed_forms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode pushes into tagged lines and quarantine the rejected ones.

    Every form is decoded once into a staged table; the accepted lines and the
    quarantine both read it.
    """
    run = out_dir or new_run_dir(spark, "ingest_pushed_forms")
    staged = stage(_forms(spark, base_dir).drop("body", "_bytes"), os.path.join(run, "_staged"))
    staged.where(F.col("reason").isNotNull()).select("form_id", "received_at", "reason").write.mode("append").parquet(
        os.path.join(run, "quarantine")
    )
    return staged.where(F.col("reason").isNull()).select("form_id", *TAGGED)


def ingest_frame_captures(spark: SparkSession, base_dir: str, prefix: str = "") -> DataFrame:
    """Captured messages whose first frame starts with ``prefix``, as tagged lines."""
    caps = read_table(spark, base_dir, "frame_captures")
    kept, ns, sn, log = frame_lines(F.col("frames"), prefix)
    return caps.where(kept).select("capture_id", ns.alias("namespace"), sn.alias("servername"), log.alias("log"))


def file_lines(spark: SparkSession, base_dir: str, namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN) -> DataFrame:
    """Landed file lines as tagged lines of one tenant, one trailing CR removed."""
    files = read_table(spark, base_dir, "access_files")
    return files.select(
        "path", "line_no", F.lit(namespace).alias("namespace"), F.lit(servername).alias("servername"),
        strip_line_end(F.col("line")).alias("log"),
    )


def merged_lines(spark: SparkSession, base_dir: str, prefix: str = "", namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN) -> DataFrame:
    """Tagged lines of every collector, duplicates kept, with source, ref and envelope value."""
    shipper = route_to_tenant(spark, base_dir).select(
        F.lit("shipper").alias("source"),
        F.concat_ws(":", "topic", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("ref"),
        *TAGGED,
    )
    forms = pushed_form_lines(spark, base_dir).select(F.lit("form").alias("source"), F.col("form_id").cast("string").alias("ref"), *TAGGED)
    frames = ingest_frame_captures(spark, base_dir, prefix).select(
        F.lit("frame").alias("source"), F.col("capture_id").cast("string").alias("ref"), *TAGGED
    )
    files = file_lines(spark, base_dir, namespace, servername).select(
        F.lit("file").alias("source"), F.concat_ws(":", "path", F.col("line_no").cast("string")).alias("ref"), *TAGGED
    )
    merged = shipper.unionByName(forms).unionByName(frames).unionByName(files)
    return merged.withColumn("value", encode_envelope(F.col("namespace"), F.col("servername"), F.col("log")))


def publish(envelopes: DataFrame, destination: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Publish envelope values to the unified topic.

    ``fmt="kafka"`` with ``kafka.bootstrap.servers`` and ``topic`` options
    writes to a broker (no key; the write does not wait per record); the
    default writes a Parquet folder with the same ``value`` column.
    """
    writer = envelopes.select("value").write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(destination)


def merge_collected_sources(
    spark: SparkSession, base_dir: str, prefix: str = "", namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN,
    out_dir: str | None = None,
) -> DataFrame:
    """Union of every collector's tagged lines, published as envelopes to the unified topic."""
    run = out_dir or new_run_dir(spark, "merge_collected_sources")
    staged = stage(merged_lines(spark, base_dir, prefix, namespace, servername), os.path.join(run, "_staged"))
    publish(staged, os.path.join(run, "unified_topic"))
    return staged


def collected_to_parsed_log(spark: SparkSession, base_dir: str, prefix: str = "", namespace: str = DEFAULT_NS, servername: str = DEFAULT_SN) -> DataFrame:
    """Every collector's lines as envelopes, validated and parsed, tenant re-read from the envelope."""
    merged = merged_lines(spark, base_dir, prefix, namespace, servername).select("source", "ref", "value")
    return accepted(with_parse(merged)).select("source", "ref", *PARSED_COLUMNS)


# -- the same results in SQL (DuckDB dialect), for tests --------------------

# Routes of the latest route file version; the highest line wins per key.
LOAD_ROUTES_SQL = """
WITH current_lines AS (
  SELECT * FROM route_lines WHERE loaded_at = (SELECT max(loaded_at) FROM route_lines)
), parts AS (
  SELECT line_no,
         string_split(regexp_replace(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), ':+$', ''), ':') AS p
  FROM current_lines
)
SELECT p[1] AS topic, p[2] AS file_key, arg_max(p[3], line_no) AS target, CAST(max(line_no) AS INT) AS line_no
FROM parts WHERE len(p) = 3 GROUP BY 1, 2
"""
