"""Routing shipper messages to tenants through the route file.

A route line is ``topic:file_name:namespace servername``. The route file is a
small, hand-maintained configuration; it is broadcast to the join only after
its size is checked (:func:`logtide.operators.joins.checked_broadcast`) -
beyond the limit the join falls back to a shuffle join, which AQE can split on
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.json_flatten import with_flattened_json
from logtide.operators.joins import checked_broadcast

ROUTE_KEY = ["topic", "file_key"]

# A usable target: two non-empty tokens separated by one space.
TARGET_PATTERN = r"^[^ ]+ [^ ]+\z"

UNROUTED_REASONS = ("no_fields", "no_route", "bad_target")


def with_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``: the flattened JSON of ``value``."""
    return with_flattened_json(messages, "value", "fields")


def shipper_fields(with_map: DataFrame) -> DataFrame:
    """Add ``file_key`` (``file_name`` without hyphens) and ``log`` (``message``)."""
    fields = F.col("fields")
    return with_map.withColumn("file_key", F.replace(F.try_element_at(fields, F.lit("file_name")), F.lit("-"), F.lit(""))).withColumn(
        "log", F.try_element_at(fields, F.lit("message"))
    )


def has_fields() -> Column:
    return F.col("file_key").isNotNull() & F.col("log").isNotNull()


def route_line_parts(value: Column) -> Column:
    """Parts of a route line: white space trimmed at both ends, split on ':',
    empty trailing parts not counted."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+\z", "")
    return F.split(F.regexp_replace(trimmed, r":+\z", ""), ":")


def routes_from_lines(lines: DataFrame) -> DataFrame:
    """One route per (topic, file_key) from the lines of one file version.

    Lines of exactly three parts are routes; for a repeated key the highest
    line number wins, whatever its target looks like.
    """
    parts = route_line_parts(F.col("value"))
    routes = lines.where(F.size(parts) == 3).select(
        F.get(parts, 0).alias("topic"),
        F.get(parts, 1).alias("file_key"),
        F.get(parts, 2).alias("target"),
        F.col("line_no"),
        *[F.col(c) for c in lines.columns if c == "loaded_at"],
    )
    keys = [*ROUTE_KEY] + (["loaded_at"] if "loaded_at" in lines.columns else [])
    best = routes.groupBy(*keys).agg(F.max(F.struct("line_no", "target")).alias("_w"))
    return best.select(*keys, F.col("_w.target").alias("target"), F.col("_w.line_no").alias("line_no"))


def version_at(lines: DataFrame, at: Column | None = None) -> DataFrame:
    """Lines of the route file version current at ``at`` (default: the latest)."""
    versions = lines if at is None else lines.where(F.col("loaded_at") <= at)
    current = versions.select(F.max("loaded_at")).scalar()
    return lines.where(F.col("loaded_at") == current)


def split_target(target: Column) -> tuple[Column, Column, Column]:
    ok = target.rlike(TARGET_PATTERN)
    parts = F.split(target, " ")
    return ok, F.get(parts, 0), F.get(parts, 1)


def classify(messages: DataFrame, routes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Left-join extracted messages with routes and name each message's fate.

    Adds ``namespace``, ``servername`` and ``reason`` (NULL when routed, else
    ``no_fields``, ``no_route`` or ``bad_target``, the first that applies).
    """
    keys = keys or ROUTE_KEY
    joined = messages.join(checked_broadcast(routes.select(*keys, "target")), keys, "left")
    ok, ns, sn = split_target(F.col("target"))
    reason = (
        F.when(~has_fields(), F.lit("no_fields"))
        .when(F.col("target").isNull(), F.lit("no_route"))
        .when(~ok, F.lit("bad_target"))
    )
    return joined.withColumn("namespace", ns).withColumn("servername", sn).withColumn("reason", reason)
