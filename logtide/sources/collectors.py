"""Collectors: turning each inbound transport into tagged log lines.

A tagged line is ``namespace, servername, log``. Four transports feed it:

* landed log files, one row per line, with the tenant as a job parameter;
* log-shipper JSON on source topics, routed by the route file
  (:mod:`logtide.operators.routing`);
* HTTP push bodies (``application/x-www-form-urlencoded``, optionally gzip);
* multi-part socket messages captured as arrays of frames.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Form fields a push must carry, and the tagged-line column each one fills.
FORM_FIELDS = {"namespace": "namespace", "serviceName": "servername", "msg": "log"}

FORM_REASONS = ("bad_encoding", "missing_field")

# The percent-encoded replacement character, any hex case.
_ENCODED_REPLACEMENT = r"(?i)%EF%BF%BD"
_REPLACEMENT = "\ufffd"


@F.pandas_udf(T.BinaryType())
def gunzip(body: pd.Series) -> pd.Series:
    """Decompress gzip bodies; NULL for a body that does not decompress."""

    def one(b):
        if b is None:
            return None
        try:
            return gzip.decompress(b)
        except (OSError, EOFError, zlib.error):
            return None

    return body.map(one)


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.split(text, pattern)) - 1


def _decode(part: Column) -> Column:
    """Form-decode one name or value: '+' is a space, %XX are UTF-8 bytes."""
    return F.try_url_decode(part)


def form_fields(df: DataFrame) -> DataFrame:
    """Decode push bodies into ``namespace, servername, log`` and a ``reason``.

    ``reason`` is NULL for a usable form; ``bad_encoding`` when a gzip body
    does not decompress, an escape is invalid or the bytes are not UTF-8;
    ``missing_field`` when namespace, serviceName or msg is absent. For a
    repeated name the first occurrence counts; empty values stay empty.
    """
    gzipped = F.col("content_encoding").eqNullSafe("gzip")
    unpacked = gunzip(F.when(gzipped, F.col("body")))  # plain bodies stay out of Python
    forms = df.withColumn("_bytes", F.when(gzipped, unpacked).otherwise(F.col("body")))
    text = F.col("_bytes").cast("string")
    pairs = F.split(text, "&")
    names = F.transform(pairs, lambda p: _decode(F.substring_index(p, "=", 1)))
    raw_values = F.transform(
        pairs, lambda p: F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30)).otherwise(F.lit(""))
    )
    values = F.transform(raw_values, _decode)
    decoded = F.array_join(F.concat(names, values), "")
    # Malformed UTF-8 after %-decoding shows up as replacement characters beyond
    # those written literally or as %EF%BF%BD; an invalid escape decodes to NULL.
    undecodable = _count(decoded, _REPLACEMENT) > _count(text, _REPLACEMENT) + _count(text, _ENCODED_REPLACEMENT)
    bad = (
        F.col("_bytes").isNull()
        | ~F.is_valid_utf8(text)
        | text.rlike("%(?![0-9A-Fa-f]{2})")
        | F.exists(names, lambda n: n.isNull())
        | F.exists(values, lambda v: v.isNull())
        | undecodable
    )
    picked = {
        out: F.get(values, F.array_position(names, F.lit(name)).cast("int") - 1) for name, out in FORM_FIELDS.items()
    }
    present = [F.array_contains(names, F.lit(name)) for name in FORM_FIELDS]
    missing = ~(present[0] & present[1] & present[2])
    reason = F.when(bad, F.lit("bad_encoding")).when(missing, F.lit("missing_field"))
    return forms.select(
        *[F.col(c) for c in df.columns],
        *[F.when(reason.isNull(), col).alias(out) for out, col in picked.items()],
        reason.alias("reason"),
    )


def frame_lines(frames: Column, prefix: str) -> tuple[Column, Column, Column, Column]:
    """(kept, namespace, servername, log) of a captured message.

    Kept when it has at least two frames and the first frame's bytes start
    with the prefix's UTF-8 bytes. The log is frame 3 when present, else
    frame 2; bytes become text with invalid UTF-8 replaced.
    """
    first = F.get(frames, 0)
    pre = F.lit(prefix.encode("utf-8"))
    starts = F.substring(first, 1, len(prefix.encode("utf-8"))) == pre
    kept = (F.size(frames) >= 2) & starts

    def text(b: Column) -> Column:
        return F.make_valid_utf8(b.cast("string"))

    log = F.coalesce(F.get(frames, 2), F.get(frames, 1))
    return kept, text(first), text(F.get(frames, 1)), text(log)


def read_log_files(spark, path: str, namespace: str, servername: str, stream: bool = False) -> DataFrame:
    """Tagged lines of nginx log files under ``path`` (a file, folder or glob).

    One row per line, read once; the tenant is a parameter because the files
    carry none. One trailing carriage return is removed. With ``stream`` new
    files under ``path`` become new micro-batches.
    """
    reader = spark.readStream if stream else spark.read
    lines = reader.text(path)
    return lines.select(
        F.lit(namespace).alias("namespace"),
        F.lit(servername).alias("servername"),
        F.regexp_replace(F.col("value"), "\r\\z", "").alias("log"),
    )
