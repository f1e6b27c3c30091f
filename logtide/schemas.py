"""Declared schemas of every table the engine reads or writes.

Sources are always read with these schemas (no inference), so a stream and a
batch read of the same folder see the same columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The unified log topic: one broker record per published envelope line.
ENVELOPES = _struct(("kafka_partition", I), ("kafka_offset", L), ("arrival_time", TS), ("value", S))

# Log-shipper JSON records on the source topics.
SHIPPER_MESSAGES = _struct(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("arrival_time", TS), ("value", S)
)

# Every line of every version of the route file.
ROUTE_LINES = _struct(("line_id", L), ("loaded_at", TS), ("line_no", I), ("value", S))

# Landed nginx log files, one row per line; the tenant is a job parameter.
ACCESS_FILES = _struct(("path", S), ("line_no", L), ("line", S))

# HTTP push bodies as received.
PUSHED_FORMS = _struct(
    ("form_id", L), ("received_at", TS), ("content_encoding", S), ("body", T.BinaryType())
)

# Captured multi-part socket messages.
FRAME_CAPTURES = _struct(
    ("capture_id", L), ("captured_at", TS), ("frames", T.ArrayType(T.BinaryType(), True))
)

# The fourteen fields of an access-log line, in layout order.
LOG_FIELDS = _struct(
    ("namespace", S),
    ("servername", S),
    ("remoteaddr", S),
    ("remoteuser", S),
    ("timelocal", S),
    ("request", S),
    ("status", I),
    ("bodysize", L),
    ("httpreferer", S),
    ("httpuseragent", S),
    ("httpxforwardedfor", S),
    ("requestlength", L),
    ("upstreamresponsetime", D),
    ("upstreamaddr", S),
)

LOG_FIELD_NAMES = [f.name for f in LOG_FIELDS.fields]

# Stored parsed access log: the fourteen fields, event time and ingest time.
NGINX_BASE_LOG = T.StructType(LOG_FIELDS.fields + _struct(("create_time", TS), ("update_time", TS)).fields)

# As stored by live ingest and backfills: ``record`` names the broker record or file line that a row comes from, so
# requests with equal fields stay apart. It is NULL in logs from elsewhere, whose equal rows are copies.
STORED_LOG = T.StructType(NGINX_BASE_LOG.fields + _struct(("record", S)).fields)

# Raw archive of valid lines with their ingest time.
NGINX_LOG = _struct(("namespace", S), ("servername", S), ("create_time", TS), ("log", S))

# Stored 15-second status windows, one row per emission.
STATUS_REAL_STATICS = _struct(
    ("namespace", S), ("servername", S), ("status", I), ("start_time", S), ("end_time", S),
    ("num", L), ("create_time", TS),
)

# Stored 15-second request windows, one row per emission.
REQUEST_REAL_STATICS = _struct(
    ("namespace", S), ("servername", S), ("request", S), ("start_time", S), ("end_time", S),
    ("num", L), ("avg_time", D), ("create_time", TS),
)

# Batch hits per request line.
REQUEST_BATH_STATICS = _struct(
    ("namespace", S), ("servername", S), ("request", S), ("num", L), ("create_time", TS)
)

TABLES: dict[str, T.StructType] = {
    "envelopes": ENVELOPES,
    "shipper_messages": SHIPPER_MESSAGES,
    "route_lines": ROUTE_LINES,
    "access_files": ACCESS_FILES,
    "pushed_forms": PUSHED_FORMS,
    "frame_captures": FRAME_CAPTURES,
    "nginx_base_log": NGINX_BASE_LOG,
    "nginx_log": NGINX_LOG,
    "status_real_statics": STATUS_REAL_STATICS,
    "request_real_statics": REQUEST_REAL_STATICS,
    "request_bath_statics": REQUEST_BATH_STATICS,
}

# Columns a listing returns per stored table: everything but the two clocks.
LISTED_COLUMNS: dict[str, list[str]] = {
    "nginx_log": ["namespace", "servername", "log"],
    "nginx_base_log": LOG_FIELD_NAMES,
    "status_real_statics": ["namespace", "servername", "status", "start_time", "end_time", "num"],
    "request_real_statics": [
        "namespace", "servername", "request", "start_time", "end_time", "num", "avg_time",
    ],
    "request_bath_statics": ["namespace", "servername", "request", "num"],
}

# Partition layout of stored tables: tenant, then UTC date of create_time.
TENANT = ["namespace", "servername"]
PARTITION_COLUMNS = [*TENANT, "dt"]
