"""The access-log line layout, as Column expressions.

An envelope value is a tenant prefix plus one nginx line::

    NS SN ADDR - USER [TIME] "REQ" STATUS BYTES "REF" "AGENT" "XFF" REQLEN LAT UPSTREAM

The pattern below is anchored at both ends (``\\z``, so a trailing ``\\r`` is
not forgiven the way ``$`` would), uses literal dots in the address and never
lets a quoted field swallow a quote. A line that has the layout can still be
rejected for its numbers or its date; the first failing check is the reason:

* ``no_match``   - the layout does not fit;
* ``bad_number`` - status does not fit INT, bytes or request length are not
  digits fitting BIGINT, latency is neither ``-`` nor digits with an optional
  fraction;
* ``bad_time``   - TIME is not a real ``dd/MMM/yyyy:HH:mm:ss +hhmm`` date.

Extraction runs the pattern once per line (a ``regexp_replace`` to a
separator-joined string plus ``split``, which also tells whether the line
matched) instead of once per field plus once more to validate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.schemas import LOG_FIELD_NAMES

# The fourteen capture groups, in layout order (tenant prefix included).
LINE_PATTERN = (
    r"^(\S+) (\S+) ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) - (\S+) \[([^\]]*)\] "
    r'"([^"]*)" ([0-9]{3,}) ([0-9]+) "([^"]*)" "([^"]*)" "([^"]*)" (\S+) (\S+) (\S+)\z'
)

# Time layout of nginx's $time_local, 24-hour clock, English month names.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

REASONS = ("no_match", "bad_number", "bad_time")

# Joins the captured groups; lines that contain it take the per-group path.
_SEP = "\u0001"
_JOINED = _SEP.join(f"${i}" for i in range(1, 15))

_DIGITS = r"^[0-9]+$"
_LATENCY = r"^[0-9]+(\.[0-9]+)?$"


def joined_groups(value: Column) -> Column:
    """The fourteen captured texts joined by a separator; the line itself when
    the layout does not fit (an anchored replace either rewrites all of it or
    nothing)."""
    return F.regexp_replace(value, LINE_PATTERN, _JOINED)


def line_groups(value: Column, joined: Column | None = None) -> Column:
    """ARRAY of the fourteen captured texts, or NULL when the layout does not fit.

    ``joined`` is :func:`joined_groups` of ``value``, when already computed. A
    line without the separator matched exactly when its replacement has one,
    so the pattern runs once per line; the rare line that contains the
    separator itself is matched group by group instead.
    """
    joined = joined_groups(value) if joined is None else joined
    slow = F.array(*[F.regexp_extract(value, LINE_PATTERN, i) for i in range(1, 15)])
    return F.when(value.contains(_SEP), F.when(value.rlike(LINE_PATTERN), slow)).when(
        joined.contains(_SEP), F.split(joined, _SEP)
    )


def parse_groups(groups: Column) -> Column:
    """STRUCT of typed fields, ``create_time`` and ``reason`` from :func:`line_groups`.

    ``reason`` is NULL for an accepted line. Fields of a rejected line are
    whatever could be read and must not be used.
    """
    g = [F.get(groups, i) for i in range(14)]
    status = g[6].try_cast("int")
    bodysize = g[7].try_cast("bigint")
    reqlen = F.when(g[11].rlike(_DIGITS), g[11].try_cast("bigint"))
    lat_ok = (g[12] == F.lit("-")) | g[12].rlike(_LATENCY)
    latency = F.when(g[12] != F.lit("-"), g[12].try_cast("double"))
    created = F.try_to_timestamp(g[4], F.lit(TIME_FORMAT))
    reason = (
        F.when(groups.isNull(), F.lit("no_match"))
        .when(status.isNull() | bodysize.isNull() | reqlen.isNull() | ~lat_ok, F.lit("bad_number"))
        .when(created.isNull(), F.lit("bad_time"))
    )
    typed = {
        "status": status,
        "bodysize": bodysize,
        "requestlength": reqlen,
        "upstreamresponsetime": latency,
    }
    cols = [typed.get(name, g[i]).alias(name) for i, name in enumerate(LOG_FIELD_NAMES)]
    return F.struct(*cols, created.alias("create_time"), reason.alias("reason"))


def parse_line(value: Column) -> Column:
    """STRUCT of the fourteen typed fields, ``create_time`` and ``reason``."""
    return parse_groups(line_groups(value))
