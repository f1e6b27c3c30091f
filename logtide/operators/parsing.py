"""Validating, parsing, splitting and encoding envelope lines.

Each function is ``DataFrame -> DataFrame`` and works the same on a batch or a
streaming frame. The pattern's replacement is computed once per line in its own
projection, and the parse behind a generator (``inline``), which keeps Catalyst
from copying the regex into pushed-down filters or into each field, so every
line is matched once whatever the caller filters on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.access_line import joined_groups, line_groups, parse_groups
from logtide.schemas import LOG_FIELD_NAMES

PARSED_COLUMNS = LOG_FIELD_NAMES + ["create_time"]


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return (a CRLF line end), nothing else."""
    return F.regexp_replace(line, "\r\\z", "")


def encode_envelope(namespace: Column, servername: Column, log: Column) -> Column:
    """Envelope text: namespace, space, servername, space, the line as is."""
    return F.concat(namespace, F.lit(" "), servername, F.lit(" "), log)


def with_parse(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Append the parsed fields, ``create_time`` and ``reason`` to every row.

    ``reason`` is NULL for a valid line and names the first failed check
    otherwise; the fields of a rejected line are not meaningful.
    """
    keep = [F.col(c) for c in df.columns]
    joined = df.select(*keep, joined_groups(F.col(value_col)).alias("_j"))
    groups = line_groups(F.col(value_col), F.col("_j"))
    grouped = joined.select(*keep, F.inline(F.array(F.struct(groups.alias("_g")))))
    typed = grouped.select(*keep, F.inline(F.array(F.struct(parse_groups(F.col("_g")).alias("_p")))))
    return typed.select(*keep, *[F.col(f"_p.{c}").alias(c) for c in PARSED_COLUMNS + ["reason"]])


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`with_parse` whose line is valid, without ``reason``."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`with_parse` whose line is invalid."""
    return parsed.where(F.col("reason").isNotNull())


def split_envelope(value: Column) -> tuple[Column, Column, Column]:
    """Tenant and verbatim line of an envelope: text before the first space,
    between the first and second space, and everything after the second."""
    parts = F.split(value, " ", 3)
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
