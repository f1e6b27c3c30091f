"""Tables that many small writes append to, yet are read from few files.

A table holds a folder for each UTC day, and in it one slice for each write::

    <table>/dt=2026-03-07/slice=live.12.12/*.parquet

A slice's name tells its writer and the first and last of that writer's numbers
that it holds. A merge writes the rows of several slices again as one, say
``live.0.12``, and readers then pass over the ones it contains. So neither
appends nor merges ever change a file, and both can go on while others read.
What a merge replaced stays on disk until whoever runs the storage removes it
(:func:`replaced_slices` lists it).

Every slice appears under its name when it is complete, by renaming a hidden
folder. A write that is repeated finds the slices it had committed and keeps them.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_COL, SLICE_COL = "dt", "slice"
#: Slices of one writer and day beyond which the newest are merged while a stream runs.
MOST_SLICES = 16


class Slice(NamedTuple):
    day: str
    writer: str
    first: int
    last: int

    def path(self, table: str) -> str:
        return os.path.join(table, f"{DAY_COL}={self.day}", f"{SLICE_COL}={self.writer}.{self.first}.{self.last}")


def _found(spark: SparkSession, pattern: str) -> str:
    """The paths that match ``pattern``, as one text: a single call however many there are."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    path = hadoop.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return jvm.scala.runtime.ScalaRunTime.stringOf(hadoop.FileUtil.stat2Paths(found)) if found else ""


def take_name(spark: SparkSession, attempt: str, target: str) -> None:
    """Give a complete hidden folder its final name, unless an earlier attempt has it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    final = hadoop.Path(target)
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(final):
        return
    files.mkdirs(final.getParent())
    if not files.rename(hadoop.Path(attempt), final):
        raise OSError(f"could not commit {target}")


def all_slices(spark: SparkSession, table: str, days: Iterable[date] | None = None) -> list[Slice]:
    """Every committed slice, of the given days or of all."""
    wanted = "*" if days is None else "{" + ",".join(sorted(d.isoformat() for d in days)) + "}"
    names = _found(spark, os.path.join(table, f"{DAY_COL}={wanted}", f"{SLICE_COL}=*"))
    parts = re.findall(rf"{DAY_COL}=([^/]+)/{SLICE_COL}=([^/,]+)\.(-?\d+)\.(-?\d+)(?=, |\))", names)
    return sorted(Slice(day, writer, int(first), int(last)) for day, writer, first, last in parts)


def current_slices(spark: SparkSession, table: str, days: Iterable[date] | None = None) -> list[Slice]:
    """The slices that hold each row once: those that no other one contains."""
    current: list[Slice] = []
    for one in sorted(all_slices(spark, table, days), key=lambda s: (s.day, s.writer, s.first, -s.last)):
        if not current or current[-1][:2] != one[:2] or one.last > current[-1].last:
            current.append(one)
    return current


def replaced_slices(spark: SparkSession, table: str) -> list[str]:
    """Folders that merges have replaced and nothing reads any more, once running jobs have ended."""
    current = set(current_slices(spark, table))
    return [one.path(table) for one in all_slices(spark, table) if one not in current]


def read_slices(spark: SparkSession, table: str, schema: T.StructType, slices: Sequence[Slice]) -> DataFrame:
    """The rows of ``slices`` with their day as ``dt``."""
    full = T.StructType([*schema.fields, T.StructField(DAY_COL, T.DateType()), T.StructField(SLICE_COL, T.StringType())])
    if not slices:  # a filter that never holds, so that the optimizer leaves out joins with these rows
        none = spark.range(0).where(F.lit(False))
        return none.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in full if f.name != SLICE_COL])
    rows = spark.read.schema(full).option("basePath", table).parquet(*[one.path(table) for one in slices])
    return rows.select(*schema.fieldNames(), DAY_COL)


def _write(df: DataFrame, table: str, name: Callable[[str], Slice], partition_by: Sequence[str], order_by: Sequence[str]) -> None:
    """Write ``df``, which has ``dt``, as one slice a day. Ranges of rows are dealt to tasks, so a large day takes several."""
    attempt = os.path.join(table, "_attempts", uuid.uuid4().hex)
    columns = list(dict.fromkeys([DAY_COL, *partition_by, *order_by]))
    rows = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    rows.write.partitionBy(DAY_COL, *partition_by).parquet(attempt)
    spark = df.sparkSession
    for day in sorted(set(re.findall(rf"{DAY_COL}=([^/,]+)(?=, |\))", _found(spark, os.path.join(attempt, f"{DAY_COL}=*"))))):
        take_name(spark, os.path.join(attempt, f"{DAY_COL}={day}"), name(day).path(table))


def append_slice(
    df: DataFrame, table: str, writer: str, number: int, day: Column, partition_by: Sequence[str] = (), order_by: Sequence[str] = ()
) -> None:
    """Append ``df`` as number ``number`` of ``writer``; repeating it with the same number changes nothing.

    ``day`` is the UTC date of a row and never null.
    """
    _write(df.withColumn(DAY_COL, day), table, lambda d: Slice(d, writer, number, number), partition_by, order_by)


def merge_slices(
    spark: SparkSession, table: str, schema: T.StructType, slices: Sequence[Slice], partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (), combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Write neighbouring ``slices`` of each day and writer again as one; ``combine`` may add up their rows."""
    groups: dict[str, dict[str, list[Slice]]] = defaultdict(lambda: defaultdict(list))
    for one in slices:
        groups[one.writer][one.day].append(one)
    for writer, days in groups.items():
        several = {day: own for day, own in days.items() if len(own) > 1}
        if several:
            merged = {day: Slice(day, writer, min(s.first for s in own), max(s.last for s in own)) for day, own in several.items()}
            rows = combine(read_slices(spark, table, schema, [s for own in several.values() for s in own]))
            _write(rows, table, merged.__getitem__, partition_by, order_by)


def slices_to_merge(slices: Sequence[Slice], most: int = MOST_SLICES) -> list[Slice]:
    """The newest slices of each day and writer that has more than ``most``, back to one twice as long as all after it.

    Old rows are thus written again only when as many new ones have come, and
    ``most`` is enough for any number of writes that a day can see.
    """
    groups = defaultdict(list)
    for one in sorted(slices):
        groups[one.day, one.writer].append(one)
    chosen = []
    for own in groups.values():
        if len(own) > most:
            start, newer = len(own), 0
            while start > 0 and own[start - 1].last - own[start - 1].first + 1 <= max(2 * newer, 1):
                start -= 1
                newer += own[start].last - own[start].first + 1
            chosen += own[min(start, len(own) - 2) :]
    return chosen


def replace_days(df: DataFrame, table: str, writer: str, day: Column, order_by: Sequence[str] = ()) -> None:
    """Make ``df`` the whole content of the days it has rows for; other days and running readers are not touched."""
    number = 1 + max((one.last for one in all_slices(df.sparkSession, table) if one.writer == writer), default=-1)
    _write(df.withColumn(DAY_COL, day), table, lambda d: Slice(d, writer, 0, number), (), order_by)
