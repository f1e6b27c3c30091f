"""Active visitors of any range of days, from small stored summaries.

A summary is a HyperLogLog sketch of one tenant's client addresses on one day:
some kilobytes, however many visitors there were. Sketches can be united, so a
visitor who came on several days counts once, and rows that arrive later only
add a sketch to their own day. The log itself is read once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.timelabels import utc_date
from logtide.schemas import TENANT
from logtide.session import new_run_dir
from logtide.sources.slices import DAY_COL, append_slice, current_slices, read_slices
from logtide.sources.tables import read_table

#: Size of a sketch: 2**SKETCH_SIZE registers give a typical error of 0.8%.
SKETCH_SIZE = 14
SPANS = (1, 7, 30)
SUMMARY = T.StructType([T.StructField(name, T.StringType()) for name in TENANT] + [T.StructField("visitors", T.BinaryType())])


def add_visitors(logs: DataFrame, summaries: str, load: str | None = None) -> None:
    """Add the visitors in ``logs`` to the summaries of their days; repeating a ``load`` by name adds nothing."""
    day = utc_date(F.col("create_time")).alias(DAY_COL)
    sketches = logs.groupBy(*TENANT, day).agg(F.hll_sketch_agg("remoteaddr", SKETCH_SIZE).alias("visitors"))
    append_slice(sketches, summaries, f"load-{load or uuid.uuid4().hex}", 0, F.col(DAY_COL), order_by=TENANT)


def visitors_in_ranges(spark: SparkSession, summaries: str, spans: Sequence[int] = SPANS) -> DataFrame:
    """Estimated visitors of each tenant in the ``spans`` days up to each day on which it had any."""
    stored = read_slices(spark, summaries, SUMMARY, current_slices(spark, summaries))
    active = stored.select(*TENANT, F.col(DAY_COL).alias("end")).distinct()
    counted = stored.select(*TENANT, DAY_COL, "visitors", F.explode(F.array(*[F.lit(int(s)) for s in spans])).alias("days"))
    ends = F.explode(F.sequence(F.col(DAY_COL), F.date_add(DAY_COL, F.col("days") - 1))).alias("end")
    return (
        counted.select(*TENANT, "days", "visitors", ends)
        .join(active, [*TENANT, "end"], "left_semi")
        .groupBy(*TENANT, F.col("end").cast("string").alias("create_time"), "days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("uv_estimate"))
    )


def active_visitors(spark: SparkSession, base_dir: str, spans: Sequence[int] = SPANS, out_dir: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active visitors of every tenant: summarise the stored log, then answer from the summaries."""
    if any(s < 1 for s in spans):
        raise ValueError(f"spans are numbers of days >= 1, got {spans}")
    summaries = os.path.join(out_dir or new_run_dir(spark, "active_visitors"), "visitor_summaries")
    add_visitors(read_table(spark, base_dir, "nginx_base_log"), summaries)
    return visitors_in_ranges(spark, summaries, spans)
