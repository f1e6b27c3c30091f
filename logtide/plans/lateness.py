"""How late requests reach the log, to choose how long a live job waits for them.

A live job closes its windows when the newest event time it has seen lies far
enough ahead. A record is lost to it if it lies further behind that time than the
job waits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.timelabels import window_start_seconds
from logtide.operators.parsing import accepted
from logtide.plans.ingest import parsed_envelopes
from logtide.schemas import TENANT
from logtide.session import new_run_dir
from logtide.sources.tables import stage


def newest_before(moments: DataFrame) -> DataFrame:
    """``arrival_time, reached`` for distinct ``arrival_time, newest``: the greatest ``newest`` of all earlier arrivals.

    The maximum runs over the instants of a second, the seconds of an hour and
    the hours, so no task orders more than one of these.
    """
    hour, second = (window_start_seconds(F.col("arrival_time"), n).alias(name) for n, name in ((3600, "hour"), (1, "second")))
    seconds = moments.groupBy(hour, second).agg(F.max("newest").alias("newest"))
    hours = seconds.groupBy("hour").agg(F.max("newest").alias("newest"))

    def earlier(order: str, *within: str):
        return F.max("newest").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    by_instant = moments.select("arrival_time", hour, second, "newest").withColumn("in_second", earlier("arrival_time", "hour", "second"))
    by_second = seconds.select("hour", "second", earlier("second", "hour").alias("in_hour"))
    by_hour = hours.select("hour", earlier("hour").alias("before"))
    joined = by_instant.join(by_second, ["hour", "second"]).join(by_hour, "hour")
    return joined.select("arrival_time", F.greatest("in_second", "in_hour", "before").alias("reached"))


def watermark_delays(spark: SparkSession, base_dir: str, delay: int = 600) -> DataFrame:
    """Each tenant's requests, those lost by waiting ``delay`` seconds, and the delays that lose 1%, 0.1% and none.

    A request lags by the seconds that its event time lies behind the newest one
    of all requests that arrived before it.
    """
    work_dir = new_run_dir(spark, "watermark_delays")
    parsed = accepted(parsed_envelopes(spark, base_dir))
    records = stage(parsed.select(*TENANT, "arrival_time", F.unix_seconds("create_time").alias("event")), work_dir)
    moments = stage(records.groupBy("arrival_time").agg(F.max("event").alias("newest")), work_dir)
    # Written first, so that an instant at which very many records arrived can be split in the join.
    reached = stage(newest_before(moments), work_dir)
    lag = F.greatest(F.coalesce(F.col("reached") - F.col("event"), F.lit(0)), F.lit(0)).alias("lag")
    lags = records.join(reached, "arrival_time").groupBy(*TENANT, lag).agg(F.count(F.lit(1)).alias("n"))
    ranked = lags.withColumns({
        "upto": F.sum("n").over(Window.partitionBy(*TENANT).orderBy("lag")),
        "num": F.sum("n").over(Window.partitionBy(*TENANT)),
    })
    keeps = lambda share, of: F.min(F.when(F.col("upto") * of >= F.col("num") * share, F.col("lag")))
    return ranked.groupBy(*TENANT).agg(
        F.sum("n").alias("num"),
        F.sum(F.when(F.col("lag") > delay, F.col("n")).otherwise(0)).alias("lost"),
        keeps(99, 100).alias("delay_99"),
        keeps(999, 1000).alias("delay_999"),
        F.max("lag").alias("delay_all"),
    )
