"""Traffic jobs over the stored parsed log: visits, peak request rates, slow paths, next pages, forecasts and totals.

Exact duplicate rows, left by retried writes, count once everywhere.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.timelabels import utc_label, window_start_seconds
from logtide.operators.joins import checked_broadcast
from logtide.operators.reports import latency_measures, utc_instant
from logtide.plans.maintenance import compact_status_rows
from logtide.plans.reports import DEFAULT_END, DEFAULT_START
from logtide.session import new_run_dir
from logtide.sources.tables import read_log, read_table, stage
from logtide.streaming.windows import WINDOW_SECONDS

TENANT = ["namespace", "servername"]
CLIENT = [*TENANT, "remoteaddr"]


def _client_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests of each client address at each instant."""
    rows = read_log(spark, base_dir).distinct()
    return rows.groupBy(*CLIENT, "create_time").agg(F.count(F.lit(1)).alias("hits"))


def visitor_sessions(spark: SparkSession, base_dir: str, gap: int = 1800) -> DataFrame:
    """Visits of each client address: requests no more than ``gap`` seconds apart, with start, end and count."""
    in_order = Window.partitionBy(*CLIENT).orderBy("create_time")
    idle = F.unix_micros("create_time") - F.unix_micros(F.lag("create_time").over(in_order))
    begun = _client_hits(spark, base_dir).withColumn("begins", F.coalesce(idle > gap * 1_000_000, F.lit(True)).cast("int"))
    return (
        begun.withColumn("visit", F.sum("begins").over(in_order))
        .groupBy(*CLIENT, "visit")
        .agg(F.min("create_time").alias("session_start"), F.max("create_time").alias("session_end"), F.sum("hits").alias("num"))
        .drop("visit")
    )


def client_peak_rates(spark: SparkSession, base_dir: str, span: int = 60) -> DataFrame:
    """The most requests of each client address within any ``span`` seconds, the first time it happened, and its total."""
    ahead = Window.partitionBy(*CLIENT).orderBy(F.unix_micros("create_time")).rangeBetween(0, span * 1_000_000 - 1)
    rates = _client_hits(spark, base_dir).withColumn("rate", F.sum("hits").over(ahead))
    peak = F.max(F.struct("rate", (-F.unix_micros("create_time")).alias("back"))).alias("peak")
    return rates.groupBy(*CLIENT).agg(peak, F.sum("hits").alias("num")).select(
        *CLIENT, F.col("peak.rate").alias("peak_num"), F.timestamp_micros(-F.col("peak.back")).alias("peak_start"), "num"
    )


def url_path(request: Column) -> Column:
    """The request's target without its query string; a request that isn't method, target and protocol stands for itself."""
    target = F.regexp_extract(request, r"\A[^ ]+ ([^ ?]*)[^ ]* [^ ]+\z", 1)
    return F.when(request.rlike(r"\A[^ ]+ [^ ]+ [^ ]+\z"), target).otherwise(request)


def path_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and exact median, 95th and 99th percentile response times of each tenant's URL paths.

    A percentile is the value at that rank, never one between two values.
    """
    rows = read_log(spark, base_dir).distinct().withColumn("path", url_path(F.col("request")))
    keys = [*TENANT, "path"]
    times = rows.groupBy(*keys, F.col("upstreamresponsetime").alias("latency")).agg(F.count(F.lit(1)).alias("n"))
    timed = F.when(F.col("latency").isNotNull(), F.col("n")).otherwise(0)
    upto = Window.partitionBy(*keys).orderBy(F.col("latency").asc_nulls_first())
    ranked = times.withColumns({"rank": F.sum(timed).over(upto), "timed": F.sum(timed).over(Window.partitionBy(*keys))})
    at = lambda p: F.min(F.when(100 * F.col("rank") >= p * F.col("timed"), F.col("latency"))).alias(f"p{p}")
    return ranked.groupBy(*keys).agg(F.sum("n").alias("num"), at(50), at(95), at(99))


def next_pages(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For every page or site that a tenant's visitors come from, the ``k`` pages that most of them open next.

    Only successful requests with a web referrer count, and neither images,
    fonts, scripts and styles nor a page that refers to itself.
    """
    link = F.col("httpreferer")
    address = F.regexp_extract(link, r"(?is)\Ahttps?://(.*)\z", 1)
    path = F.regexp_extract(address, r"\A[^/?#]*([^?#]*)", 1)
    rows = (
        read_log(spark, base_dir)
        .where((F.col("status") < 400) & link.rlike(r"(?i)\Ahttps?://"))
        .distinct()
        .select(
            *CLIENT, F.regexp_extract(address, r"\A[^/?#]*", 0).alias("from_host"), F.when(path == "", "/").otherwise(path).alias("from_path"),
            url_path(F.col("request")).alias("page"),
        )
        .where((F.col("page") != F.col("from_path")) & ~F.col("page").rlike(r"(?i)\.(js|css|png|jpg|gif|svg|ico|webp|woff2)\z"))
    )
    origin = [*TENANT, "from_host", "from_path"]
    # Each visitor's hits are added up first, so a page that everybody opens is not one group of all its requests.
    steps = rows.groupBy(*origin, "page", "remoteaddr").agg(F.count(F.lit(1)).alias("num"))
    counts = steps.groupBy(*origin, "page").agg(F.count(F.lit(1)).alias("visitors"), F.sum("num").alias("num"))
    best = Window.partitionBy(*origin).orderBy(F.desc("visitors"), F.desc("num"), "page")
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(*origin, "rank", "page", "visitors", "num")


def page_patterns(paths: DataFrame, limit: int, work_dir: str) -> DataFrame:
    """Distinct ``paths`` (tenant and ``path``) with their ``pattern``, found segment by segment.

    A segment that shows more than ``limit`` different texts after the same
    beginning is an id and becomes ``*``. Where no more than ``limit`` paths begin
    alike, none of their further segments can be, so most paths are done early.
    """
    open_paths = stage(paths.withColumns({"begun": F.array().cast("array<string>"), "rest": F.split("path", "/")}), work_dir)
    done = []
    while not open_paths.isEmpty():
        alike = [*TENANT, "begun"]
        first = F.get("rest", 0)
        # The first aggregation meets each text once, so the second counts few rows even for a busy beginning.
        texts = open_paths.groupBy(*alike, first.alias("text")).agg(F.count(F.lit(1)).alias("paths"))
        groups = texts.groupBy(*alike).agg(F.sum("paths").alias("paths"), F.count("text").alias("texts"))
        busy = stage(groups.where(F.col("paths") > limit).select(*alike, (F.col("texts") > limit).alias("ids")), work_dir)
        few = checked_broadcast(busy)
        whole = F.array_join(F.concat("begun", "rest"), "/")
        done.append(open_paths.join(few, alike, "left_anti").select(*TENANT, "path", whole.alias("pattern")))
        moved = open_paths.join(few, alike)
        ended = F.size("rest") == 0
        done.append(moved.where(ended).select(*TENANT, "path", F.array_join("begun", "/").alias("pattern")))
        segment = F.when(F.col("ids"), "*").otherwise(first)
        step = moved.where(~ended).select(
            *TENANT, "path", F.concat("begun", F.array(segment)).alias("begun"), F.slice("rest", F.lit(2), F.size("rest")).alias("rest")
        )
        open_paths = stage(step, work_dir)
    return reduce(DataFrame.unionByName, done) if done else paths.withColumn("pattern", F.col("path"))


def page_groups(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    """Hits and mean response time per kind of page: URL paths that differ only in ids count together."""
    latency = F.col("upstreamresponsetime")
    rows = read_log(spark, base_dir).distinct().withColumn("path", url_path(F.col("request")))
    work_dir = new_run_dir(spark, "page_groups")
    paths = stage(
        rows.groupBy(*TENANT, "path").agg(F.count(F.lit(1)).alias("num"), F.sum(latency).alias("total"), F.count(latency).alias("timed")),
        work_dir,
    )
    patterns = page_patterns(paths.select(*TENANT, "path"), limit, work_dir)
    return paths.join(patterns, [*TENANT, "path"]).groupBy(*TENANT, "pattern").agg(
        F.sum("num").alias("num"), F.count(F.lit(1)).alias("path_num"), F.try_divide(F.sum("total"), F.sum("timed")).alias("avg_time")
    )


def combined_status_totals(spark: SparkSession, base_dir: str, cut: str = "2026-03-10 00:00:00") -> DataFrame:
    """Requests per tenant and status: stored ones that came in before ``cut`` plus the live windows since then.

    ``cut`` is a UTC instant on a window's bound. Both sides go by arrival, so a
    late request is in one of them only.
    """
    if utc_instant(cut).timestamp() % WINDOW_SECONDS:
        raise ValueError(f"the cut must lie on a bound of {WINDOW_SECONDS}-second windows, got {cut}")
    key = [*TENANT, "status"]
    stored = read_log(spark, base_dir).where(F.col("update_time") < F.lit(utc_instant(cut))).distinct()
    live = compact_status_rows(read_table(spark, base_dir, "status_real_statics").where(F.col("start_time") >= f"{cut}.000"))
    none = F.lit(0).cast("long")
    sides = stored.groupBy(*key).agg(F.count(F.lit(1)).alias("stored_num")).withColumn("live_num", none).unionByName(
        live.groupBy(*key).agg(F.sum("num").alias("live_num")).withColumn("stored_num", none)
    )
    totals = sides.groupBy(*key).agg(F.sum("stored_num").alias("stored_num"), F.sum("live_num").alias("live_num"))
    return totals.withColumn("num", F.col("stored_num") + F.col("live_num"))


def forecast_hourly_hits(spark: SparkSession, base_dir: str, day: str = "2026-03-14", days: int = 14) -> DataFrame:
    """Expected requests of every tenant for each hour of the UTC date ``day``.

    The forecast is the mean of the same hour on the ``days`` days before, or as
    many as the tenant has been seen, with the busiest of them cut down to the
    second busiest: one flash sale changes nothing.
    """
    start = utc_instant(f"{day} 00:00:00")
    rows = read_log(spark, base_dir).where(F.col("create_time") < F.lit(start))
    age = F.ceil((F.lit(int(start.timestamp())) - F.unix_seconds(F.min("create_time"))) / 86400)
    tenants = rows.groupBy(*TENANT).agg(F.least(age, F.lit(days)).alias("seen"))
    recent = rows.where(F.col("create_time") >= F.lit(start - timedelta(days=days))).distinct()
    hits = recent.groupBy(*TENANT, utc_label(F.col("create_time"), "hour").alias("label")).agg(F.count(F.lit(1)).alias("hits"))
    hours = hits.groupBy(*TENANT, F.substring("label", 12, 2).alias("hour")).agg(
        F.sum("hits").alias("total"), F.sort_array(F.collect_list("hits"), asc=False).alias("busiest")
    )
    peak = F.when(F.col("seen") > 2, F.get("busiest", 0) - F.coalesce(F.get("busiest", 1), F.lit(0))).otherwise(0)
    each = tenants.withColumn("hour", F.explode(F.array(*[F.lit(f"{h:02}") for h in range(24)]))).join(hours, [*TENANT, "hour"], "left")
    forecast = F.coalesce((F.col("total") - peak) / F.col("seen"), F.lit(0.0))
    return each.select(*TENANT, F.concat(F.lit(f"{day} "), "hour").alias("create_time"), forecast.alias("forecast"))


def report_rows(spark: SparkSession, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Page views, unique visitors and latency of every tenant by day, hour, minute and in all, in one table."""
    when = F.col("create_time")
    rows = read_log(spark, base_dir).where((when > F.lit(utc_instant(start))) & (when <= F.lit(utc_instant(end))))
    count, total, longest, shortest = latency_measures()
    minute = F.timestamp_seconds(window_start_seconds(when, 60)).alias("create_time")
    # Requests are added up per minute and client first, so that few rows are copied for each grain.
    minutes = rows.distinct().groupBy(*CLIENT, minute).agg(count, total, longest, shortest)
    labels = [F.struct(F.lit(g).alias("grain"), utc_label(when, g).alias("label")) for g in ("day", "hour", "minute")]
    labels.append(F.struct(F.lit("total").alias("grain"), F.lit("data").alias("label")))
    each = minutes.select(*CLIENT, "totalnum", "totaltime", "maxtime", "mintime", F.inline(F.array(*labels)))
    return each.groupBy(*TENANT, "grain", F.col("label").alias("create_time")).agg(
        F.sum("totalnum").alias("pv"), F.count_distinct("remoteaddr").alias("uv"), F.sum("totaltime").alias("totaltime"),
        F.max("maxtime").alias("maxtime"), F.min("mintime").alias("mintime"),
    )
