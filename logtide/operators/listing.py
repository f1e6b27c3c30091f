"""Listings: the first rows of a tenant in a stored table's key order, and pages.

A listing is a top-k, not a sort: each task keeps a heap of the best rows and
only those reach the final merge, so a 10-row page of a tenant holding a third
of the table shuffles a few rows, not the tenant.

Listings count identical rows once (and, for keyed tables, copies of one
record once). Copies tie on the full sort order, so they sit next to each other:
a top-k of twice the rows needed holds enough distinct ones unless most of them
are copies. Only then are the tenant's rows de-duplicated before the top-k.

A page far down would still gather all rows before it. :func:`narrowed` finds
the range of time that holds it by counting, so only that range is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timelabels import window_start_seconds


#: Rows up to which a page is a plain top-k; for deeper ones its range of time is found first.
DEEP = 10_000
#: The place of rows without a time: after all others.
NEVER = -(1 << 40)


def check_page(start: int, size: int) -> None:
    if not isinstance(start, int) or not isinstance(size, int) or start < 1 or size < 1:
        raise ValueError(f"page bounds must be integers >= 1, got start={start!r}, size={size!r}")


def first_distinct(df: DataFrame, order: Sequence[Column], need: int, key: Sequence[str]) -> DataFrame:
    """Distinct rows of ``df`` by ``key`` that include the first ``need`` by ``order``, in which copies tie."""
    top = df.orderBy(*order).limit(2 * need)
    held = top.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*key)).alias("kinds")).first()
    enough = held["kinds"] >= need or held["rows"] < 2 * need
    return (top if enough else df).dropDuplicates(list(key))


def narrowed(df: DataFrame, time: str, start: int, size: int, key: Sequence[str], deep: int = DEEP) -> tuple[DataFrame, int]:
    """The rows of ``df`` among which rows ``start`` .. ``start + size - 1``, newest first, must be, and ``start`` among them.

    Distinct rows are counted per hour, then per second of the hours that matter,
    until few enough lie before the page. Only short hashes are shuffled for
    that, and the final range of time reaches the Parquet scan.
    """
    if start + size - 1 <= deep:
        return df, start
    last = start + size - 1
    for seconds in (3600, 1):
        span = F.coalesce(window_start_seconds(F.col(time), seconds), F.lit(NEVER))
        same = F.struct(F.xxhash64(*key), F.xxhash64(F.lit(1), *key))
        counts = df.groupBy(span.alias("span")).agg(F.count_distinct(same).alias("rows")).orderBy(F.desc("span")).collect()
        passed, chosen, before = 0, [], 0
        for bucket, rows in counts:
            if passed + rows >= start and passed < last:
                before = passed if not chosen else before
                chosen.append(bucket)
            passed += rows
        if not chosen:
            return df.limit(0), 1
        since, until = min(chosen), max(chosen) + seconds
        if since == NEVER:
            df = df.where(F.col(time).isNull() | (F.col(time) < F.timestamp_seconds(F.lit(until))))
        else:
            df = df.where((F.col(time) >= F.timestamp_seconds(F.lit(since))) & (F.col(time) < F.timestamp_seconds(F.lit(until))))
        start, last = start - before, last - before
        if last <= deep:
            break
    return df, start


def listing(
    df: DataFrame,
    order: Sequence[Column],
    columns: Sequence[str],
    start: int = 1,
    size: int = 10,
    key: Sequence[str] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Rows ``start`` .. ``start + size - 1`` of ``df`` by ``order`` (1-based), with ``row_no``.

    Rows equal on ``key`` (every column when None) count once; ``unique`` says
    that there are none. ``order`` must be a total order in which copies tie.
    """
    check_page(start, size)
    rows = df if unique else first_distinct(df, order, start + size - 1, key or df.columns)
    page = rows.orderBy(*order).offset(start - 1).limit(size)
    place = F.row_number().over(Window.orderBy(*order)) + F.lit(start - 1)
    return page.withColumn("row_no", place.cast("int")).select("row_no", *columns)


def ascending(first: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """``first`` then every other column in table order, ascending, NULL first."""
    rest = [c for c in columns if c not in first]
    return [F.col(c).asc_nulls_first() for c in list(first) + rest]


def descending(first: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """``first`` then every other column in table order, descending, NULL last."""
    rest = [c for c in columns if c not in first]
    return [F.col(c).desc_nulls_last() for c in list(first) + rest]


def json_array(page: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row, ``document``: the page's rows as a JSON array of objects in row order.

    NULL values are written as ``null``; an empty page gives ``[]``.
    """
    obj = F.struct(*[F.col(c) for c in columns])
    packed = page.agg(F.array_sort(F.collect_list(F.struct(F.col("row_no"), obj.alias("o")))).alias("rows"))
    items = F.transform(F.col("rows"), lambda r: r["o"])
    return packed.select(F.to_json(items, {"ignoreNullFields": "false"}).alias("document"))
