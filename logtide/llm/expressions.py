"""Helpers for column expressions and samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row.

    A column that a lambda refers to may otherwise be computed again for every
    element, as the optimizer merges projections into the lambda.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lowest_hashes(rows: DataFrame, key: str, count: int, *others: str) -> DataFrame:
    """``count`` rows of ``rows``, the same ones in every run: those whose ``key`` has the lowest hashes.

    A first cut by hash lets little more than that many rows leave their tasks.
    """
    total = rows.count()
    wanted = 2 * count + 1000
    if wanted < total:
        rows = rows.filter(F.xxhash64(key) < (wanted << 64) // total - (1 << 63))
    return rows.orderBy(F.xxhash64(key), key, *others).limit(count)
