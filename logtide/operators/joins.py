"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``small`` only when it is within ``limit`` rows and about
    ``byte_limit`` bytes of text; otherwise leave the join to a shuffle join."""
    text = [F.coalesce(F.length(F.col(f.name)), F.lit(0)) for f in small.schema.fields if f.dataType.simpleString() == "string"]
    size = sum(text, F.lit(0)) + F.lit(8 * len(small.columns))
    stats = small.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).collect()[0]
    fits = stats.n <= limit and (stats.bytes or 0) <= byte_limit
    return F.broadcast(small) if fits else small
