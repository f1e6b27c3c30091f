"""Record identity: removing redeliveries and duplicates, last-write-wins compaction.

All three are hash aggregations keyed by what identifies a record, so Spark
combines copies map-side before the shuffle and a hot key is collapsed in each
task instead of being funnelled whole into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identity of a broker record on the unified topic.
ENVELOPE_KEY = ["kafka_partition", "kafka_offset"]
# Identity of a shipper record on a source topic.
SHIPPER_KEY = ["topic", "kafka_partition", "kafka_offset"]


def record_name(*key: str) -> Column:
    """``record``: a record's key as one text, which tells it from others with the same fields."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in key]).alias("record")


def distinct_records(df: DataFrame, key: Sequence[str], copies_identical: bool = True) -> DataFrame:
    """One row per record key.

    When copies sharing a key are identical in every column (a redelivery),
    dropping exact duplicates gives the same rows and plans as a hash
    aggregate; otherwise any one row per key is kept.
    """
    return df.distinct() if copies_identical else df.dropDuplicates(list(key))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows (every column equal, NULL equal to NULL)."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each ``key``, the row that is greatest by ``order``.

    ``order`` lists the tie-break columns from most to least significant; the
    remaining columns break any leftover tie, so identical rows come out once.
    Implemented as ``max(struct(order..., row...))`` per key: a hash aggregate
    with a map-side partial step, no sort and no window buffer per key.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    order_cols = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c) for c in rest]).alias("_best")
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) for c in key], *[F.col(f"_best.{c}").alias(c) for c in rest]).select(
        *df.columns
    )
