"""Exact de-duplication: a Bloom filter picks the rows that may repeat, and only those shuffle.

The first pass hashes every text and marks the hash's positions in a bit table;
positions marked at least twice form the filter. The second pass tests each
hash against it: a text with a position marked once is unique and passes
straight through, the rest are grouped by their full hash. The filter only
saves work. Where it is too small for the corpus more rows take part in the
grouping, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.storage import documents, staged

#: Bits of the filter for each row, and the most bits it may have (32 MB), as each task holds it.
BITS_PER_ROW = 16
MAX_BITS = 1 << 28
#: Positions that a hash marks.
PROBES = 3
#: Bits that one task merges at a time.
SEGMENT = 1 << 16


def text_sha256(text: Column) -> Column:
    """SHA-256 (hex) of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter positions of each 64-bit hash, one column for each probe."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) % np.uint64(bits) for i in range(PROBES)], axis=1)


def repeated_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """Packed bit table of the positions that two or more rows of ``hashes`` (one column ``h``) mark."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, times = np.unique(_positions(batch["h"].to_numpy(), bits), return_counts=True)
            at = np.repeat(at, np.minimum(times, 2))  # two marks say as much as a thousand
            segment, first = np.unique(at // SEGMENT, return_index=True)
            parts = np.split((at % SEGMENT).astype(np.uint16), first[1:])
            if len(at):
                yield pa.record_batch({"segment": segment.astype(np.int64), "marks": [p.tobytes() for p in parts]})

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        marks = np.frombuffer(b"".join(parts["marks"]), np.uint16)
        twice = np.bincount(marks, minlength=SEGMENT) > 1
        return pd.DataFrame({"segment": [key[0]], "bits": [np.packbits(twice).tobytes()]})

    merged = (
        hashes.mapInArrow(mark, "segment long, marks binary")
        .groupBy("segment").applyInPandas(merge, "segment long, bits binary")
    )
    table = np.zeros(bits // 8, np.uint8)
    for segment, packed in merged.collect():  # at most MAX_BITS in all
        table[segment * SEGMENT // 8 : (segment + 1) * SEGMENT // 8] = np.frombuffer(packed, np.uint8)
    return table


def may_repeat(spark: SparkSession, sha256: DataFrame):
    """A test column function for hashes like those of ``sha256`` (one column): false only where a hash is unique."""
    bits = SEGMENT
    while bits < min(MAX_BITS, BITS_PER_ROW * sha256.count()):
        bits *= 2
    table = spark.sparkContext.broadcast(repeated_filter(sha256.select(F.xxhash64(sha256.columns[0]).alias("h")), bits))

    @F.pandas_udf("boolean")
    def test(h: pd.Series) -> pd.Series:
        at = _positions(h.to_numpy(), bits)
        return pd.Series((table.value[at >> np.uint64(3)] >> (np.uint64(7) - at % np.uint64(8)) & 1).all(axis=1))

    return lambda column: test(F.xxhash64(column))


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which document stays for each text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after white space is folded; a null text
    counts as empty. The smallest ``doc_id`` stays. Rows that repeat both id
    and text share one decision; a group without any id has a null ``keep_id``
    and is kept.
    """
    hashes = staged(docs.select("doc_id", text_sha256(F.col("text")).alias("text_sha256")), "exact_copies")
    test = may_repeat(docs.sparkSession, hashes.select("text_sha256"))
    tested = hashes.withColumn("suspect", test(F.col("text_sha256")))
    suspects = tested.filter("suspect").drop("suspect")
    groups = suspects.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = staged(groups, "exact_copies")  # written first, so that the join can split a text with very many copies
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    passed = tested.filter(~F.col("suspect")).withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return passed.select(columns).unionByName(suspects.join(groups, "text_sha256").select(columns))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one whole row for each distinct text, that of the smallest ``doc_id`` (rows without an id last)."""
    keyed = docs.select(F.struct("*").alias("row"), text_sha256(F.col("text")).alias("sha256"))
    test = may_repeat(docs.sparkSession, staged(keyed.select("sha256"), "exact_copies"))
    tested = keyed.withColumn("suspect", test(F.col("sha256")))
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"))
    firsts = tested.filter("suspect").groupBy("sha256").agg(F.min_by("row", order).alias("row"))
    return tested.filter(~F.col("suspect")).select("row.*").unionByName(firsts.select("row.*"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(documents(spark, base_dir))
