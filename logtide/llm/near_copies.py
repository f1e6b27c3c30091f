"""Near-duplicate documents: SimHash fingerprints linked through Golay-code keys.

A 64-bit fingerprint is cut into segments A and B of 23 bits and C of 18. The
binary Golay code maps every 23-bit word to the one codeword within three bits;
two words at most two bits apart always share a codeword within four bits of
both. A segment therefore gets one or six codeword indices as keys that survive
two flipped bits. With at most three flipped bits in all, either

* one segment is untouched and another has at most two flips: they meet under
  the exact bits of the one and a codeword index of the other, or
* every segment has one flip: they meet under the untouched half of each.

Fingerprints that share a key are compared bit by bit, so every link within the
distance is found and no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logtide.llm.components import components
from logtide.llm.storage import documents, staged

SHINGLE_WORDS = 3
#: The most differing bits of linked fingerprints; the keys are made for this distance.
MAX_BITS = 3
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
#: Fingerprints of one key that are compared in one piece; more are compared block against block.
BLOCK = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    Words are split at ASCII white space with A-Z in lower case. A text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@cache
def _codeword_index() -> np.ndarray:
    """For each 23-bit word, the index of the Golay codeword within three bits of it."""
    words = np.zeros(4096, np.int32)
    for bit in range(12):
        words ^= np.where(np.arange(4096) >> bit & 1, GOLAY_GENERATOR << bit, 0).astype(np.int32)
    flips = 1 << np.arange(23, dtype=np.int32)
    one = flips
    two = np.array([a | b for i, a in enumerate(flips) for b in flips[:i]], np.int32)
    three = np.unique([a | b for a in two for b in flips if not a & b]).astype(np.int32)
    index = np.empty(1 << 23, np.int16)
    for errors in np.concatenate([[0], one, two, three]).astype(np.int32):
        index[words ^ errors] = np.arange(4096)
    return index


def codeword_keys(segment: np.ndarray) -> np.ndarray:
    """The codeword indices within four bits of each 23-bit word, in 24 columns; -1 where a column repeats one."""
    near = segment[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    keys = np.sort(_codeword_index()[near], axis=1).astype(np.int64)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return keys


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each fingerprint and key; the key's top bits say which parts of the fingerprint it holds."""
    for batch in batches:
        for start in range(0, len(batch), 4096):
            prints = batch["fingerprint"].to_numpy()[start : start + 4096]
            low23 = (1 << 23) - 1
            a, b, c = prints & low23, prints >> 23 & low23, prints >> 46 & ((1 << 18) - 1)
            near_a, near_b = codeword_keys(a), codeword_keys(b)
            for kind, (exact, near) in enumerate([(c, near_a), (c, near_b), (a, near_b), (b, near_a)]):
                row, column = np.nonzero(near >= 0)
                yield _key_batch(kind, exact[row] << 12 | near[row, column], prints[row])
            halves = [(a & 2047, a >> 11), (b & 2047, b >> 11), (c & 511, c >> 9)]
            for kind, choice in enumerate(product((0, 1), repeat=3), start=4):
                x, y, z = (half[i] for half, i in zip(halves, choice))
                yield _key_batch(kind, x << 24 | y << 12 | z, prints)


def _key_batch(kind: int, key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"key": np.int64(kind) << 40 | key, "fingerprint": prints})


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``key, blocks`` that connect what is connected; needs rows sorted by both."""
    rest = None
    for batch in batches:
        rows = np.stack([batch[c].to_numpy() for c in ("key", "blocks", "fingerprint")])
        rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
        last = np.nonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[0]
        cut = last[-1] + 1 if len(last) else 0  # the last run may go on in the next batch
        yield _compare(rows[:, :cut])
        rest = rows[:, cut:]
    if rest is not None:
        yield _compare(rest)


def _compare(rows: np.ndarray) -> pa.RecordBatch:
    prints, group = rows[2], np.arange(rows.shape[1])
    at, ends = np.arange(rows.shape[1] - 1), [[], []]
    for lag in range(1, rows.shape[1]):
        at = at[at + lag < rows.shape[1]]
        at = at[(rows[:2, at] == rows[:2, at + lag]).all(axis=0)]
        if not len(at):
            break
        close = at[np.bitwise_count(prints[at].view(np.uint64) ^ prints[at + lag].view(np.uint64)) <= MAX_BITS]
        for i in close[group[close] != group[close + lag]]:
            if group[i] != group[i + lag]:
                ends[0].append(prints[i])
                ends[1].append(prints[i + lag])
                group[group == group[i + lag]] = group[i]
    return pa.record_batch({"a": pa.array(ends[0], pa.int64()), "b": pa.array(ends[1], pa.int64())})


def _linked(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` at most ``MAX_BITS`` apart that join each cluster of the distinct ``fingerprint`` values."""
    keys = prints.mapInArrow(_keys, "key long, fingerprint long")
    shared = keys.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n"), F.count(F.lit(1)).alias("prints"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("n"))
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other")
    several = shared.filter("prints > 1").drop("prints").hint("merge")  # Spark takes it for as small as the fingerprints and would broadcast it
    met = keys.join(several, "key").select("key", "fingerprint", "n", own.alias("own"), other)
    blocks = F.least("own", "other") * F.col("n") + F.greatest("own", "other")
    runs = met.select("key", blocks.alias("blocks"), "fingerprint").repartition("key", "blocks")
    return runs.sortWithinPartitions("key", "blocks").mapInArrow(_links, "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The near-copy group of every row: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most three bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, null if no
    document of the group has an id. Texts without words (null, empty, white
    space) have fingerprint zero and are linked like others.
    """

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in text], dtype="int64")

    rows = staged(docs.select("doc_id", simhash("text").alias("fingerprint")), "near_copies")
    prints = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "near_copies")
    groups = components(_linked(prints.select("fingerprint"))).withColumnsRenamed({"node": "fingerprint", "component": "cluster"})
    members = prints.join(groups, "fingerprint", "left").withColumn("cluster", F.coalesce("cluster", "fingerprint"))
    ids = members.groupBy("cluster").agg(F.min("first_id").alias("component_id"))
    found = members.join(ids, "cluster").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the document of the smallest id of each near-copy group; rows without an id stay."""
    dropped = near_copies(docs, shingle_words).filter("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups among all documents."""
    return near_copies(documents(spark, base_dir))
