"""Packing documents into training sequences without padding or mixing.

A document's tokens are cut into pieces whose lengths are powers of two: whole
sequences first, then the binary digits of the rest. Every piece is a sequence
of its own, so attention never reaches into another document, and pieces of one
length form a bucket from which batches are drawn.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.llm.storage import documents
from logtide.llm.word_bpe import REMEMBERED_ALONE, worker_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Texts whose pieces leave a task together.
BATCH = 500


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two that sum to ``tokens``, largest first, none over ``longest`` (a power of two)."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID, remembered: int = REMEMBERED_ALONE
) -> DataFrame:
    """The pieces of every row: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    ``ids`` are little-endian unsigned 32-bit integers; ``end_id`` closes each
    document, so a null or empty text gives one piece of length 1. Each file of
    the result is ordered by ``length``, its bucket. A worker remembers the ids
    of ``remembered`` words: fewer take less memory and more time.
    """
    schema = T.StructType([docs.schema["doc_id"]]).add("start", "long").add("length", "long").add("doc_tokens", "long").add("ids", "binary")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path, remembered)
        for whole in batches:
            for first in range(0, len(whole), BATCH):
                batch = whole.slice(first, BATCH)
                row, start, length, tokens, pieces = [], [], [], [], []
                for number, ids in enumerate(encoder(batch["text"].to_pylist())):
                    ids, at = ids + end, 0
                    for size in piece_lengths(len(ids) // 4, longest):
                        row.append(number)
                        start.append(at)
                        length.append(size)
                        tokens.append(len(ids) // 4)
                        pieces.append(ids[4 * at : 4 * (at + size)])
                        at += size
                doc_ids = batch["doc_id"].take(pa.array(row, pa.int64()))
                yield pa.record_batch([doc_ids, start, length, tokens, pa.array(pieces, pa.binary())], names=schema.names)

    pieces = docs.select("doc_id", "text").mapInArrow(pack, schema).sortWithinPartitions("length")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(documents(spark, base_dir), path)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
