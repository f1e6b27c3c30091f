"""Encoding and decoding with a byte-level BPE vocabulary, through the tiktoken library.

A byte-level vocabulary covers every byte, so decoding gives back exactly the
bytes that were encoded, white space and case included.

The library matches its split pattern over a whole text at once, which takes
much memory for a long one and fails inside a run of some million blanks. Long
texts are therefore cut first, only where one match of the pattern always ends
and another begins; the ids are those of the uncut text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding

from logtide.llm.storage import documents

#: What counts as one word before merging, as the rank file's vocabulary was made.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts up to this many characters are encoded uncut, longer ones in parts of about this length.
PART_CHARS = 1 << 16
#: Runs of white space that are encoded apart from the text around them.
LONG_RUN = 1 << 12
#: Texts whose ids leave a task together.
BATCH = 200

#: The characters that ``\s`` stands for in the split pattern.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_long_run = re.compile(f"[{WHITE}]{{{LONG_RUN},}}")
_word_end = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")


@cache
def load_encoding(path: str) -> Encoding:
    """The encoding of a rank file (a base64 piece and its rank on each line), once for each worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut ``text`` into parts of ``size`` characters or little more, where a word is followed by white space.

    No match of the split pattern has white space after another character, so
    none spans such a place. Without one, the part goes on to the next.
    """
    start = 0
    while len(text) - start > size and (cut := _word_end.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: Encoding, text: str) -> np.ndarray:
    """The ids of one text, without special tokens."""
    if len(text) <= PART_CHARS:
        return np.array(encoding.encode_ordinary(text), np.int32)
    parts, done = [], 0
    for run in _long_run.finditer(text):
        for part in safe_parts(text[done : run.start()]):
            parts.append(encoding.encode_ordinary(part))
        # The last blank of a run belongs to the word after it.
        done = run.end() if run.end() == len(text) else run.end() - 1
        parts.append(encoding._encode_single_piece(text[run.start() : done]))
    for part in safe_parts(text[done:]):
        parts.append(encoding.encode_ordinary(part))
    return np.concatenate([np.array(ids, np.int32) for ids in parts])


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``.

    ``ids`` is an array of integers and ``decoded`` the bytes they stand for. A
    null text counts as empty and gives no ids. Rows with a null or repeated
    ``doc_id`` are encoded like any other; further columns are left out.
    """
    schema = T.StructType([docs.schema["doc_id"]]).add("ids", T.ArrayType(T.IntegerType())).add("decoded", "binary")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for whole in batches:
            for first in range(0, len(whole), BATCH):
                batch = whole.slice(first, BATCH)
                ids = [encode_text(encoding, text or "") for text in batch["text"].to_pylist()]
                decoded = [encoding.decode_bytes(i.tolist()) for i in ids]
                columns = [batch["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())]
                yield pa.record_batch(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(convert, schema)


def document_byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and checksums of the ids and of the decoded bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_and_decode(documents(spark, base_dir), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
