"""Token counts of the sections of documents.

A tokenizer merges across section borders, so counts of separately encoded
sections don't add up to the document's. Here each document is encoded once as a
whole, and each token is counted for the section in which it begins.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.storage import documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_encoding(rank_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the number of bytes that each id stands for."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, sizes


def tokens_by_section(sections: list[str], encoding: tiktoken.Encoding, sizes: np.ndarray) -> np.ndarray:
    """Tokens of the joined ``sections`` that begin in each of them."""
    lengths = sizes[encoding.encode_ordinary("".join(sections))]
    begins = np.cumsum(lengths) - lengths
    ends = np.cumsum([len(s.encode()) for s in sections])
    return np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(sections))


def section_tokens(docs: DataFrame, sections: Column, rank_file: str) -> DataFrame:
    """``doc_id, section, n_chars, n_tokens`` for each entry of the array column ``sections`` of every row.

    The sections in order make up the document. They are numbered from 0; null
    entries and a null array count as empty, and an empty section has no tokens.
    """

    @F.pandas_udf("array<long>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding, sizes = load_encoding(rank_file)
        for rows in batches:
            yield pd.Series([tokens_by_section([s or "" for s in row], encoding, sizes) for row in rows], dtype=object)

    parts = docs.select("doc_id", F.coalesce(sections, F.array(F.lit(""))).alias("sections"))
    counted = parts.select(
        "doc_id", F.transform("sections", lambda s: F.coalesce(F.length(s), F.lit(0))).alias("chars"), count("sections").alias("tokens")
    )
    each = counted.select("doc_id", F.posexplode(F.arrays_zip("chars", "tokens")).alias("section", "part"))
    return each.select("doc_id", "section", F.col("part.chars").alias("n_chars"), F.col("part.tokens").alias("n_tokens"))


def document_section_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each line of every document; a line's break belongs to it."""
    lines = F.split("text", r"(?<=\n)(?=[\s\S])")
    return section_tokens(documents(spark, base_dir), lines, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
