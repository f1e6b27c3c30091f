"""Encoding and decoding with a word-based BPE vocabulary.

The vocabulary drops white space and never merges across it, so a text's ids
are those of its words in order. Spark counts the distinct words of the corpus;
each frequent one is encoded once and the table of words and ids is joined back
to the texts by position, as a lookup in every task. The table is bounded to fit
there: rarer words, which hardly repeat, are encoded where they stand.
"""

from __future__ import annotations

import os
import re
import struct
from codecs import charmap_decode
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from logtide.llm.storage import documents, staged

#: The most words in the table that each task holds.
TABLE_WORDS = 1 << 18
#: Further words that a task remembers while it runs, more where it has no table, and their greatest length in bytes.
REMEMBERED_WORDS = 1 << 17
REMEMBERED_ALONE = 1 << 19
LONGEST_REMEMBERED = 64
#: Texts that are encoded and decoded at a time.
TEXT_BATCH = 500

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = ".,;:!?"
#: Letters that normalisation only lower-cases, and a mark after them, which is always split off.
_plain_word = re.compile(f"([{LETTERS}]+)([{MARKS}]?)").fullmatch


def _byte_letters() -> str:
    """The letter by which the vocabulary writes each byte of UTF-8 text; a space stays one."""
    as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    written = [*map(chr, range(128)), *["\ufffe"] * 128]  # the last stands for no letter
    for code in range(0xC0, 0x100):
        for byte, letter in zip(chr(code).encode(), as_bytes(chr(code))[0][0]):
            written[byte] = letter
    return "".join(written)


BYTE_LETTERS = _byte_letters()


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, once for each worker; Spark already runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def load_merges(path: str) -> tuple[Tokenizer, np.ndarray]:
    """The bare merges of a tokenizer for words between spaces, and for each id whether its piece ends a word."""
    merges = Tokenizer(load_tokenizer(path).model)
    merges.pre_tokenizer = WhitespaceSplit()
    last = np.zeros(merges.get_vocab_size(), bool)
    last[[i for piece, i in merges.get_vocab().items() if piece.endswith(merges.model.end_of_word_suffix)]] = True
    return merges, last


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers, each distinct word once.

    The vocabulary lower-cases and separates letters from marks. Words of plain
    letters therefore go straight to its merges, many in one call, as every
    word's last piece is marked as such; all others take the full way through
    the tokenizer's normalisation and splitting.
    """

    def __init__(self, path: str, table: dict[bytes, bytes] | None = None, alone: int = REMEMBERED_ALONE):
        self.tokenizer = load_tokenizer(path)
        self.merges, self.last_pieces = load_merges(path)
        self.marks = {mark: pack_ids(self.tokenizer.encode(mark, add_special_tokens=False).ids) for mark in ["", *MARKS]}
        self.table = table or {}
        self.known = dict(self.table)
        self.most = len(table) + REMEMBERED_WORDS if table else alone

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        plain, letters, marks, others = [], [], [], []
        for word in words:
            if match := _plain_word(word.decode()):
                plain.append(word)
                letters.append(match[1])
                marks.append(self.marks[match[2]])
            else:
                others.append(word)
        as_bytes, _ = charmap_decode(" ".join(letters).lower().encode(), "strict", BYTE_LETTERS)
        ids = np.array(self.merges.encode_batch_fast([as_bytes], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.last_pieces[ids]) + 4).tolist()
        packed = ids.tobytes()
        found = {word: packed[a:b] + mark for word, a, b, mark in zip(plain, [0, *ends], ends, marks)}
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        return found | {w: pack_ids(e.ids) for w, e in zip(others, encoded)}

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for text in texts:
            words = (text or "").encode().split()  # at ASCII white space
            new = set(words).difference(self.known)
            if new:
                self.known.update(self.encode_words(new))
            yield b"".join(map(self.known.__getitem__, words))
            if len(self.known) > self.most:
                self.known = dict(self.table)
            for word in new:
                if len(word) > LONGEST_REMEMBERED:
                    self.known.pop(word, None)


@cache
def worker_encoder(path: str, remembered: int = REMEMBERED_ALONE) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(path, alone=remembered)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for every distinct word of all texts, as bytes between ASCII white space."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = Counter(chain.from_iterable(t.encode().split() for t in batch["text"].to_pylist() if t))
            yield pa.record_batch({"word": pa.array(times.keys(), pa.binary()), "n": pa.array(times.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int) -> DataFrame:
    """The rows of ``words`` with at least ``n`` occurrences, for the lowest power of two that leaves ``most`` rows or fewer."""
    sizes = dict(words.groupBy(F.floor(F.log2("n")).alias("power")).count().collect())
    power = max(sizes, default=0) + 1
    while power > 0 and sum(count for p, count in sizes.items() if p >= power - 1) <= most:
        power -= 1
    return words.filter(F.col("n") >= 2**power)


def word_table(docs: DataFrame, tokenizer_path: str, most: int = TABLE_WORDS) -> dict[bytes, bytes]:
    """The ids of the corpus's frequent words, ``most`` at most."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            ids = encoder.encode_words(batch["word"].to_pylist())
            yield pa.record_batch({"word": pa.array(ids.keys(), pa.binary()), "ids": pa.array(ids.values(), pa.binary())})

    words = frequent_words(staged(count_words(docs), "word_bpe"), most)
    short = words.filter(F.octet_length("word") <= LONGEST_REMEMBERED).select("word")
    table = short.mapInArrow(encode, "word binary, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))


def encode_text(spark: SparkSession, tokenizer_path: str, table: dict[bytes, bytes]):
    """A column function from text to its ids as binary; null counts as empty."""
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = WordEncoder(tokenizer_path, shared.value)
        for texts in batches:
            yield pd.Series(list(encoder(texts)), dtype=object)

    return encode


@cache
def load_pieces(tokenizer_path: str) -> np.ndarray:
    """The vocabulary's piece for each id."""
    tokenizer = load_tokenizer(tokenizer_path)
    return np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], object)


def join_pieces(pieces: np.ndarray, ids: bytes) -> str:
    return " ".join(pieces[np.frombuffer(ids, "<u4")])


def decode_ids(tokenizer_path: str):
    """A column function from ids as binary to text: the vocabulary's piece for each id, joined by spaces."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        pieces = load_pieces(tokenizer_path)
        return pd.Series([join_pieces(pieces, i) for i in ids], dtype=object)

    return decode


def encode_and_decode(docs: DataFrame, tokenizer_path: str, table: dict[bytes, bytes]) -> DataFrame:
    """``doc_id, ids, decoded`` for every row; one worker does both steps, so the tokenizer and the table are held once."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    schema = T.StructType([docs.schema["doc_id"]]).add("ids", "binary").add("decoded", "string")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = WordEncoder(tokenizer_path, shared.value), load_pieces(tokenizer_path)
        for whole in batches:
            for start in range(0, len(whole), TEXT_BATCH):
                batch = whole.slice(start, TEXT_BATCH)
                ids = list(encoder(batch["text"].to_pylist()))
                decoded = [join_pieces(pieces, i) for i in ids]
                yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(convert, schema)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and checksums of ids and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, base_dir)
    return encode_and_decode(docs, path, word_table(docs, path)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
