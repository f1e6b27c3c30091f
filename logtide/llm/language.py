"""Language identification with a string kernel.

Two texts are as alike as the character n-grams (one to three characters) that
occur in both, whatever their number. The kernel is approximated by a few
hundred landmark texts (Nyström), and one ridge regression for each language
separates it from the rest. As the kernel is a product of presence vectors, the
landmarks fold into one weight matrix, and a batch of texts is scored by one
matrix product.

The mean kernel between a text and the landmarks of its predicted language tells
whether it is in that language at all: it is low for languages not learned. As it
is also low for short texts, texts are held against those of about their size.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.llm.storage import documents, staged
from logtide.operators.joins import checked_broadcast

#: Labelled texts for each language that the model is fitted on, those of the smallest id hashes.
SAMPLE_PER_LANGUAGE = 1000
#: Landmark texts of all languages together, and at least of each.
LANDMARKS = 256
LEAST_LANDMARKS = 8
RIDGE = 1e-3
LONGEST_NGRAM = 3
#: N-grams are hashed to so many positions.
POSITIONS = 1 << 15
#: Texts scored in one matrix product.
BATCH = 256
UNKNOWN = "und"
#: A text counts as known from so much of the likeness that all but this share of its language's own texts reach.
UNLIKE_SHARE = 0.005
ENOUGH = 0.9
#: Texts are of one size class if their numbers of distinct n-grams have as many binary digits.
SIZE_CLASSES = POSITIONS.bit_length() + 1

_NOT_LETTERS = re.compile(r"[\W\d_]+")


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    #: Mean landmark of each language, and for each size class the least likeness to it of a text in that language.
    centres: np.ndarray
    least: np.ndarray


def presence(text: str | None) -> np.ndarray:
    """Which hashed n-grams of letters and word gaps occur in the whole text, as 0 and 1."""
    found = np.zeros(POSITIONS, np.uint8)
    letters = _NOT_LETTERS.sub(" ", (text or "").lower())
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
    grams = np.zeros_like(codes)
    for n in range(LONGEST_NGRAM):
        grams = grams[: len(codes) - n] * np.uint32(2654435761) + codes[n:] + np.uint32(n)
        found[(grams ^ grams >> np.uint32(15)) % np.uint32(POSITIONS)] = 1
    return found


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@F.pandas_udf(T.BinaryType())
def pack_presence(text: pd.Series) -> pd.Series:
    """The packed presence vector of each text; null without a letter."""
    return pd.Series([np.packbits(presence(t)).tobytes() if has_letter(t) else None for t in text])


def _unit(rows: np.ndarray) -> np.ndarray:
    """Presence vectors of length one, so that long texts are no more alike than short ones."""
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True, dtype=np.float32))


def _size_class(n_grams: np.ndarray) -> np.ndarray:
    return np.frexp(n_grams)[1]


def fit_model(packed: list[bytes], languages: list[str]) -> LanguageModel:
    """Fit on packed presence vectors and their languages, which take turns: the first texts of each become landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], *[np.zeros((POSITIONS, 1), np.float32)] * 2, np.zeros((1, SIZE_CLASSES)))
    unpack = lambda some: _unit(np.unpackbits(np.frombuffer(b"".join(some), np.uint8).reshape(len(some), -1), axis=1))
    landmarks = unpack(packed[: max(LANDMARKS, LEAST_LANDMARKS * len(names))])
    kernel = np.concatenate([unpack(packed[i : i + BATCH]) @ landmarks.T for i in range(0, len(packed), BATCH)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = kernel @ root
    targets = np.array([[1.0 if own == name else -1.0 for name in names] for own in languages])
    ridge = RIDGE * len(packed) * np.eye(mapped.shape[1])
    solved = np.linalg.solve(mapped.T @ mapped + ridge, mapped.T @ targets)
    own = targets > 0
    sizes = np.array([np.bitwise_count(np.frombuffer(p, np.uint8)).sum() for p in packed], float)
    centres, least = _likeness(kernel, own[: len(landmarks)], own, _size_class(sizes))
    return LanguageModel(names, (landmarks.T @ (root @ solved)).astype(np.float32), (landmarks.T @ centres).astype(np.float32), least)


def _likeness(kernel: np.ndarray, marks: np.ndarray, own: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each landmark's share in the centre of its language, and the least likeness in each size class, landmarks held against the others."""
    sizes = marks.sum(axis=0)
    itself = np.arange(len(own)) < len(marks)
    least = np.zeros((len(sizes), SIZE_CLASSES))
    for k, size in enumerate(sizes):
        others = size - itself[own[:, k]]
        alike = (kernel[own[:, k]] @ marks[:, k] - itself[own[:, k]]) / np.maximum(others, 1)  # a text's kernel with itself is one
        for c in range(1, SIZE_CLASSES):
            some = alike[(classes[own[:, k]] == c) & (others > 0)]
            least[k, c] = ENOUGH * np.quantile(some, UNLIKE_SHARE) if len(some) else least[k, c - 1]
    return marks / np.maximum(sizes, 1), least


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id, text, lang``, at most ``per_language`` texts of each; rows without a language or letter are left out."""
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = staged(labelled.filter("lang is not null and text is not null").select("doc_id", "lang"), "languages")
    # A first cut by hash: little more than the rows needed of each language leave their tasks.
    share = F.lit(2.0 * per_language + 1000) / F.count(F.lit(1))
    cuts = checked_broadcast(ids.groupBy("lang").agg((share * 2.0**64 - 2.0**63).alias("cut")))
    ids = ids.join(cuts, "lang").filter(F.xxhash64("doc_id") <= F.col("cut")).select("doc_id", "lang")
    ids = ids.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= per_language)

    texts = labelled.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
    found = texts.select("place", "lang", pack_presence("text").alias("packed")).collect()
    rows = [r for r in found if r["packed"] is not None]  # a filter in Spark would read every text twice
    rows.sort(key=lambda r: (r["place"], r["lang"], r["packed"]))
    return fit_model([r["packed"] for r in rows], [r["lang"] for r in rows])


def predict_language(model: LanguageModel):
    """A column function from text to ``struct<lang_pred, score, known>``; ``und`` with score 0 for a text without a letter.

    ``known`` tells whether the text is enough like those of the predicted language to be in it.
    """
    weights = np.hstack([model.weights, model.centres])

    @F.pandas_udf("lang_pred string, score double, known boolean")
    def predict(text: pd.Series) -> pd.DataFrame:
        parts = []
        for start in range(0, len(text), BATCH):
            some = text.iloc[start : start + BATCH]
            found = np.stack([presence(t) for t in some])
            margins, likeness = np.hsplit(_unit(found) @ weights, 2)
            least = model.least[best := margins.argmax(axis=1), _size_class(found.sum(axis=1, dtype=float))]
            score = np.clip((margins.max(axis=1) + 1) / 2, 0, 1).astype(float)
            letters = np.array([has_letter(t) for t in some], bool)
            names = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
            known = letters & (likeness[np.arange(len(best)), best] >= least)
            parts.append(pd.DataFrame({"lang_pred": names, "score": np.where(letters, score, 0.0), "known": known}))
        return pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": [], "known": []})

    return predict


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language: it has a letter and is like the texts of its language."""
    found = docs.select(F.struct("*").alias("row"), predict_language(model)("text").alias("found"))
    return found.filter((F.col("found.lang_pred") != UNKNOWN) & F.col("found.known")).select("row.*")


def _held_out(docs: DataFrame):
    """Every fifth document by checksum of its id is kept from training."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, by a model learned from four fifths of them."""
    docs = documents(spark, base_dir)
    model = learn_languages(docs.filter(~_held_out(docs)))
    found = docs.select("doc_id", _held_out(docs).alias("held_out"), predict_language(model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
