"""From raw documents to training sequences: filter, de-duplicate, pack.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the one before it
kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from logtide.llm.exact_copies import drop_exact_copies
from logtide.llm.language import keep_known_languages, learn_languages
from logtide.llm.near_copies import drop_near_copies
from logtide.llm.packing import pack_documents
from logtide.llm.quality import drop_poor, fit_rules
from logtide.llm.storage import documents, staged
from logtide.session import table_path

#: Texts that pass to a Python worker together; a task holds several copies of such a batch.
BATCH_ROWS = 1000
#: Words that a packing worker remembers; it also holds what earlier stages left in memory.
REMEMBERED_WORDS = 1 << 17
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Set the session's batch size for the stage; its result is computed later, so the setting stays."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a decision list learned from ``labels`` rejects."""
    return drop_poor(docs, fit_rules(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


@in_small_batches
def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages the documents are labelled with."""
    return keep_known_languages(docs, learn_languages(docs))


@in_small_batches
def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


@in_small_batches
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


@in_small_batches
def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remembered=REMEMBERED_WORDS)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
