"""Quality filtering by a learned decision list over text statistics.

Sequential covering learns one rule after another from labelled documents: a
rule grows by the threshold that best separates poor from good texts until it
covers no good text, then loses the conditions that don't hold up on rows it
has not seen. The list reads as a few sentences and runs as one ordered Spark
expression.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.llm.expressions import lowest_hashes
from logtide.llm.storage import documents, staged
from logtide.session import table_path

#: The most labelled documents that the list is learned from, those of the smallest id hashes.
SAMPLE = 20_000
#: Share of poor texts among those a rule covers, below which it is not used.
LEAST_PRECISION = 0.95
SYMBOLS = "#*$%&|<>"
MARKS = ".,;:!?"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_marks", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; all zero for a null or empty one.

    Words are runs of anything but ASCII white space. A line counts as repeated
    if it holds a word and equals an earlier one; a word, if one of the
    three-word windows around it occurs twice or more.
    """
    text = text or ""
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    again = np.array([times[w] > 1 for w in windows], bool)
    repeated = np.zeros(len(words), bool)
    for shift in range(3 if len(again) else 0):
        repeated[shift : shift + len(again)] |= again
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        sum(map(text.count, SYMBOLS)),
        sum(map(text.count, MARKS)),
        sum(map(str.isupper, text)),
        len(lines),
        len(lines) - len(set(lines)),
        int(repeated.sum()),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def count_text(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in text], columns=COUNTS)


def features(counts: Column) -> dict[str, Column]:
    """The statistics that rules compare, from a struct of ``COUNTS``."""
    words, lines = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["n_lines"], F.lit(1))
    return {
        "word length": counts["word_chars"] / words,
        "symbols per word": counts["n_symbols"] / words,
        "punctuation marks per word": counts["n_marks"] / words,
        "upper-case share": counts["n_upper"] / F.greatest(counts["word_chars"], F.lit(1)),
        "repeated lines": counts["n_dup_lines"] / lines,
        "repeated words": counts["n_repeat_words"] / words,
    }


def fails_basics(counts: Column) -> Column:
    """Under 50 words, or more than half of the words repeat."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


class Condition(NamedTuple):
    """``feature >= value``, or ``<`` where not ``above``."""

    feature: int
    above: bool
    value: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        return (rows[:, self.feature] >= self.value) == self.above


def _best_condition(rows: np.ndarray, poor: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest information gain for poor rows."""
    best: tuple[float, Condition | None] = (1e-9, None)
    before = np.log2(poor.mean())
    for feature in range(rows.shape[1]):
        order = np.argsort(rows[:, feature])
        values, found = rows[order, feature], np.cumsum(poor[order])
        at = np.nonzero(values[1:] > values[:-1])[0]  # a threshold lies between two values
        for above in (True, False):
            hits = found[-1] - found[at] if above else found[at]
            covered = len(values) - at - 1 if above else at + 1
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / covered) - before)
            if len(gain) and gain.max() > best[0]:
                k = at[gain.argmax()]
                best = gain.max(), Condition(feature, above, float(values[k] + values[k + 1]) / 2)
    return best


def learn_list(rows: np.ndarray, poor: np.ndarray) -> list[list[Condition]]:
    """Rules for poor rows, in the order they are tried; empty if there is nothing to learn from."""
    rules, unseen = [], np.arange(len(rows)) % 3 == 2
    while (poor & ~unseen).any():
        rule, grown = [], ~unseen
        while not poor[grown].all() and (condition := _best_condition(rows[grown], poor[grown])[1]):
            rule.append(condition)
            grown = grown & condition.holds(rows)
        covers = [np.logical_and.reduce([c.holds(rows) for c in rule[:n]]) for n in range(1, len(rule) + 1)]
        worth = [2 * poor[c & unseen].mean() - 1 if (c & unseen).any() else -1 for c in covers]
        if not rule or max(worth) < 2 * LEAST_PRECISION - 1:
            break
        n = int(np.argmax(worth))
        rules.append(rule[: n + 1])
        rows, poor, unseen = rows[~covers[n]], poor[~covers[n]], unseen[~covers[n]]
    return rules


def verdict(rules: list[list[Condition]], counts: Column) -> Column:
    """The number of the first rule that rejects the text, from 1; null if none does."""
    columns = list(features(counts).values())
    tests = [
        [columns[c.feature] >= c.value if c.above else columns[c.feature] < c.value for c in rule] for rule in rules
    ]
    return F.coalesce(
        F.lit(None).cast("int"),
        *[F.when(reduce(and_, test), F.lit(n)) for n, test in enumerate(tests, start=1)],
    )


def _labelled_features(texts: DataFrame) -> DataFrame:
    """``doc_id, quality``, the statistics ``x`` and whether the text ``failed`` the basics.

    A filter on the counts would make Spark count the words again for it, in a second Python process.
    """
    counts = F.col("counts")
    counted = texts.select("doc_id", "quality", count_text("text").alias("counts"))
    return counted.select("doc_id", "quality", F.array(*features(counts).values()).alias("x"), fails_basics(counts).alias("failed"))


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[list[Condition]]:
    """Learn the list from at most ``sample`` documents with a ``quality`` label (0 poor, 1 good)."""
    chosen = labels.filter("quality is not null").select("doc_id", "quality")
    chosen = lowest_hashes(chosen, "doc_id", sample, "quality")
    # Written first: the optimizer would otherwise count the words of every text before the join drops most.
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality_sample")
    found = [r for r in _labelled_features(texts).collect() if not r["failed"]]
    found.sort(key=lambda r: (r["doc_id"], r["quality"], r["x"]))
    rows = np.array([r["x"] for r in found], float)
    return learn_list(rows, np.array([r["quality"] == 0 for r in found], bool))


def judge(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``rule`` (the one that rejects it) and ``kept`` for every row.

    A null or empty text has no words and fails the basics.
    """
    counted = docs.select("doc_id", count_text("text").alias("counts"))
    judged = counted.select(
        "doc_id", "counts.*", fails_basics(F.col("counts")).alias("base_failed"), verdict(rules, F.col("counts")).alias("rule")
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def drop_poor(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """The rows of ``docs`` that pass the basics and every rule."""
    counted = docs.select(F.struct("*").alias("row"), count_text("text").alias("counts"))
    good = ~fails_basics(F.col("counts")) & verdict(rules, F.col("counts")).isNull()
    return counted.filter(good).select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    docs = documents(spark, base_dir)
    return judge(docs, fit_rules(docs, spark.read.parquet(table_path(base_dir, "labels"))))
