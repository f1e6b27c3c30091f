"""Backend outages and late requests against brute force over whole tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from logtide.plans.lateness import watermark_delays
from logtide.streaming.outages import ANSWERS, backend_outages, find_outages
from tests.conftest import rows_of


def scan(answers: dict[str, list[tuple]], size: int, limit: int) -> Counter:
    """Go through each backend's (arrival, failed) one by one."""
    found = Counter()
    for backend, rows in answers.items():
        number, opened = 0, None
        for at, (arrival, _) in enumerate(rows):
            recent = sum(failed for _, failed in rows[max(0, at - size + 1) : at + 1])
            if opened is None and recent >= limit:
                number, opened = number + 1, at
            elif opened is not None and recent == 0:
                found[backend, number, rows[opened][0], arrival, at - opened, sum(f for _, f in rows[opened:at])] += 1
                opened = None
        if opened is not None:
            found[backend, number, rows[opened][0], None, len(rows) - opened, sum(f for _, f in rows[opened:])] += 1
    return found


@pytest.mark.parametrize("size,limit,block", [(4, 2, 4), (3, 3, 7), (6, 1, 10), (5, 3, 1000)])
def test_outages_across_blocks(spark, tmp_path, size, limit, block):
    """Made-up answers with bursts of failures, several at the same instant."""
    pick, start = random.Random(size), dt.datetime(2026, 3, 1)
    answers, rows = defaultdict(list), []
    for backend in "abc":
        for n in range(400):
            failed = pick.random() < (0.5 if n // 30 % 3 == 1 else 0.05)
            arrival = start + dt.timedelta(milliseconds=n // 2 * 300)
            answers[backend].append((arrival, failed))
            rows.append((backend, arrival.replace(tzinfo=dt.timezone.utc), 0, n, failed))
    pick.shuffle(rows)
    found = find_outages(spark.createDataFrame(rows, ANSWERS), str(tmp_path), size, limit, block)
    assert Counter(rows_of(found)) == scan(answers, size, limit)


def test_no_answers_no_outages(spark, tmp_path):
    assert find_outages(spark.createDataFrame([], ANSWERS), str(tmp_path)).collect() == []
    with pytest.raises(ValueError):
        find_outages(spark.createDataFrame([], ANSWERS), str(tmp_path), size=2, limit=3)
