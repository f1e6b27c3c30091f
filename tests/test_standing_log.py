"""The standing log: appends from several sides, restarts, merges of small files, and reports on all of it."""

from __future__ import annotations

import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logtide.plans import reports
from logtide.sources import slices
from logtide.sources.tables import read_table

LINE = '10.0.0.1 - - [07/Mar/2026:12:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "-" "-" 7 0.5 10.0.0.9:80'  # made up


def three_equal_lines(folder: str, first_offset: int) -> None:
    value = f"mart storefront {LINE}"
    records = [{"kafka_partition": 0, "kafka_offset": first_offset + i, "arrival_time": datetime(2026, 3, 7, 12, 0, i), "value": value} for i in range(3)]
    schema = pa.schema([
        ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()), ("arrival_time", pa.timestamp("us", "UTC")), ("value", pa.string()),
    ])
    os.makedirs(os.path.join(folder, "envelopes.parquet"), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), os.path.join(folder, "envelopes.parquet", f"{first_offset}.parquet"))


def test_slices_of_a_day_stay_few_however_many_are_written():
    """The 200th write of a day finds no more slices than the 20th, and old rows are not written again each time."""
    held, most, rewritten = [], {}, 0
    for number in range(5000):
        held.append(slices.Slice("2026-03-07", "stream", number, number))
        if merged := slices.slices_to_merge(held):
            assert merged == held[-len(merged) :] and len(merged) > 1
            held = [*held[: -len(merged)], slices.Slice("2026-03-07", "stream", merged[0].first, number)]
            rewritten += number - merged[0].first + 1
        most[number] = len(held)
    assert max(most.values()) <= slices.MOST_SLICES and most[200] <= most[20]
    assert rewritten < 6 * 5000
