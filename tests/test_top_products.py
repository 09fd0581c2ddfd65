"""Top products of questions: nested time blocks cover exactly a window's days."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from basketlens.operators.blocks import BLOCK_DAYS, MIDNIGHT, window_blocks


def test_blocks_cover_each_day_once(spark):
    day, rng = datetime.date(1970, 1, 1), random.Random(5)
    windows = [(-30, 40), (0, 0), (7, 8), (8, 16), (9, 8), (0, 4096), (1, 4095), (17_000, 17_700)]
    windows += [(a, a + rng.randrange(9_000)) for a in (rng.randrange(-500, 20_000) for _ in range(60))]
    rows = [(a, b, day + datetime.timedelta(days=a), day + datetime.timedelta(days=b)) for a, b in windows]
    got = spark.createDataFrame(rows, "a int, b int, start date, end date").withColumn("found", window_blocks(F.col("start"), F.col("end")))
    for r in got.collect():
        days = [d for level, block in r.found if level != MIDNIGHT for d in range(block * BLOCK_DAYS[level], (block + 1) * BLOCK_DAYS[level])]
        assert sorted(days) == list(range(r.a, r.b))
        assert [block for level, block in r.found if level == MIDNIGHT] == ([r.b] if r.a <= r.b else [])
        assert len(r.found) < 65
