"""Moments and intervals against comparing each with each, on rows made up for the tests."""

import datetime
import random
from tabulon.functions.calendar import written_seconds
from tabulon.operators.intervals import join_moments


def test_join_matches_comparing_all_pairs(spark):
    draw = random.Random(1)
    moments = [(i, draw.choice("abc"), draw.randint(-10 ** 6, 10 ** 7)) for i in range(400)] + [(900, None, 5), (901, "a", None)]
    spans = [(i, draw.choice("abcd"), s, s + draw.choice([0, 1, 60, 3600, 3601, 14_400, 10 ** 5, 10 ** 6, 10 ** 7]))
             for i in range(400) for s in [draw.randint(-10 ** 6, 10 ** 7)]]
    spans += [(900, "a", moments[0][2], moments[0][2] + 1), (901, None, 0, 10), (902, "a", 5, None), (903, "b", 9, 2), (904, "a", -10 ** 9, 10 ** 10)]
    found = join_moments(spark.createDataFrame(moments, "m long, k string, at long"), spark.createDataFrame(spans, "s long, k string, start long, end long"), ["k"])
    want = sorted((m, s) for m, k, at in moments for s, key, a, b in spans if k and k == key and None not in (at, a, b) and a <= at < b)
    assert sorted((r.m, r.s) for r in found.collect()) == want


def test_written_times(spark):
    texts = ["1970-01-02 00:00:01", "1969-12-31", "2020-02-30", "2020-01-01 24:00:00", "2020-01-01 1:00:00", "2020-01-01\n", " 2020-01-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(written_seconds("t")).collect()] == [86401, -86400] + [None] * 6
    assert [r[0] for r in df.select(written_seconds("t", date_alone=False)).collect()] == [86401] + [None] * 7
