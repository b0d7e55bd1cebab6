import json
import os

import pytest
from pyspark.sql import functions as F
from tabulon.operators.ranking import nearest_rank_percentiles
from tabulon.sources.documents import read_register_documents

ITEM = "struct<nombre string, cantidad string, precio_unitario string>"
DOCS = f"doc_id bigint, numero_caja string, compras array<array<{ITEM}>>"


@pytest.mark.parametrize("values,expected", [
    ([9, 2, 4], {33: 2, 34: 4, 66: 4, 67: 9}),
    ([None, 8, 8, None, 1, 6, 3], {20: 1, 21: 3, 60: 6, 61: 8, 99: 8}),
    ([], {1: 0, 99: 0}),
    ([None], {10: 0}),
    ([-3], {2: -3, 98: -3}),
])
def test_percentiles_take_the_nearest_rank(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.p: r.value for r in nearest_rank_percentiles(df, "v").collect()}
    assert {p: got[p] for p in expected} == expected


def test_percentile_rank_is_exact_integer_arithmetic(spark):
    df = spark.range(1, 101).select(F.col("id").cast("int").alias("v"))
    got = {r.p: r.value for r in nearest_rank_percentiles(df, "v").collect()}
    assert all(got[p] == p for p in range(1, 101))


def test_percentile_rejects_out_of_range(spark):
    df = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(ValueError):
        nearest_rank_percentiles(df, "v", [0])
    with pytest.raises(ValueError):
        nearest_rank_percentiles(df, "v", [101])


def test_blank_or_missing_folder_gives_no_documents(spark, scratch):
    assert read_register_documents(spark, "").count() == 0
    assert read_register_documents(spark, os.path.join(scratch, "missing")).count() == 0


def test_cumulative_counts_across_range_partitions(spark):
    from collections import Counter
    from tabulon.operators.ranking import cumulative_counts
    vals = [(i * 7919) % 997 for i in range(3000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    got = {r.v: (r.cnt, r.cum, r.n) for r in cumulative_counts(df, "v", partitions=7).collect()}
    counts = Counter(v for v in vals if v is not None)
    running = 0
    for v in sorted(counts):
        running += counts[v]
        assert got[v] == (counts[v], running, 3000)
