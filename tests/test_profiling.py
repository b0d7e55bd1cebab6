import math
import re
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F
from tabulon.operators import profiling, series
from tabulon.operators.ranking import counted_values, grouped_quantiles


def test_histogram_matches_numpy(spark):
    vals = [0.0, 1.0, 2.5, 2.5, 9.99, 10.0, None, 4.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r.bin: r["count"] for r in profiling.equal_width_histogram(df, {"v": F.col("v")}, 10).collect()}
    want, _ = np.histogram([v for v in vals if v is not None], bins=10, range=(0.0, 10.0))
    assert [got[b] for b in range(1, 11)] == list(want)


def test_histogram_constant_column_uses_bin_one(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    got = {r.bin: r["count"] for r in profiling.equal_width_histogram(df, {"v": F.col("v")}, 10).collect()}
    assert got[1] == 2 and sum(got.values()) == 2


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(10, 2, 200)) + [40.0, -30.0]
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double")
    r = profiling.box_stats(df, ["g"], "v").first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    arr = np.array(vals)
    assert math.isclose(r.q1, q1) and math.isclose(r.median, med) and math.isclose(r.q3, q3)
    assert math.isclose(r.low_whisker, arr[arr >= lo].min()) and math.isclose(r.high_whisker, arr[arr <= hi].max())
    assert r.outliers == int(((arr < lo) | (arr > hi)).sum())


def test_kde_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 5.0, 7.5]
    labels = [0, 1, 1, 0, 1]
    df = spark.createDataFrame(list(zip(vals, labels)), "v double, y int")
    rows = profiling.gaussian_kde(df, {"v": F.col("v")}, F.col("y"), grid=5).collect()
    got = {(r.label, r.grid_pos): r.density for r in rows}
    for label, sel in (("all", vals), ("1", [v for v, y in zip(vals, labels) if y == 1])):
        x = np.array(sel)
        h = x.std(ddof=1) * len(x) ** -0.2
        for g, pt in enumerate(np.linspace(1.0, 7.5, 5)):
            d = np.mean(np.exp(-0.5 * ((pt - x) / h) ** 2)) / (h * math.sqrt(2 * math.pi))
            assert math.isclose(got[(label, g)], d, rel_tol=1e-9)


def test_correlation_pairwise_complete(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, None), (3.0, 6.2, 5.0), (None, 1.0, 5.0), (4.0, 7.9, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(
        df, {"a": F.col("a"), "b": F.col("b"), "c": F.col("c")}).collect()}
    complete = np.array([(a, b) for a, b, _ in rows if a is not None and b is not None])
    assert math.isclose(got[("a", "b")], np.corrcoef(complete.T)[0, 1])
    assert got[("a", "b")] == got[("b", "a")] and math.isclose(got[("a", "a")], 1.0)
    assert got[("a", "c")] is None  # c is constant


def test_centred_rolling_sum_matches_pandas(spark):
    import pandas as pd
    vals = list(range(1, 61))
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(vals)], "k string, i int, v int")
    got = [r.r for r in series.centred_rolling_sum(df, ["k"], "i", "v", 30, "r").orderBy("i").collect()]
    want = pd.Series(vals).rolling(30, center=True).sum()
    assert [None if math.isnan(w) else int(w) for w in want] == got


def test_dense_daily_fills_missing_days(spark):
    df = spark.createDataFrame([("a", "2020-01-01", 3), ("a", "2020-01-04", 1), ("b", "2020-02-01", 2)],
                               "k string, d string, q bigint").withColumn("d", F.to_date("d"))
    got = sorted((r.k, str(r.d), r.q) for r in series.dense_daily(df, ["k"], "d", "q").collect())
    assert got == [("a", "2020-01-01", 3), ("a", "2020-01-02", 0), ("a", "2020-01-03", 0), ("a", "2020-01-04", 1),
                   ("b", "2020-02-01", 2)]


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    values = {"a": rng.normal(0, 9, 3000).round(1).tolist(), "b": [7.0], "c": [1.0, 2.0], "d": [3.0] * 500 + [4.0], "e": list(map(float, range(100)))}
    rows = [(g, v) for g, vs in values.items() for v in [*vs, None]] + [("f", None), (None, 1.0)]
    counted = counted_values(spark.createDataFrame(rows, "g string, v double"), ["g"], "v")
    wanted = [0.0, 0.1, 0.25, 0.5, 0.975, 1.0]
    found = {r.g: r for r in grouped_quantiles(counted, ["g"], wanted).collect()}
    assert set(found) == set(values)
    for g, vs in values.items():
        assert found[g].n == len(vs) and np.allclose(found[g].q, np.quantile(vs, wanted))


def test_no_plan_gathers_or_shuffles_raw_rows(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for made in (profiling.box_stats(df, ["g"], "v"), profiling.describe_numeric(df, {"v": F.col("v")})):
            plan = made._jdf.queryExecution().executedPlan().toString()
            assert " percentile(" not in plan and "Range (" not in plan.split("Exchange hashpartitioning")[-1].split("HashAggregate")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def bins_of(values, most=50):
    """Bins by exact fractions, for (value, delayed) pairs."""
    xs = sorted(Fraction(v) for v, _ in values)
    if not xs:
        return []
    q1, q3 = np.quantile([float(x) for x in xs], [0.25, 0.75])
    h = 2 * (q3 - q1) / len(xs) ** (1 / 3)
    k = 1 if xs[0] == xs[-1] else min(most, math.ceil(float(xs[-1] - xs[0]) / h) if h > 0 else math.isqrt(len(xs)))
    out = [[0, 0] for _ in range(k)]
    for v, late in values:
        at = 0 if xs[0] == xs[-1] else min(k - 1, (Fraction(v) - xs[0]) * k // (xs[-1] - xs[0]))
        out[at][0] += 1
        out[at][1] += late
    return [(i + 1, float(xs[0] + (xs[-1] - xs[0]) * i / k), float(xs[0] + (xs[-1] - xs[0]) * (i + 1) / k), *c) for i, c in enumerate(out)]


def test_bins_follow_the_data(spark):
    rng = np.random.default_rng(6)
    columns = {"spread": [str(v) for v in rng.normal(50, 20, 700).round(2)], "edges": [str(Decimal(i % 21) / 10) for i in range(700)],
               "flat": ["5"] * 699 + ["9"], "one": ["2.5"] * 700, "none": [None] * 700}
    late = (rng.random(700) < 0.3).astype(int).tolist()
    df = spark.createDataFrame([(*row, flag) for *row, flag in zip(*columns.values(), late)], ", ".join(f"{c} string" for c in columns) + ", late int")
    found = {}
    for r in profiling.data_driven_histogram(df, {c: F.col(c) for c in columns}, F.col("late") == 1).orderBy("bin").collect():
        found.setdefault(r.column_name, []).append(tuple(r)[1:])
    assert set(found) == {"spread", "edges", "flat", "one"}
    for name, rows in found.items():
        want = bins_of(list(zip(columns[name], late)))
        assert [(r[0], *r[3:]) for r in rows] == [(w[0], *w[3:]) for w in want]
        assert np.allclose([r[1:3] for r in rows], [w[1:3] for w in want])
