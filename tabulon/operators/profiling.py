"""Column profiling: value counts, rates per attribute, numeric summaries, histograms, box plots, densities,
correlations. Each returns the numbers behind a chart, computed in a fixed number of passes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.ranking import counted_values, grouped_quantiles
from tabulon.session import broadcast_few, cut_lineage

QUARTILES = [0.25, 0.5, 0.75]
#: Decimals with room for all values to be put in bins exactly.
EXACT = "decimal(28,10)"


def value_counts(df: DataFrame, column: str, name: str = "value", count_name: str = "count",
                 floor: int | None = None) -> DataFrame:
    """Rows per distinct value (null is a value), most frequent first, ties by value with null last."""
    out = df.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    if floor is not None:
        out = out.where(F.col(count_name) > floor)
    return out.orderBy(F.col(count_name).desc(), F.col(name).asc_nulls_last())


def frequency_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and non-null value: frequency and idx from 0 by frequency descending, ties by value.

    Columns (column_name, value, frequency, idx). The ranking window runs over the distinct values only.
    """
    long = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                          for c in columns])).alias("kv"))
            .select("kv.column_name", "kv.value").where(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def attribute_rates(df: DataFrame, attributes: list[str], flag: Column, counted: Column,
                    flag_name: str = "delayed", total_name: str = "total") -> DataFrame:
    """One pass over all attributes: per (attribute, value-as-text) the rows where ``flag`` holds and the rows
    where ``counted`` holds. A null value forms its own row."""
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                                for a in attributes])).alias("kv")
    long = df.select(pairs, flag.alias("_flag"), counted.alias("_counted"))
    return (long.groupBy(F.col("kv.attribute").alias("attribute"), F.col("kv.value").alias("value"))
            .agg(F.count_if(F.coalesce(F.col("_flag"), F.lit(False))).alias(flag_name),
                 F.count_if(F.coalesce(F.col("_counted"), F.lit(False))).alias(total_name)))


def column_profile(df: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per column, in table order: row_count, null_count, distinct_count (exact), plus table-wide extras."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_distinct(F.col(c)).alias(f"_nd{i}")]
    extra = extra or {}
    aggs += [expr.alias(f"_x_{name}") for name, expr in extra.items()]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                 (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"), F.col(f"_nd{i}").alias("distinct_count"))
        for i, c in enumerate(cols)])).alias("r")
    return (wide.select(rows, "_rows", *[f"_x_{n}" for n in extra])
            .select("r.pos", "r.column_name", F.col("_rows").alias("row_count"), "r.null_count", "r.distinct_count",
                    *[F.col(f"_x_{n}").alias(n) for n in extra])
            .orderBy("pos").drop("pos"))


def long_values(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(column_name, v double) for each named numeric expression; nulls kept."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), e.cast("double").alias("v"))
                                         for n, e in columns.items()])).alias("kv")).select("kv.*")


def describe_numeric(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per named numeric column (nulls ignored)."""
    long = long_values(df, columns)
    stats = long.groupBy("column_name").agg(F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                            F.min("v").alias("min"), F.max("v").alias("max"))
    quartiles = grouped_quantiles(counted_values(long, ["column_name"], "v"), ["column_name"], QUARTILES)
    return stats.join(quartiles, "column_name", "left").select(  # a row for each column on both sides
        "column_name", "count", "mean", "std", "min", F.get("q", F.lit(0)).alias("p25"), F.get("q", F.lit(1)).alias("p50"),
        F.get("q", F.lit(2)).alias("p75"), "max")


def equal_width_histogram(df: DataFrame, columns: dict[str, Column], bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max per column; the last bin is closed. Empty bins are listed with 0.

    Columns (column_name, bin 1..bins, lower, upper, count). When max equals min everything is in bin 1.
    """
    long = long_values(df, columns).where(F.col("v").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    # bounds has one row per column: a broadcast of known, tiny size
    binned = long.join(F.broadcast(bounds), "column_name").select(
        "column_name",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = bounds.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Per group: n, interpolated quartiles, 1.5 IQR whiskers (most extreme values inside the fences) and the
    count of values outside them. All of it is worked out on the distinct values and their counts."""
    counted = counted_values(df, group_cols, value)
    quartiles = cut_lineage(df.sparkSession, grouped_quantiles(counted, group_cols, QUARTILES), "quartiles").select(
        *group_cols, "n", *[F.get("q", F.lit(i)).alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    v, low, high = F.col("v"), F.col("q1") - reach, F.col("q3") + reach
    return counted.join(broadcast_few(quartiles, quartiles.count()), group_cols).groupBy(*group_cols, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= low, v)).alias("low_whisker"), F.max(F.when(v <= high, v)).alias("high_whisker"),
        F.coalesce(F.sum(F.when((v < low) | (v > high), F.col("cnt"))), F.lit(0)).alias("outliers"))


def data_driven_histogram(df: DataFrame, columns: dict[str, Column], flag: Column, most: int = 50) -> DataFrame:
    """Bins whose width follows each column's spread, with the rows of each bin and those where ``flag`` holds.

    The width is twice the quartile distance over the cube root of the number of values; without a distance, there are as many
    bins as the square root of that number. At most ``most`` bins, one if all values are equal. Bins are equally wide from the
    smallest value to the largest, which belongs to the last one; empty bins are listed. Values are decimals and are placed
    by exact division, so that rounding moves none across an edge. Columns (column_name, bin, lower, upper, count, flagged).
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), c.try_cast(EXACT).alias("value")) for n, c in columns.items()])).alias("kv"),
                     F.coalesce(flag, F.lit(False)).alias("flag")).select("kv.*", "flag")
    counted = counted_values(long, ["column_name"], "value", flagged=F.count_if("flag"))
    spread = (F.get("q", F.lit(2)) - F.get("q", F.lit(0))) * 2 / F.cbrt("n")
    bins = F.when(F.col("low") == F.col("high"), 1).when(spread > 0, F.ceil((F.col("high") - F.col("low")).cast("double") / spread)).otherwise(
        F.floor(F.sqrt("n")))
    shape = counted.groupBy("column_name").agg(F.min("v").alias("low"), F.max("v").alias("high")).join(
        grouped_quantiles(counted, ["column_name"], QUARTILES), "column_name").select(
        "column_name", "low", "high", F.least(bins, F.lit(most)).cast("int").alias("bins"))
    shape = F.broadcast(cut_lineage(df.sparkSession, shape, "bins"))  # a row for each column
    place = F.when(F.col("low") == F.col("high"), 1).otherwise(F.least("bins", F.expr(
        "cast(cast(v - low as decimal(29,10)) * cast(bins as decimal(3,0)) div cast(high - low as decimal(29,10)) as int) + 1")))
    filled = counted.join(shape, "column_name").groupBy("column_name", place.alias("bin")).agg(F.sum("cnt").alias("count"), F.sum("flagged").alias("flagged"))
    low, width = F.col("low").cast("double"), (F.col("high") - F.col("low")).cast("double")
    listed = shape.select("*", F.explode(F.sequence(F.lit(1), "bins")).alias("bin"))
    return listed.join(filled, ["column_name", "bin"], "left").select(
        "column_name", "bin", (low + width * (F.col("bin") - 1) / F.col("bins")).alias("lower"), (low + width * F.col("bin") / F.col("bins")).alias("upper"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("count", "flagged")])


def gaussian_kde(df: DataFrame, columns: dict[str, Column], label: Column, grid: int = 100) -> DataFrame:
    """Gaussian kernel density on an equal grid from min to max of each column, overall ('all') and per label.

    Bandwidth h = sample std * n^(-1/5) per (column, label). Values are first reduced to distinct values with
    counts, then each distinct value contributes to every grid point: work is distinct values x grid points.
    Columns (column_name, label, grid_pos, x, density).
    """
    long = (df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), e.cast("double").alias("v"))
                                          for n, e in columns.items()])).alias("kv"),
                      label.cast("string").alias("_label"))
            .select("kv.*", "_label").where(F.col("v").isNotNull()))
    labelled = long.select("column_name", "v", F.explode(F.array(F.lit("all"), F.col("_label"))).alias("label")) \
        .where(F.col("label").isNotNull())
    distinct_vals = labelled.groupBy("column_name", "label", "v").agg(F.count(F.lit(1)).alias("cnt"))
    ranges = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    groups = labelled.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n"),
                                                          F.stddev_samp("v").alias("sd"))
    params = (groups.join(ranges, "column_name")
              .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
              .where((F.col("n") >= 2) & (F.col("h") > 0)))
    params = cut_lineage(df.sparkSession, params, "densities")
    step = (F.col("hi") - F.col("lo")) / F.lit(grid - 1)
    contrib = (distinct_vals.join(broadcast_few(params, params.count()), ["column_name", "label"])
               .select("column_name", "label", "cnt", "v", "h", "n", "lo", "hi",
                       F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_pos"))
               .withColumn("x", F.col("lo") + F.col("grid_pos") * step)
               .withColumn("k", F.col("cnt") * F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / F.col("h"), 2))))
    norm = F.col("h") * F.lit(math.sqrt(2 * math.pi)) * F.col("n")
    return (contrib.groupBy("column_name", "label", "grid_pos", "x", "h", "n").agg(F.sum("k").alias("_s"))
            .select("column_name", "label", F.col("grid_pos").cast("int").alias("grid_pos"), "x",
                    (F.col("_s") / norm).alias("density")))


def _products(batches):
    """Sums over the rows of a partition where both columns of a pair have a value: rows, x, x*x, y, y*y and x*y."""
    sums = None
    for batch in batches:
        x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        known = ~np.isnan(x)
        x, known = np.where(known, x, 0), known.astype(float)
        first, square = x.T @ known, (x * x).T @ known
        found = np.stack([known.T @ known, first, square, first.T, square.T, x.T @ x])
        sums = found if sums is None else sums + found
    if sums is not None:
        i, j = np.indices(sums.shape[1:]).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (i, j, *sums.reshape(6, -1)))), names=["i", "j", "n", "x", "xx", "y", "yy", "xy"])


def correlation_matrix(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Pearson correlation for every ordered pair of columns over the rows that have both.

    Tasks add up products batch by batch and send one row per pair. Values are taken from their column's mean, which keeps the
    sums small. Null when fewer than two complete rows or a variance that is zero but for rounding. Columns (col_a, col_b, corr).
    """
    spark, names = df.sparkSession, list(columns)
    base = df.select(*[e.cast("double").alias(f"c{i}") for i, e in enumerate(columns.values())])
    means = base.agg(*[F.avg(c).alias(c) for c in base.columns]).first()
    centred = base.select(*[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in base.columns])
    sums = centred.mapInArrow(_products, "i long, j long, n double, x double, xx double, y double, yy double, xy double").groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "x", "xx", "y", "yy", "xy")])
    total = {c: F.col(c * 2) - F.try_divide(F.col(c) * F.col(c), F.col("n")) for c in "xy"}
    varies = (total["x"] > 1e-12 * F.col("xx")) & (total["y"] > 1e-12 * F.col("yy"))
    corr = F.try_divide(F.col("xy") - F.try_divide(F.col("x") * F.col("y"), F.col("n")), F.sqrt(total["x"]) * F.sqrt(total["y"]))
    found = sums.select("i", "j", F.when((F.col("n") >= 2) & varies, corr).alias("corr"))
    spine = spark.createDataFrame([(i, j, a, b) for i, a in enumerate(names) for j, b in enumerate(names)], "i long, j long, col_a string, col_b string")
    return spine.join(found, ["i", "j"], "left").select("col_a", "col_b", "corr")
