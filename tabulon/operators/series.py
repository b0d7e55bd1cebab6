"""Keyed time series: dense calendars, centred rolling sums, period spines, seasonal profiles, chronological
splits, lag pairs and look-back windows.

Series are long tables (keys..., day, value). Every window is partitioned by the series keys, so series run in
parallel; a series is aggregated to its calendar grain before any ordered pass, which bounds a window partition
by the number of periods rather than the number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_daily(df: DataFrame, keys: list[str], day: str, value: str, fill=0) -> DataFrame:
    """Every calendar day from each series' first to last day; missing days get ``fill``."""
    bounds = df.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    spine = bounds.select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias(day))
    return (spine.join(df.select(*keys, day, value), [*keys, day], "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(fill).cast(df.schema[value].dataType))))


def centred_rolling_sum(df: DataFrame, keys: list[str], order: str, value: str, width: int = 30,
                        name: str = "rolling") -> DataFrame:
    """Sum over a centred window of ``width`` consecutive rows (offsets -width//2 .. width - width//2 - 1).

    Null unless the whole window lies inside the series.
    """
    before, after = width // 2, width - width // 2 - 1
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-before, after)
    return df.withColumn(name, F.when(F.count(F.lit(1)).over(w) == width, F.sum(value).over(w)))


def period_end(day: Column, grain: str) -> Column:
    """Last day of the month or year holding ``day``."""
    if grain == "month":
        return F.last_day(day)
    if grain == "year":
        return F.make_date(F.year(day), F.lit(12), F.lit(31))
    raise ValueError(f"unknown grain {grain}")


def period_spine(bounds: DataFrame, keys: list[str], grain: str, first: str = "_first",
                 last: str = "_last") -> DataFrame:
    """Every period end from each series' first to last period."""
    step = F.expr("INTERVAL 1 MONTH") if grain == "month" else F.expr("INTERVAL 1 YEAR")
    starts = F.sequence(F.trunc(F.col(first), grain), F.trunc(F.col(last), grain), step)
    return bounds.select(*keys, F.explode(starts).alias("_start")).select(
        *keys, period_end(F.col("_start"), grain).alias("period_end"))


def period_means(df: DataFrame, keys: list[str], day: str, value: str, grain: str) -> DataFrame:
    """Mean of non-null values per series and period, on a spine from first to last period (empty = null)."""
    tagged = df.withColumn("period_end", period_end(F.col(day), grain))
    means = tagged.groupBy(*keys, "period_end").agg(F.avg(value).alias("mean"))
    bounds = tagged.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    return period_spine(bounds, keys, grain).join(means, [*keys, "period_end"], "left")


def ordered_position(df: DataFrame, keys: list[str], order: list[str], name: str = "pos") -> DataFrame:
    """1-based position in each series, plus the series length ``n``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))


def next_observed(df: DataFrame, keys: list[str], order: str, cols: dict[str, str]) -> DataFrame:
    """Adds the next row's values (``{source: new_name}``) and drops each series' last row."""
    w = Window.partitionBy(*keys).orderBy(order)
    out = df.withColumns({**{new: F.lead(src).over(w) for src, new in cols.items()}, "_has_next": F.lead(F.lit(1)).over(w)})
    return out.where(F.col("_has_next").isNotNull()).drop("_has_next")


def lookback_windows(df: DataFrame, keys: list[str], order: str, value: str, length: int) -> DataFrame:
    """For each position with ``length`` earlier positions: inputs = the previous values (oldest first),
    target = the value there. The window frame is bounded, so memory per row is ``length`` values."""
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(-length, -1)
    return (df.withColumn("inputs", F.collect_list(value).over(frame))
            .where(F.size("inputs") == length)
            .withColumnRenamed(value, "target"))
