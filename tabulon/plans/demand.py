"""Pickup demand study over ``pickup_requests``: per-carrier and all-carrier daily series, calendars, rolling
sums, period means, seasonal profiles, Box-Cox, moving-average forecast and stationarity checks."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.calendar import weekday
from tabulon.operators import forecast, series
from tabulon.sources.tables import read_table

ALL = "ALL"


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pickup_requests").select("request_id", "PickupDate", "Carrier", "quantity")


def daily_totals(req: DataFrame) -> DataFrame:
    """Per series (each carrier, plus 'ALL' over every row) and observed day: summed quantity and requests.

    Each row feeds two series through a two-element explode; partial aggregation keeps the 'ALL' series (which
    holds every row) from concentrating raw rows in one task.
    """
    series_names = F.when(F.col("Carrier").isNotNull(), F.array(F.col("Carrier"), F.lit(ALL))).otherwise(
        F.array(F.lit(ALL)))
    tagged = req.select(F.explode(series_names).alias("carrier"), F.to_date("PickupDate").alias("day"), "quantity")
    return tagged.groupBy("carrier", "day").agg(F.sum("quantity").cast("bigint").alias("quantity"),
                                                F.count(F.lit(1)).alias("requests"))


def daily_pickup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads requested per carrier and per day, plus the all-carrier series, on observed days."""
    return daily_totals(requests(spark, data_dir))


def carrier_share(req: DataFrame, main: int = 5) -> DataFrame:
    """Each carrier's share of the loads of every day it has requests on, marking the carriers with the most loads.

    Requests without a carrier count towards the day only. The share is null where the day's sum isn't above 0. Carriers
    with equal sums rank by name, those without any quantity last.
    """
    daily = req.groupBy(F.col("Carrier").alias("carrier"), F.to_date("PickupDate").alias("day")).agg(
        F.sum("quantity").cast("bigint").alias("quantity"))
    of_day = F.sum("quantity").over(Window.partitionBy("day"))  # a row per carrier
    shares = daily.withColumn("share", F.when(of_day > 0, F.col("quantity") / of_day)).where("carrier is not null")
    largest = (req.where("Carrier is not null").groupBy(F.col("Carrier").alias("carrier")).agg(F.sum("quantity").alias("all"))
               .orderBy(F.desc_nulls_last("all"), "carrier").limit(main).select("carrier", F.lit(True).alias("main")))
    return shares.join(F.broadcast(largest), "carrier", "left").select(
        "carrier", "day", "quantity", "share", F.coalesce("main", F.lit(False)).alias("main"))


def pickup_carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of the day's loads over time, with the five main carriers marked."""
    return carrier_share(requests(spark, data_dir))


def _dense(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_totals(requests(spark, data_dir)).select(
        "carrier", "day", F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity"))
    return series.dense_daily(daily, ["carrier"], "day", "quantity")


def pickup_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per series on a dense calendar; days without requests are 0."""
    return _dense(spark, data_dir)


def pickup_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 30-day rolling demand per series (null near the series ends)."""
    rolled = series.centred_rolling_sum(_dense(spark, data_dir), ["carrier"], "day", "quantity", 30, "rolling_30")
    return rolled.select("carrier", "day", "quantity", F.col("rolling_30").cast("bigint").alias("rolling_30"))


def monthly_means(req: DataFrame) -> DataFrame:
    """Monthly mean of observed daily quantities per series, on a month spine (empty months null)."""
    daily = daily_totals(req)
    return series.period_means(daily, ["carrier"], "day", "quantity", "month")


def pickup_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """grain 'month': mean daily demand per series; grain 'year': mean request size per carrier."""
    req = requests(spark, data_dir)
    month = monthly_means(req).select(F.lit("month").alias("grain"), "carrier", "period_end", "mean")
    rows = req.where(F.col("Carrier").isNotNull()).select(F.col("Carrier").alias("carrier"),
                                                          F.to_date("PickupDate").alias("day"), "quantity")
    year = series.period_means(rows, ["carrier"], "day", "quantity", "year").select(
        F.lit("year").alias("grain"), "carrier", "period_end", "mean")
    return month.unionByName(year)


def pickup_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean observed daily demand per series by weekday (0 = Monday) and by month of year."""
    daily = daily_totals(requests(spark, data_dir)).where(F.col("quantity").isNotNull())
    tagged = daily.select("carrier", "quantity", F.explode(F.array(
        F.struct(F.lit("weekday").alias("grain"), weekday("day").alias("bucket")),
        F.struct(F.lit("month").alias("grain"), F.month("day").alias("bucket")))).alias("g"))
    return tagged.groupBy("carrier", F.col("g.grain").alias("grain"), F.col("g.bucket").cast("int").alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("days"), F.avg("quantity").alias("mean_daily"))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null monthly means per series: (carrier, period_end, mean)."""
    return monthly_means(requests(spark, data_dir)).where(F.col("mean").isNotNull())


def pickup_seasonal_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of monthly means per month of year with a normal 95% band, per series."""
    m = monthly_series(spark, data_dir)
    agg = m.groupBy("carrier", F.month("period_end").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("mean").alias("mean"), F.stddev_samp("mean").alias("std"))
    half = 1.96 * F.col("std") / F.sqrt(F.col("n"))
    return agg.select("carrier", "month", "n", "mean", "std", (F.col("mean") - half).alias("lower"),
                      (F.col("mean") + half).alias("upper"))


def bootstrap_band(daily: DataFrame, keys: list[str], value: str, day: str, resamples: int = 2000) -> DataFrame:
    """(keys, days, mean_daily, lower, upper): each group's mean with the 2.5% and 97.5% points of means over resampled days.

    A group holds one value for each day, so it is bounded by the calendar. Its resamples are drawn in order of the days, with a
    seed from its keys: a rerun and another order of the rows give the same band.
    """
    def band(group):
        group = group.sort_values(day)
        values = group[value].to_numpy(float)
        draw = np.random.default_rng(crc32(repr([str(group[k].iloc[0]) for k in keys]).encode()))
        means = np.array([values[draw.integers(0, len(values), len(values))].mean() for _ in range(resamples)])
        lower, upper = np.clip(np.quantile(means, [0.025, 0.975]), values.min(), values.max())
        return group[keys].head(1).assign(days=len(values), mean_daily=values.mean(), lower=lower, upper=upper)

    kinds = ", ".join(f"{k} {daily.schema[k].dataType.simpleString()}" for k in keys)
    return daily.select(*keys, day, F.col(value).cast("double").alias(value)).groupBy(*keys).applyInPandas(
        band, f"{kinds}, days long, mean_daily double, lower double, upper double")


def pickup_bootstrap_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean observed daily demand per series and month of year, with a band that assumes no normal distribution."""
    daily = daily_totals(requests(spark, data_dir)).where(F.col("quantity").isNotNull())
    return bootstrap_band(daily.withColumn("month", F.month("day")), ["carrier", "month"], "quantity", "day")


def pickup_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday (0 = Monday) and weekend flag of every request."""
    req = requests(spark, data_dir)
    wd = weekday("PickupDate")
    return req.select("request_id", F.year("PickupDate").alias("year"), F.month("PickupDate").alias("month"),
                      F.dayofmonth("PickupDate").alias("day"), wd.alias("weekday"), (wd >= 5).alias("weekend"))


def pickup_pre2020_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-carrier daily demand for years before 2020 (the filter is pushed into the scan)."""
    req = requests(spark, data_dir).where(F.col("PickupDate") < F.lit("2020-01-01").cast("timestamp_ntz"))
    return req.groupBy(F.to_date("PickupDate").alias("day")).agg(
        F.sum("quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("requests"))


def pickup_boxcox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox power per series of monthly means, and the transformed series."""
    return forecast.fit_boxcox(monthly_series(spark, data_dir), "carrier", "period_end", "mean")


def pickup_ma_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward three-month moving-average forecast of monthly mean demand."""
    m = monthly_series(spark, data_dir).withColumnRenamed("mean", "actual")
    return forecast.moving_average_forecast(m, ["carrier"], "period_end", "actual", 3)


def pickup_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R-squared of the moving-average forecast per series."""
    return forecast.regression_metrics(pickup_ma_forecast(spark, data_dir), ["carrier"], "actual", "forecast")


def pickup_split_half_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and variance of the first and second half of each monthly series."""
    return forecast.split_half_stats(monthly_series(spark, data_dir), ["carrier"], "period_end", "mean")


def pickup_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test per monthly series: statistic, p-value, lag used, critical values."""
    return forecast.adf_by_series(monthly_series(spark, data_dir), "carrier", "period_end", "mean")


def demand_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole demand study as one long table (section, carrier, metric, value) per series."""
    req = requests(spark, data_dir)
    daily = daily_totals(req)
    parts = [
        daily.groupBy("carrier").agg(F.count(F.lit(1)).alias("days"), F.avg("quantity").alias("mean_daily"),
                                     F.sum("requests").alias("requests"))
        .select("carrier", F.expr("stack(3, 'days', cast(days as double), 'mean_daily', mean_daily, "
                                  "'requests', cast(requests as double)) as (metric, value)"))
        .withColumn("section", F.lit("daily")),
        pickup_boxcox(spark, data_dir).groupBy("carrier").agg(F.first("lambda").alias("value"))
        .select("carrier", F.lit("lambda").alias("metric"), "value").withColumn("section", F.lit("boxcox")),
        pickup_forecast_error(spark, data_dir)
        .select("carrier", F.expr("stack(3, 'mse', mse, 'rmse', rmse, 'r2', r2) as (metric, value)"))
        .withColumn("section", F.lit("moving_average")),
        pickup_adf_test(spark, data_dir)
        .select("carrier", F.expr("stack(4, 'statistic', statistic, 'p_value', p_value, "
                                  "'used_lag', cast(used_lag as double), 'crit_1', crit_1) as (metric, value)"))
        .withColumn("section", F.lit("adf")),
        pickup_split_half_stats(spark, data_dir)
        .select("carrier", F.concat(F.lit("half"), F.col("half").cast("string"), F.lit("_mean")).alias("metric"),
                F.col("mean").alias("value")).withColumn("section", F.lit("split_half")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "carrier", "metric", "value")


# ---- DuckDB statements used as independent checks ----

_DAILY_SQL = """
SELECT carrier, day, CAST(SUM(quantity) AS BIGINT) AS quantity, COUNT(*) AS requests FROM (
  SELECT Carrier AS carrier, CAST(PickupDate AS DATE) AS day, quantity FROM pickup_requests WHERE Carrier IS NOT NULL
  UNION ALL
  SELECT 'ALL', CAST(PickupDate AS DATE), quantity FROM pickup_requests
) t GROUP BY carrier, day
"""
DAILY_TOTALS_SQL = _DAILY_SQL

DAILY_CALENDAR_SQL = f"""
WITH d AS ({_DAILY_SQL}),
b AS (SELECT carrier, MIN(day) AS f, MAX(day) AS l FROM d GROUP BY carrier),
cal AS (SELECT carrier, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT cal.carrier, cal.day, CAST(COALESCE(d.quantity, 0) AS BIGINT) AS quantity
FROM cal LEFT JOIN d USING (carrier, day)
"""

ROLLING_SQL = f"""
SELECT carrier, day, quantity,
       CAST(CASE WHEN COUNT(*) OVER w = 30 THEN SUM(quantity) OVER w END AS BIGINT) AS rolling_30
FROM ({DAILY_CALENDAR_SQL}) c
WINDOW w AS (PARTITION BY carrier ORDER BY day ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
"""

_MONTH_SQL = f"""
WITH d AS ({_DAILY_SQL}),
m AS (SELECT carrier, last_day(day) AS period_end, AVG(quantity) AS mean FROM d GROUP BY carrier, last_day(day)),
b AS (SELECT carrier, MIN(day) AS f, MAX(day) AS l FROM d GROUP BY carrier),
sp AS (SELECT carrier, last_day(CAST(unnest(generate_series(date_trunc('month', f), date_trunc('month', l),
                                                      INTERVAL 1 MONTH)) AS DATE)) AS period_end FROM b)
SELECT sp.carrier, sp.period_end, m.mean FROM sp LEFT JOIN m USING (carrier, period_end)
"""

PERIOD_MEANS_SQL = f"""
SELECT 'month' AS grain, carrier, period_end, mean FROM ({_MONTH_SQL}) mm
UNION ALL
SELECT 'year', sp.carrier, sp.period_end, y.mean FROM (
  SELECT carrier, make_date(CAST(unnest(generate_series(f, l)) AS INTEGER), 12, 31) AS period_end FROM (
    SELECT Carrier AS carrier, MIN(year(PickupDate)) AS f, MAX(year(PickupDate)) AS l FROM pickup_requests
    WHERE Carrier IS NOT NULL GROUP BY Carrier) b) sp
LEFT JOIN (SELECT Carrier AS carrier, make_date(year(PickupDate), 12, 31) AS period_end, AVG(quantity) AS mean
           FROM pickup_requests WHERE Carrier IS NOT NULL GROUP BY 1, 2) y USING (carrier, period_end)
"""

SEASONAL_PROFILE_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT carrier, 'weekday' AS grain, CAST(isodow(day) - 1 AS INTEGER) AS bucket, COUNT(*) AS days,
       AVG(quantity) AS mean_daily FROM d WHERE quantity IS NOT NULL GROUP BY carrier, 3
UNION ALL
SELECT carrier, 'month', CAST(month(day) AS INTEGER), COUNT(*), AVG(quantity) FROM d WHERE quantity IS NOT NULL
GROUP BY carrier, 3
"""

_MONTHLY_SERIES_SQL = f"SELECT carrier, period_end, mean FROM ({_MONTH_SQL}) mm WHERE mean IS NOT NULL"

SEASONAL_BAND_SQL = f"""
SELECT carrier, CAST(month(period_end) AS INTEGER) AS month, COUNT(*) AS n, AVG(mean) AS mean,
       STDDEV_SAMP(mean) AS std, AVG(mean) - 1.96 * STDDEV_SAMP(mean) / SQRT(COUNT(*)) AS lower,
       AVG(mean) + 1.96 * STDDEV_SAMP(mean) / SQRT(COUNT(*)) AS upper
FROM ({_MONTHLY_SERIES_SQL}) s GROUP BY carrier, 2
"""

CALENDAR_FEATURES_SQL = """
SELECT request_id, CAST(year(PickupDate) AS INTEGER) AS year, CAST(month(PickupDate) AS INTEGER) AS month,
       CAST(day(PickupDate) AS INTEGER) AS day, CAST(isodow(PickupDate) - 1 AS INTEGER) AS weekday,
       isodow(PickupDate) - 1 >= 5 AS weekend
FROM pickup_requests
"""

PRE2020_SQL = """
SELECT CAST(PickupDate AS DATE) AS day, CAST(SUM(quantity) AS BIGINT) AS quantity, COUNT(*) AS requests
FROM pickup_requests WHERE year(PickupDate) < 2020 GROUP BY 1
"""

MA_FORECAST_SQL = f"""
SELECT carrier, period_end, mean AS actual,
       CASE WHEN COUNT(mean) OVER w = 3 THEN AVG(mean) OVER w END AS forecast
FROM ({_MONTHLY_SERIES_SQL}) s
WINDOW w AS (PARTITION BY carrier ORDER BY period_end ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""

FORECAST_ERROR_SQL = f"""
SELECT carrier, COUNT(*) AS n, AVG(POWER(actual - forecast, 2)) AS mse, SQRT(AVG(POWER(actual - forecast, 2))) AS rmse,
       CASE WHEN VAR_POP(actual) * COUNT(*) > 0
            THEN 1 - SUM(POWER(actual - forecast, 2)) / (VAR_POP(actual) * COUNT(*)) END AS r2
FROM ({MA_FORECAST_SQL}) f WHERE forecast IS NOT NULL GROUP BY carrier
"""

SPLIT_HALF_SQL = f"""
WITH s AS (
  SELECT carrier, mean, ROW_NUMBER() OVER (PARTITION BY carrier ORDER BY period_end) AS pos,
         COUNT(*) OVER (PARTITION BY carrier) AS n
  FROM ({_MONTHLY_SERIES_SQL}) x
)
SELECT carrier, CASE WHEN pos <= ROUND_EVEN(n / 2.0, 0) THEN 1 ELSE 2 END AS half, COUNT(*) AS n_half,
       AVG(mean) AS mean, VAR_SAMP(mean) AS var
FROM s GROUP BY 1, 2
"""

CARRIER_SHARE_SQL = """
WITH days AS (SELECT CAST(PickupDate AS DATE) AS day, sum(quantity) AS loads FROM pickup_requests GROUP BY 1),
carriers AS (SELECT Carrier, row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, Carrier) <= 5 AS main
             FROM pickup_requests WHERE Carrier IS NOT NULL GROUP BY 1),
daily AS (SELECT Carrier, CAST(PickupDate AS DATE) AS day, sum(quantity) AS quantity FROM pickup_requests GROUP BY 1, 2)
SELECT Carrier AS carrier, day, CAST(quantity AS BIGINT) AS quantity,
       CASE WHEN loads > 0 THEN CAST(quantity AS DOUBLE) / CAST(loads AS DOUBLE) END AS share, main
FROM daily JOIN days USING (day) JOIN carriers USING (Carrier)
"""
