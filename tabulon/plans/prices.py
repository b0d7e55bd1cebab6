"""Market price series over ``price_ticks``: daily means, chronological split, train-fitted min-max scaling,
lag pairs, look-back windows, forecast calendar and a recursive next-day forecaster."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.calendar import epoch_day
from tabulon.operators import series
from tabulon.session import cut_lineage, work_path
from tabulon.sources.tables import read_table

TRAIN_FRACTION = 0.9
LOOKBACK = 30
HORIZON = 30
CANDLE_VALUES = ["Open", "High", "Low", "Close", "volume_base", "volume_quote"]


def daily_means(ticks: DataFrame) -> DataFrame:
    """Mean non-null weighted price per market and UTC day; days without a value give no row."""
    vals = ticks.where(F.col("Weighted_Price").isNotNull()).select("market", epoch_day("Timestamp").alias("day"),
                                                                   "Weighted_Price")
    return vals.groupBy("market", "day").agg(F.avg("Weighted_Price").alias("price"),
                                             F.count(F.lit(1)).alias("ticks"))


def daily_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean weighted price per market from raw trade intervals."""
    ticks = read_table(spark, data_dir, "price_ticks").select("Timestamp", "market", "Weighted_Price")
    return daily_means(ticks)


def price_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price, volumes and volume-weighted price of each market and day with any value."""
    ticks = read_table(spark, data_dir, "price_ticks").select("Timestamp", "market", epoch_day("Timestamp").alias("day"), *CANDLE_VALUES)
    first = F.min(F.when(F.col("Open").isNotNull(), F.struct("Timestamp", F.col("Open").alias("price"))))
    last = F.max(F.when(F.col("Close").isNotNull(), F.struct("Timestamp", (-F.col("Close")).alias("price"))))  # the smallest of the latest
    return ticks.where(F.coalesce(*CANDLE_VALUES).isNotNull()).groupBy("market", "day").agg(
        first["price"].alias("open"), F.max("High").alias("high"), F.min("Low").alias("low"), (-last["price"]).alias("close"),
        F.sum("volume_base").alias("volume_base"), F.sum("volume_quote").alias("volume_quote")).withColumn(
        "vwap", F.try_divide("volume_quote", "volume_base"))


def price_ticks_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of the raw ticks: rows, missing and distinct values per column, latest tick day."""
    from tabulon.operators.profiling import column_profile
    ticks = read_table(spark, data_dir, "price_ticks")
    return column_profile(ticks, {"latest_day": F.max(epoch_day("Timestamp"))})


def chronological_split(daily: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """pos (1-based by day) and split: 'train' for pos <= floor(fraction*n), else 'test'."""
    pos = series.ordered_position(daily, ["market"], ["day"], "pos")
    return pos.withColumn("split", F.when(F.col("pos") <= F.floor(F.col("n") * F.lit(fraction)), "train")
                          .otherwise("test"))


def price_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's days split chronologically: first 90% train, the rest test."""
    return chronological_split(daily_price_means(spark, data_dir)).select(
        "market", "day", F.col("pos").cast("int").alias("pos"), "split")


def minmax_scaled(split: DataFrame) -> DataFrame:
    """Scale each market by min and max over its training days; reversible with lo + scaled*(hi - lo)."""
    bounds = split.where(F.col("split") == "train").groupBy("market").agg(F.min("price").alias("lo"),
                                                                          F.max("price").alias("hi"))
    joined = split.join(bounds, "market", "left")
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col("price") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return joined.withColumn("scaled", scaled)


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return minmax_scaled(chronological_split(daily_price_means(spark, data_dir)))


def price_minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices scaled to [0, 1] with bounds fitted on training days."""
    return _scaled(spark, data_dir).select("market", "day", "split", "price", "lo", "hi", "scaled")


def price_lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily price with the next observed day and price of the same market."""
    daily = daily_price_means(spark, data_dir)
    return series.next_observed(daily, ["market"], "day", {"day": "next_day", "price": "next_price"}).select(
        "market", "day", "price", "next_day", "next_price")


def lookback(scaled: DataFrame, length: int = LOOKBACK) -> DataFrame:
    """Windows of ``length`` previous scaled values and the next-day target, within each market and split."""
    rows = scaled.where(F.col("scaled").isNotNull())
    return series.lookback_windows(rows, ["market", "split"], "day", "scaled", length).select(
        "market", "split", "day", "inputs", "target")


def price_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day look-back input windows and next-day targets per market, inside each split."""
    return lookback(_scaled(spark, data_dir))


def future_calendar(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each market's last observed day (step 0) and the next ``horizon`` calendar days."""
    last = daily.groupBy("market").agg(F.max("day").alias("_last"))
    return last.select("market", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("step"), "_last").select(
        "market", F.col("step").cast("int").alias("step"), F.date_add("_last", F.col("step")).alias("day"))


def price_future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last observed day and the next 30 days per market."""
    return future_calendar(daily_price_means(spark, data_dir))


def _recursive_forecast(start: DataFrame, coefficients: list[float], intercept: float, horizon: int) -> DataFrame:
    """Feed each prediction back into the window for ``horizon`` steps, all inside one expression per market."""
    coef = F.array(*[F.lit(float(c)) for c in coefficients])

    def step(state, _i):
        pred = F.aggregate(F.arrays_zip(state["w"], coef), F.lit(float(intercept)),
                           lambda acc, p: acc + p["w"] * p["1"])
        return F.struct(F.concat(F.slice(state["w"], 2, len(coefficients) - 1), F.array(pred)).alias("w"),
                        F.concat(state["preds"], F.array(pred)).alias("preds"))

    init = F.struct(F.col("window").alias("w"), F.array().cast("array<double>").alias("preds"))
    final = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)
    return start.withColumn("preds", final["preds"])


def train_price_forecaster(spark: SparkSession, scaled: DataFrame, model_dir: str,
                           reg_params=(0.0, 1e-4, 1e-2)) -> tuple[DataFrame, DataFrame, dict]:
    """Fit linear next-day models on 'train' windows, choose by hold-out MSE, forecast recursively.

    Returns (forecast rows, candidate report, chosen setting). The chosen model is saved to ``model_dir``.
    Every market gets a forecast: a window shorter than 30 days is filled up with its oldest value, and a market
    without training days repeats its last price. Without any training window all markets do, and no model is saved.
    """
    windows = lookback(scaled).withColumn("features", array_to_vector("inputs"))
    train = windows.where(F.col("split") == "train")
    test = windows.where(F.col("split") == "test")
    report, best = [], (None, None, None)
    for reg in () if train.isEmpty() else reg_params:
        model = LinearRegression(featuresCol="features", labelCol="target", regParam=reg,
                                 elasticNetParam=0.0, standardization=False).fit(train)
        mse = {}
        for name, part in (("train", train), ("test", test)):
            scored = model.transform(part)
            mse[name] = scored.agg(F.avg(F.pow(F.col("prediction") - F.col("target"), 2))).first()[0]
        report.append((float(reg), mse["train"], mse["test"]))
        key = mse["test"] if mse["test"] is not None else mse["train"]
        if best[2] is None or (key is not None and key < best[0]):
            best = (key, reg, model)
    _, reg, model = best
    coefficients, intercept = [0.0] * (LOOKBACK - 1) + [1.0], 0.0  # repeats the last value
    if model is not None:
        model.write().overwrite().save(model_dir)
        chosen = LinearRegressionModel.load(model_dir)
        coefficients, intercept = chosen.coefficients.toArray().tolist(), chosen.intercept
    report_df = spark.createDataFrame(report, "reg_param double, train_mse double, test_mse double")

    recent = Window.partitionBy("market").orderBy(F.col("day").desc())
    last = (scaled.withColumn("_r", F.row_number().over(recent)).where(F.col("_r") <= LOOKBACK)
            .groupBy("market").agg(F.sort_array(F.collect_list(F.struct("day", "scaled", "price"))).alias("_w"),
                                   F.max("day").alias("last_day"), F.first("lo").alias("lo"),
                                   F.first("hi").alias("hi"))
            .withColumn("_known", F.transform("_w", lambda s: F.coalesce(s["scaled"], F.lit(0.0))))
            .withColumn("window", F.concat(F.array_repeat(F.get("_known", F.lit(0)), LOOKBACK - F.size("_known")), "_known"))
            .withColumn("last_price", F.element_at("_w", -1)["price"]))
    fc = _recursive_forecast(last, coefficients, intercept, HORIZON)
    def unscale(v):
        return (F.when(F.col("lo").isNull(), F.col("last_price")).when(F.col("hi") == F.col("lo"), F.col("lo"))
                .otherwise(F.col("lo") + v * (F.col("hi") - F.col("lo"))))

    steps = fc.select("market", "last_day", "last_price", "lo", "hi",
                      F.posexplode("preds").alias("i", "p")).select(
        "market", (F.col("i") + 1).cast("int").alias("step"), F.date_add("last_day", F.col("i") + 1).alias("day"),
        unscale(F.col("p")).alias("value"))
    step0 = last.select("market", F.lit(0).alias("step"), F.col("last_day").alias("day"),
                        F.col("last_price").alias("value"))
    return step0.unionByName(steps), report_df, {"reg_param": reg}


def price_forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn next-day price from 30-day windows, pick the best candidate on the hold-out, forecast 30 days."""
    out = work_path(spark, "models", "price_forecaster")
    daily = cut_lineage(spark, _scaled(spark, data_dir), "scaled-prices")  # fits and scores read days, not raw ticks
    forecast_rows, report, _ = train_price_forecaster(spark, daily, out + "/model")
    report.write.mode("overwrite").parquet(out + "/candidates")
    return forecast_rows


# ---- DuckDB statements used as independent checks ----

CANDLES_SQL = """
SELECT market, CAST(DATE '1970-01-01' + CAST(FLOOR(Timestamp / 86400) AS INTEGER) AS DATE) AS day,
       first(Open ORDER BY Timestamp, Open) FILTER (Open IS NOT NULL) AS open, max(High) AS high, min(Low) AS low,
       first(Close ORDER BY Timestamp DESC, Close) FILTER (Close IS NOT NULL) AS close,
       sum(volume_base) AS volume_base, sum(volume_quote) AS volume_quote,
       CASE WHEN sum(volume_base) <> 0 THEN sum(volume_quote) / sum(volume_base) END AS vwap
FROM price_ticks WHERE COALESCE(Open, High, Low, Close, volume_base, volume_quote) IS NOT NULL GROUP BY ALL
"""

DAILY_MEANS_SQL = """
SELECT market, CAST(DATE '1970-01-01' + CAST(FLOOR(Timestamp / 86400) AS INTEGER) AS DATE) AS day,
       AVG(Weighted_Price) AS price, COUNT(*) AS ticks
FROM price_ticks WHERE Weighted_Price IS NOT NULL GROUP BY 1, 2
"""

SPLIT_SQL = f"""
SELECT market, day, CAST(pos AS INTEGER) AS pos, CASE WHEN pos <= FLOOR(n * 0.9) THEN 'train' ELSE 'test' END AS split
FROM (SELECT market, day, ROW_NUMBER() OVER (PARTITION BY market ORDER BY day) AS pos,
             COUNT(*) OVER (PARTITION BY market) AS n FROM ({DAILY_MEANS_SQL}) d) t
"""

MINMAX_SQL = f"""
WITH s AS (
  SELECT d.market, d.day, d.price, CASE WHEN pos <= FLOOR(n * 0.9) THEN 'train' ELSE 'test' END AS split
  FROM (SELECT market, day, price, ROW_NUMBER() OVER (PARTITION BY market ORDER BY day) AS pos,
               COUNT(*) OVER (PARTITION BY market) AS n FROM ({DAILY_MEANS_SQL}) x) d
), b AS (SELECT market, MIN(price) AS lo, MAX(price) AS hi FROM s WHERE split = 'train' GROUP BY market)
SELECT s.market, s.day, s.split, s.price, b.lo, b.hi,
       CASE WHEN b.hi = b.lo THEN 0.0 ELSE (s.price - b.lo) / (b.hi - b.lo) END AS scaled
FROM s LEFT JOIN b USING (market)
"""

LAG_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT market, day, price, LEAD(day) OVER w AS next_day, LEAD(price) OVER w AS next_price
  FROM ({DAILY_MEANS_SQL}) d WINDOW w AS (PARTITION BY market ORDER BY day)) t
WHERE next_day IS NOT NULL
"""

LOOKBACK_SQL = f"""
SELECT market, split, day, inputs, target FROM (
  SELECT market, split, day, scaled AS target,
         list(scaled) OVER (PARTITION BY market, split ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS inputs
  FROM ({MINMAX_SQL}) m WHERE scaled IS NOT NULL) t
WHERE len(inputs) = 30
"""

_TICK_COLUMNS = ["Timestamp", "market", "Open", "High", "Low", "Close", "volume_base", "volume_quote", "Weighted_Price"]

TICKS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count, (SELECT MAX(CAST(DATE '1970-01-01' + CAST(FLOOR(Timestamp / 86400) "
    f"AS INTEGER) AS DATE)) FROM price_ticks) AS latest_day FROM price_ticks" for c in _TICK_COLUMNS)

FUTURE_CALENDAR_SQL = f"""
SELECT market, CAST(s.range AS INTEGER) AS step, CAST(last_day + CAST(s.range AS INTEGER) AS DATE) AS day
FROM (SELECT market, MAX(day) AS last_day FROM ({DAILY_MEANS_SQL}) d GROUP BY market) l, range(0, 31) s
"""
