"""Shipment profiling, sampling and delay statistics over the ``shipments`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.calendar import weekday
from tabulon.functions.hashing import unit_draw
from tabulon.functions.numerals import day_prefix, decimal_numeral
from tabulon.operators import freight, profiling, series
from tabulon.sources.tables import read_table

SEED = 2018
RATE_ATTRIBUTES = ["OrgState", "DestState", "ServiceLevel", "ShipmentDirection", "Has_Hazmat", "Has_LiftGate",
                   "CarrierCode"]
CATEGORY_COLUMNS = ["OrgState", "DestState", "ShipmentDirection", "ServiceLevel", "MaxFreightClass", "CarrierCode"]
CORRELATION_COLUMNS = ["Priorityid", "TotalFreightCost", "MaxFreightClass", "Total_Pieces", "Total_Pallets",
                       "Total_Weight", "Has_Hazmat", "Has_LiftGate", "is_Holiday", "PickUpDay", "PickUpMonth",
                       "ConRetraso"]


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments").select(*freight.SHIPMENT_COLUMNS)


def _numeric(name: str):
    """Numeric view of a shipment column: text columns count only when they are plain decimal numerals."""
    if name in ("Total_Weight", "MaxFreightClass"):
        return decimal_numeral(name)
    return F.col(name).cast("double")


def shipment_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed and total shipments per value of seven attributes, in one pass."""
    df = freight.trim_states(shipments(spark, data_dir))
    return profiling.attribute_rates(df, RATE_ATTRIBUTES, F.col("ConRetraso") == 1, F.col("PickupDate").isNotNull())


def shipment_route_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed and total shipments per route, from one state to another; a null state is a value of its own."""
    return freight.trim_states(shipments(spark, data_dir)).groupBy("OrgState", "DestState").agg(
        F.count_if(F.col("ConRetraso") == 1).alias("delayed"), F.count("PickupDate").alias("total"))


def carrier_delay_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's delays beside those that its mix of services, lift gates and months would lead one to expect.

    ``expected`` adds up the delay rates, over all carriers, of the groups that its shipments belong to.
    """
    group = ["ServiceLevel", "Has_LiftGate", "PickUpMonth"]
    once = shipments(spark, data_dir).where(F.col("ConRetraso").isin(0, 1)).dropDuplicates(["load_id"])
    cells = once.groupBy("CarrierCode", *group).agg(F.count(F.lit(1)).alias("n"), F.sum("ConRetraso").alias("late"))
    rate = cells.groupBy(*group).agg((F.sum("late") / F.sum("n")).alias("rate"))
    same = [cells[c].eqNullSafe(rate[c]) for c in group]
    rated = cells.join(rate, same).groupBy("CarrierCode").agg(
        F.sum("n").alias("shipments"), F.sum("late").alias("delayed"), F.sum(F.col("n") * F.col("rate")).alias("expected"))
    return rated.withColumn("ratio", F.try_divide("delayed", "expected"))


def shipment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values and distinct values per column, plus the latest pickup day."""
    df = shipments(spark, data_dir)
    return profiling.column_profile(df, {"latest_pickup": F.max(day_prefix("PickupDate"))})


def freight_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of cost, pieces, pallets and weight."""
    cols = {c: _numeric(c) for c in ["TotalFreightCost", "Total_Pieces", "Total_Pallets", "Total_Weight"]}
    return profiling.describe_numeric(shipments(spark, data_dir), cols)


def freight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of freight cost and weight."""
    cols = {c: _numeric(c) for c in ["TotalFreightCost", "Total_Weight"]}
    return profiling.equal_width_histogram(shipments(spark, data_dir), cols, bins=10)


def freight_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of freight cost by pickup year and by pickup month, in one pass per stage."""
    df = shipments(spark, data_dir).select(F.col("TotalFreightCost").cast("double").alias("cost"),
                                           day_prefix("PickupDate").alias("day"))
    df = df.where(F.col("day").isNotNull())
    tagged = df.select("cost", F.explode(F.array(
        F.struct(F.lit("year").alias("grain"), F.year("day").alias("period")),
        F.struct(F.lit("month").alias("grain"), F.month("day").alias("period")))).alias("g")).select(
        "g.grain", "g.period", "cost")
    return profiling.box_stats(tagged, ["grain", "period"], "cost")


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of freight cost and weight, overall and per delay label."""
    cols = {c: _numeric(c) for c in ["TotalFreightCost", "Total_Weight"]}
    label = F.when(F.col("ConRetraso").isin(0, 1), F.col("ConRetraso"))
    return profiling.gaussian_kde(shipments(spark, data_dir), cols, label, grid=100)


def freight_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of twelve numeric attributes (144 ordered pairs)."""
    return profiling.correlation_matrix(shipments(spark, data_dir), {c: _numeric(c) for c in CORRELATION_COLUMNS})


def _daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    df = shipments(spark, data_dir).select(day_prefix("PickupDate").alias("day"), "ConRetraso")
    return (df.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.count_if(F.col("ConRetraso") == 1).alias("delayed")))


def delay_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed shipments per calendar day with a centred 30-day rolling sum.

    The ordered window runs over one row per day (the aggregated calendar), not over shipments.
    """
    daily = _daily_delays(spark, data_dir).withColumn("_series", F.lit(1))
    dense = series.dense_daily(daily, ["_series"], "day", "delayed")
    return (series.centred_rolling_sum(dense, ["_series"], "day", "delayed", 30, "rolling_30")
            .select("day", F.col("delayed").cast("bigint").alias("delayed"),
                    F.col("rolling_30").cast("bigint").alias("rolling_30")))


def delay_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily delayed shipments by weekday and by month, over days with shipments."""
    daily = _daily_delays(spark, data_dir)
    tagged = daily.select("delayed", F.explode(F.array(
        F.struct(F.lit("weekday").alias("grain"), weekday("day").alias("bucket")),
        F.struct(F.lit("month").alias("grain"), F.month("day").alias("bucket")))).alias("g"))
    return tagged.groupBy(F.col("g.grain").alias("grain"), F.col("g.bucket").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("delayed").alias("mean_daily"))


def shipment_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments strictly inside the caps on weight, cost, pieces and pallets (unreadable values fail)."""
    df = shipments(spark, data_dir)
    # a null comparison fails the filter; plain comparisons on stored columns reach the Parquet scan
    keep = ((F.col("TotalFreightCost") < 2000) & (F.col("Total_Pieces") < 500) & (F.col("Total_Pallets") < 10)
            & (decimal_numeral("Total_Weight") < 20000))
    return df.where(keep).select(
        "load_id", "OrgState", "DestState", "TotalFreightCost", "Total_Pieces", "Total_Pallets", "Total_Weight",
        "CarrierCode", "PickupDate", "ConRetraso")


def shipment_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """A reproducible sample keyed on load_id: repeated rows are kept or dropped together."""
    df = shipments(spark, data_dir)
    return df.where(unit_draw("load_id", seed) < fraction).select(
        "load_id", "OrgState", "CarrierCode", "PickupDate", "ConRetraso")


def shipment_split(spark: SparkSession, data_dir: str, train_fraction: float = 0.7, seed: int = SEED) -> DataFrame:
    """Every shipment assigned to 'train' or 'test' by its key."""
    df = shipments(spark, data_dir)
    return df.select("load_id", F.when(unit_draw("load_id", seed) < train_fraction, "train")
                     .otherwise("test").alias("split"))


def shipment_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each categorical value by descending frequency (states trimmed)."""
    df = freight.trim_states(shipments(spark, data_dir))
    return profiling.frequency_index(df, CATEGORY_COLUMNS).select("column_name", "value", "frequency", "idx")


# ---- DuckDB statements used as independent checks ----

CARRIER_BENCHMARK_SQL = """
WITH once AS (SELECT DISTINCT load_id, CarrierCode, ServiceLevel, Has_LiftGate, PickUpMonth, ConRetraso FROM shipments WHERE ConRetraso IN (0, 1)),
rated AS (SELECT *, AVG(ConRetraso) OVER (PARTITION BY ServiceLevel, Has_LiftGate, PickUpMonth) AS rate FROM once)
SELECT CarrierCode, COUNT(*) AS shipments, CAST(SUM(ConRetraso) AS BIGINT) AS delayed, SUM(rate) AS expected,
       CASE WHEN SUM(rate) <> 0 THEN SUM(ConRetraso) / SUM(rate) END AS ratio
FROM rated GROUP BY CarrierCode
"""

_NUM = "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END"
_DAY = ("CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END")


def _sql_num(c: str) -> str:
    return _NUM.format(c=c) if c in ("Total_Weight", "MaxFreightClass") else f"CAST({c} AS DOUBLE)"


def _sql_attr(c: str) -> str:
    return f"trim({c})" if c in ("OrgState", "DestState") else f"CAST({c} AS VARCHAR)"


DELAY_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS attribute, {_sql_attr(a)} AS value, COUNT(*) FILTER (WHERE ConRetraso = 1) AS delayed, "
    f"COUNT(PickupDate) AS total FROM shipments GROUP BY 2" for a in RATE_ATTRIBUTES)

SHIPMENT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count, (SELECT MAX({_DAY.format(c='PickupDate')}) FROM shipments) AS latest_pickup "
    f"FROM shipments" for c in freight.SHIPMENT_COLUMNS)

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min, "
    f"quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, MAX(v) AS max "
    f"FROM (SELECT {_sql_num(c)} AS v FROM shipments) t"
    for c in ["TotalFreightCost", "Total_Pieces", "Total_Pallets", "Total_Weight"])

HISTOGRAM_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, CAST(b.range AS INTEGER) AS bin, lo + (b.range - 1) * (hi - lo) / 10 AS lower,
       lo + b.range * (hi - lo) / 10 AS upper,
       (SELECT COUNT(*) FROM (SELECT {_sql_num(c)} AS v FROM shipments) t WHERE v IS NOT NULL AND
          (CASE WHEN hi = lo THEN 1 ELSE LEAST(CAST(FLOOR((v - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END) = b.range
       ) AS count
FROM (SELECT MIN(v) AS lo, MAX(v) AS hi FROM (SELECT {_sql_num(c)} AS v FROM shipments) t WHERE v IS NOT NULL) m,
     range(1, 11) b
WHERE lo IS NOT NULL""" for c in ["TotalFreightCost", "Total_Weight"])

BOX_STATS_SQL = f"""
WITH base AS (
  SELECT CAST(TotalFreightCost AS DOUBLE) AS cost, {_DAY.format(c='PickupDate')} AS day FROM shipments
), tagged AS (
  SELECT 'year' AS grain, year(day) AS period, cost FROM base WHERE cost IS NOT NULL AND day IS NOT NULL
  UNION ALL
  SELECT 'month', month(day), cost FROM base WHERE cost IS NOT NULL AND day IS NOT NULL
), q AS (
  SELECT grain, period, COUNT(*) AS n, quantile_cont(cost, 0.25) AS q1, quantile_cont(cost, 0.5) AS median,
         quantile_cont(cost, 0.75) AS q3
  FROM tagged GROUP BY grain, period
)
SELECT q.grain, CAST(q.period AS INTEGER) AS period, q.n, q.q1, q.median, q.q3,
       MIN(cost) FILTER (WHERE cost >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
       MAX(cost) FILTER (WHERE cost <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
       COUNT(*) FILTER (WHERE cost < q1 - 1.5 * (q3 - q1) OR cost > q3 + 1.5 * (q3 - q1)) AS outliers
FROM tagged JOIN q USING (grain, period)
GROUP BY q.grain, q.period, q.n, q.q1, q.median, q.q3
"""

DENSITY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, g.label, CAST(r.range AS INTEGER) AS grid_pos, m.lo + r.range * (m.hi - m.lo) / 99 AS x,
       SUM(EXP(-0.5 * POWER((m.lo + r.range * (m.hi - m.lo) / 99 - lv.v) / g.h, 2))) / (g.h * SQRT(2 * PI()) * g.n)
         AS density
FROM (SELECT 'all' AS label, v FROM (SELECT {_sql_num(c)} AS v FROM shipments) a WHERE v IS NOT NULL
      UNION ALL
      SELECT CAST(ConRetraso AS VARCHAR), v FROM (SELECT {_sql_num(c)} AS v, ConRetraso FROM shipments) b
      WHERE v IS NOT NULL AND ConRetraso IN (0, 1)) lv
JOIN (SELECT label, COUNT(*) AS n, STDDEV_SAMP(v) * POWER(COUNT(*), -0.2) AS h FROM (
        SELECT 'all' AS label, v FROM (SELECT {_sql_num(c)} AS v FROM shipments) a WHERE v IS NOT NULL
        UNION ALL
        SELECT CAST(ConRetraso AS VARCHAR), v FROM (SELECT {_sql_num(c)} AS v, ConRetraso FROM shipments) b
        WHERE v IS NOT NULL AND ConRetraso IN (0, 1)) z GROUP BY label) g ON g.label = lv.label
CROSS JOIN (SELECT MIN(v) AS lo, MAX(v) AS hi FROM (SELECT {_sql_num(c)} AS v FROM shipments) t) m
CROSS JOIN range(0, 100) r
WHERE g.n >= 2 AND g.h > 0
GROUP BY g.label, r.range, m.lo, m.hi, g.h, g.n""" for c in ["TotalFreightCost", "Total_Weight"])

CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 "
    f"AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / SQRT(regr_sxx(y, x) * regr_syy(y, x)) END AS corr "
    f"FROM (SELECT {_sql_num(a)} AS x, {_sql_num(b)} AS y FROM shipments) t"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

DELAY_ROLLING_SQL = f"""
WITH d AS (
  SELECT {_DAY.format(c='PickupDate')} AS day, COUNT(*) FILTER (WHERE ConRetraso = 1) AS delayed
  FROM shipments WHERE {_DAY.format(c='PickupDate')} IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
), dense AS (
  SELECT cal.day, COALESCE(d.delayed, 0) AS delayed FROM cal LEFT JOIN d USING (day)
)
SELECT day, CAST(delayed AS BIGINT) AS delayed,
       CAST(CASE WHEN COUNT(*) OVER w = 30 THEN SUM(delayed) OVER w END AS BIGINT) AS rolling_30
FROM dense WINDOW w AS (ORDER BY day ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
"""

DELAY_WEEKDAY_SQL = f"""
WITH d AS (
  SELECT {_DAY.format(c='PickupDate')} AS day, COUNT(*) FILTER (WHERE ConRetraso = 1) AS delayed
  FROM shipments WHERE {_DAY.format(c='PickupDate')} IS NOT NULL GROUP BY 1
)
SELECT 'weekday' AS grain, CAST(isodow(day) - 1 AS INTEGER) AS bucket, COUNT(*) AS days, AVG(delayed) AS mean_daily
FROM d GROUP BY 2
UNION ALL
SELECT 'month', CAST(month(day) AS INTEGER), COUNT(*), AVG(delayed) FROM d GROUP BY 2
"""

OUTLIER_FILTER_SQL = f"""
SELECT load_id, OrgState, DestState, TotalFreightCost, Total_Pieces, Total_Pallets, Total_Weight, CarrierCode,
       PickupDate, ConRetraso
FROM shipments
WHERE {_NUM.format(c='Total_Weight')} < 20000 AND TotalFreightCost < 2000 AND Total_Pieces < 500 AND Total_Pallets < 10
"""

_U = "CAST(('0x' || substr(md5(CAST(load_id AS VARCHAR) || ':2018'), 1, 8)) AS UBIGINT) / 4294967296.0"

SAMPLE_SQL = f"SELECT load_id, OrgState, CarrierCode, PickupDate, ConRetraso FROM shipments WHERE {_U} < 0.01"

SPLIT_SQL = f"SELECT load_id, CASE WHEN {_U} < 0.7 THEN 'train' ELSE 'test' END AS split FROM shipments"

CATEGORY_INDEX_SQL = "WITH long AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_sql_attr(c)} AS value FROM shipments" for c in CATEGORY_COLUMNS) + """)
SELECT column_name, value, COUNT(*) AS frequency,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY COUNT(*) DESC, value) - 1 AS INTEGER) AS idx
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
"""

ROUTE_DELAY_RATES_SQL = """
SELECT trim(OrgState) AS OrgState, trim(DestState) AS DestState,
       count(*) FILTER (WHERE ConRetraso = 1) AS delayed, count(PickupDate) AS total
FROM shipments GROUP BY 1, 2
"""
