"""Per-series statistics and forecasts: Box-Cox power fit, walk-forward moving average, error metrics,
split-half stationarity check and the augmented Dickey-Fuller test.

Series are grouped by key, so thousands of series are fitted in parallel. The two maximum-likelihood / least
squares solves (Box-Cox, ADF) work on one short aggregated series per group (a few dozen monthly values) with
NumPy inside ``applyInPandas``; everything else is built-in window and aggregate expressions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# ---------------------------------------------------------------- Box-Cox

def _boxcox_llf(lam: float, x: np.ndarray) -> float:
    """Log-likelihood of a power; logs are centred and scaled so that large powers don't overflow."""
    logx = np.log(x)
    centred = logx - logx.mean()
    if abs(lam) < 1e-12:
        log_var = math.log(centred.var())
    else:
        powers = lam * centred
        top = powers.max() if powers.max() > 1 else 0.0
        var = (np.exp(powers - top) if top else np.expm1(powers)).var()
        if var <= 0:
            return -np.inf
        log_var = 2 * top + math.log(var) - 2 * math.log(abs(lam))
    return -logx.sum() - 0.5 * x.size * log_var


def boxcox_lambda(x: np.ndarray, reach: float = 10.0) -> float | None:
    """Maximum-likelihood Box-Cox power: coarse grid, then golden-section refinement around the best point.

    The grid starts at ``reach`` to either side of 0 and widens until the best point lies inside it.
    """
    x = np.asarray(x, dtype=float)
    if x.size < 2 or np.any(x <= 0) or np.all(x == x[0]):
        return None
    while True:
        grid = np.linspace(-reach, reach, 401)
        i = int(np.nanargmax([_boxcox_llf(g, x) for g in grid]))
        if 0 < i < grid.size - 1 or reach > 1e9:
            break
        reach *= 2
    a, b = grid[max(i - 1, 0)], grid[min(i + 1, grid.size - 1)]
    ratio = (math.sqrt(5) - 1) / 2
    c, d = b - ratio * (b - a), a + ratio * (b - a)
    fc, fd = _boxcox_llf(c, x), _boxcox_llf(d, x)
    for _ in range(200):
        if b - a < 1e-12:
            break
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - ratio * (b - a)
            fc = _boxcox_llf(c, x)
        else:
            a, c, fc = c, d, fd
            d = a + ratio * (b - a)
            fd = _boxcox_llf(d, x)
    return float((a + b) / 2)


def boxcox_transform(x: np.ndarray, lam: float) -> np.ndarray:
    return np.log(x) if abs(lam) < 1e-12 else np.expm1(lam * np.log(x)) / lam


def fit_boxcox(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Per series: lambda maximising the Box-Cox log-likelihood, and the transformed values.

    Series with a value <= 0 or fewer than 2 values give no rows. Columns (key, order, x, lambda, transformed).
    """
    out_schema = f"{key} string, {order} date, x double, lambda double, transformed double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        x = pdf[value].to_numpy(dtype=float)
        if x.size < 2 or np.any(x <= 0):
            return pd.DataFrame(columns=[key, order, "x", "lambda", "transformed"])
        lam = boxcox_lambda(x)
        transformed = boxcox_transform(x, lam) if lam is not None else np.full(x.size, np.nan)
        return pd.DataFrame({key: pdf[key].to_numpy(), order: pdf[order].to_numpy(), "x": x,
                             "lambda": lam if lam is not None else np.nan, "transformed": transformed})

    return df.select(key, order, value).groupBy(key).applyInPandas(fit, out_schema)


# ---------------------------------------------------------------- moving average and errors

def moving_average_forecast(df: DataFrame, keys: list[str], order: str, value: str, window: int = 3) -> DataFrame:
    """forecast = mean of the previous ``window`` actual values; null until that many exist."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-window, -1)
    return df.withColumn("forecast", F.when(F.count(value).over(w) == window, F.avg(value).over(w)))


def regression_metrics(df: DataFrame, keys: list[str], actual: str, predicted: str) -> DataFrame:
    """n, MSE, RMSE and R^2 = 1 - SSE/SST per group (R^2 null when SST = 0)."""
    rows = df.where(F.col(predicted).isNotNull() & F.col(actual).isNotNull())
    err = F.pow(F.col(actual) - F.col(predicted), 2)
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"), F.sum(err).alias("_sse"),
                                  (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"))
    return agg.select(*keys, "n", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def split_half_stats(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Mean and sample variance of the first k = round-half-even(n/2) values and of the rest, per series."""
    w = Window.partitionBy(*keys).orderBy(order)
    pos = (df.withColumn("_pos", F.row_number().over(w))
           .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    k = F.bround(F.col("_n") / F.lit(2.0), 0)
    halves = pos.withColumn("half", F.when(F.col("_pos") <= k, 1).otherwise(2))
    return halves.groupBy(*keys, "half").agg(F.count(F.lit(1)).alias("n_half"), F.avg(value).alias("mean"),
                                             F.var_samp(value).alias("var"))


# ---------------------------------------------------------------- augmented Dickey-Fuller

# MacKinnon (1994) response-surface coefficients for the p-value of the tau statistic, constant-only
# regression with one variable: bounds, switch point, and the small-p / large-p polynomial coefficients.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]
# MacKinnon (2010) critical values, constant-only regression, one variable: b0 + b1/T + b2/T^2 + b3/T^3.
ADF_CRITICAL = {
    "1%": [-3.43035, -6.5393, -16.786, -79.433],
    "5%": [-2.86154, -2.8903, -4.234, -40.04],
    "10%": [-2.56677, -1.5384, -2.809, 0.0],
}


def _norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coefs)))


def adf_critical(nobs: int) -> dict:
    return {k: sum(c / nobs ** i for i, c in enumerate(v)) for k, v in ADF_CRITICAL.items()}


def _ols(y: np.ndarray, x: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def _design(x: np.ndarray, lags: int, maxlag: int):
    """Rows t usable with ``maxlag`` lags: columns level x[t-1], diff lags 1..lags, constant."""
    dx = np.diff(x)
    nobs = dx.size - maxlag
    y = dx[maxlag:]
    cols = [x[maxlag: maxlag + nobs]]
    for j in range(1, lags + 1):
        cols.append(dx[maxlag - j: maxlag - j + nobs])
    cols.append(np.ones(nobs))
    return y, np.column_stack(cols)


def adf_test(x: np.ndarray) -> dict | None:
    """ADF with a constant; lag length by AIC on a common sample, then refit on all usable rows."""
    x = np.asarray(x, dtype=float)
    n = x.size
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = min(n // 2 - 2, maxlag)
    if maxlag < 0:
        return None
    best = None
    for lags in range(0, maxlag + 1):
        y, xm = _design(x, lags, maxlag)
        if y.size <= xm.shape[1]:
            continue
        _, ssr = _ols(y, xm)
        nobs = y.size
        aic = nobs * (math.log(2 * math.pi) + math.log(max(ssr, 1e-300) / nobs) + 1) + 2 * xm.shape[1]
        if best is None or aic < best[0]:
            best = (aic, lags)
    if best is None:
        return None
    aic, lags = best
    y, xm = _design(x, lags, lags)
    beta, ssr = _ols(y, xm)
    nobs, k = y.size, xm.shape[1]
    if nobs <= k:
        return None
    sigma2 = ssr / (nobs - k)
    cov = sigma2 * np.linalg.pinv(xm.T @ xm)
    se = math.sqrt(cov[0, 0]) if cov[0, 0] > 0 else float("nan")
    stat = float(beta[0] / se) if se and se == se else float("nan")
    crit = adf_critical(nobs)
    return {"statistic": stat, "p_value": adf_pvalue(stat) if stat == stat else float("nan"), "used_lag": lags,
            "nobs": nobs, "crit_1": crit["1%"], "crit_5": crit["5%"], "crit_10": crit["10%"], "ic_best": aic}


def adf_by_series(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """ADF test per series; series too short for the test give no row."""
    schema = (f"{key} string, n bigint, statistic double, p_value double, used_lag int, nobs int, "
              "crit_1 double, crit_5 double, crit_10 double, ic_best double")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        res = adf_test(pdf[value].to_numpy(dtype=float))
        if res is None:
            return pd.DataFrame(columns=schema_cols)
        return pd.DataFrame([{key: pdf[key].iloc[0], "n": len(pdf), **res}])[schema_cols]

    schema_cols = [c.split()[0] for c in schema.split(", ")]
    return df.select(key, order, value).groupBy(key).applyInPandas(run, schema)
