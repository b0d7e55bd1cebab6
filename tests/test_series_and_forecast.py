import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL, duck, same_rows
from tabulon.operators import forecast
from tabulon.plans import demand, prices, shipments


def test_boxcox_lambda_maximises_likelihood():
    rng = np.random.default_rng(5)
    x = rng.lognormal(3.0, 0.4, 48)
    lam = forecast.boxcox_lambda(x)
    grid = np.linspace(lam - 0.5, lam + 0.5, 2001)
    best = grid[np.argmax([forecast._boxcox_llf(g, x) for g in grid])]
    assert abs(best - lam) < 1e-3
    assert forecast.boxcox_lambda(np.array([1.0, -1.0, 2.0])) is None


def test_boxcox_per_series(spark):
    rows = [("a", f"2020-{m:02d}-28", float(v)) for m, v in zip(range(1, 13), [3, 5, 4, 8, 9, 7, 12, 15, 11, 20, 18, 25])]
    rows += [("bad", "2020-01-31", 1.0), ("bad", "2020-02-28", -1.0), ("one", "2020-01-31", 4.0)]
    df = spark.createDataFrame(rows, "carrier string, period_end string, mean double").withColumn(
        "period_end", F.to_date("period_end"))
    out = forecast.fit_boxcox(df, "carrier", "period_end", "mean").collect()
    assert {r.carrier for r in out} == {"a"} and len(out) == 12
    lam = out[0]["lambda"]
    x = np.array([3, 5, 4, 8, 9, 7, 12, 15, 11, 20, 18, 25], dtype=float)
    assert abs(lam - forecast.boxcox_lambda(x)) < 1e-9
    for r in out:
        assert math.isclose(r.transformed, (r.x ** lam - 1) / lam, rel_tol=1e-9)


def test_adf_separates_random_walk_from_stationary_series():
    rng = np.random.default_rng(1)
    walk = np.cumsum(rng.normal(size=120))
    noise = rng.normal(size=120)
    assert forecast.adf_test(walk)["p_value"] > 0.05
    assert forecast.adf_test(noise)["p_value"] < 0.01
    assert forecast.adf_pvalue(-3.84) == pytest.approx(0.0025, abs=5e-4)


def test_moving_average_and_errors(spark):
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate([1, 2, 3, 4, 10, 6])], "k string, t int, y double")
    fc = forecast.moving_average_forecast(df, ["k"], "t", "y", 3).orderBy("t").collect()
    assert [r.forecast for r in fc] == [None, None, None, 2.0, 3.0, 17 / 3]
    m = forecast.regression_metrics(forecast.moving_average_forecast(df, ["k"], "t", "y", 3), ["k"], "y", "forecast").first()
    err = np.array([4 - 2, 10 - 3, 6 - 17 / 3])
    assert m.n == 3 and math.isclose(m.mse, (err ** 2).mean())
    actual = np.array([4, 10, 6.0])
    assert math.isclose(m.r2, 1 - (err ** 2).sum() / ((actual - actual.mean()) ** 2).sum())


def test_split_half_rounds_half_to_even(spark):
    df = spark.createDataFrame([("s", i, float(i)) for i in range(5)], "k string, t int, y double")
    got = {r.half: r.n_half for r in forecast.split_half_stats(df, ["k"], "t", "y").collect()}
    assert got == {1: 2, 2: 3}


@pytest.mark.parametrize("data", [SMALL, ODD])
@pytest.mark.parametrize("fn,sql", [
    (demand.daily_pickup_totals, demand.DAILY_TOTALS_SQL), (demand.pickup_daily_calendar, demand.DAILY_CALENDAR_SQL),
    (demand.pickup_rolling_30d, demand.ROLLING_SQL), (demand.pickup_period_means, demand.PERIOD_MEANS_SQL),
    (demand.pickup_seasonal_profile, demand.SEASONAL_PROFILE_SQL), (demand.pickup_seasonal_band, demand.SEASONAL_BAND_SQL),
    (demand.pickup_calendar_features, demand.CALENDAR_FEATURES_SQL), (demand.pickup_pre2020_daily, demand.PRE2020_SQL),
    (demand.pickup_ma_forecast, demand.MA_FORECAST_SQL), (demand.pickup_forecast_error, demand.FORECAST_ERROR_SQL),
    (demand.pickup_split_half_stats, demand.SPLIT_HALF_SQL),
    (prices.daily_price_means, prices.DAILY_MEANS_SQL), (prices.price_daily_candles, prices.CANDLES_SQL),
    (prices.price_chronological_split, prices.SPLIT_SQL),
    (prices.price_minmax_scaled, prices.MINMAX_SQL), (prices.price_lag_pairs, prices.LAG_PAIRS_SQL),
    (prices.price_lookback_windows, prices.LOOKBACK_SQL), (prices.price_future_calendar, prices.FUTURE_CALENDAR_SQL),
])
def test_series_queries_match_sql(spark, data, fn, sql):
    assert same_rows(fn(spark, data).collect(), duck(data).sql(sql).fetchall())


def test_minmax_scaling_round_trips(spark):
    rows = prices.price_minmax_scaled(spark, SMALL).where("hi > lo").collect()
    assert rows and all(math.isclose(r.lo + r.scaled * (r.hi - r.lo), r.price, rel_tol=1e-9) for r in rows)


def test_price_forecast_passes_its_bar(spark, scratch):
    scaled = prices._scaled(spark, "/".join(SMALL.split("/")[:-1]) + "/sf0.01")
    fc, report, _ = prices.train_price_forecaster(spark, scaled, scratch + "/t_price")
    vals = fc.collect()
    assert vals and all(math.isfinite(r.value) and r.value > 0 for r in vals)
    assert {r.step for r in vals} == set(range(31))
    test = prices.lookback(scaled).where("split = 'test'")
    naive = test.agg(F.sqrt(F.avg(F.pow(F.col("target") - F.element_at("inputs", -1), 2)))).first()[0]
    best = min(r.test_mse for r in report.collect())
    assert math.sqrt(best) <= 1.5 * naive


def test_boxcox_power_may_be_large():
    import numpy as np
    from tabulon.operators.forecast import boxcox_lambda
    steps = np.linspace(1.0, 2.0, 48)
    assert 30 < boxcox_lambda(600 * steps ** (1 / 55)) < 90
    assert boxcox_lambda(steps ** -0.02) < -20


def test_markets_with_little_history_get_a_forecast_too(spark, scratch):
    days = [("long", d, 100.0 + d % 7) for d in range(60)] + [("short", d, 50.0 + d) for d in range(20)] + [("new", 3, 8.0)]
    daily = spark.createDataFrame(days, "market string, d int, price double").select(
        "market", F.date_add(F.lit("2020-01-01").cast("date"), F.col("d")).alias("day"), "price")
    rows, _, _ = prices.train_price_forecaster(spark, prices.minmax_scaled(prices.chronological_split(daily)), scratch + "/m")
    values = {(r.market, r.step): r.value for r in rows.collect()}
    assert sorted(values) == sorted((m, s) for m in ("long", "short", "new") for s in range(31))
    assert values["short", 0] == 69.0 and {values["new", s] for s in range(31)} == {8.0}
    assert None not in values.values()


def test_carrier_shares(spark):
    rows = [("a", "2021-03-01 08:00:00", 6), ("a", "2021-03-01 19:00:00", None), ("b", "2021-03-01 09:00:00", 3), (None, "2021-03-01 10:00:00", 3),
            ("b", "2021-03-02 09:00:00", -2), ("c", "2021-03-03 09:00:00", None), ("a", "2021-03-03 09:00:00", 5)]
    req = spark.createDataFrame(rows, "Carrier string, PickupDate string, quantity bigint").withColumn("PickupDate", F.to_timestamp("PickupDate"))
    found = {(r.carrier, r.day.day): (r.quantity, r.share, r.main) for r in demand.carrier_share(req, main=1).collect()}
    assert found == {("a", 1): (6, 0.5, True), ("b", 1): (3, 0.25, False), ("b", 2): (-2, None, False), ("c", 3): (None, None, False),
                     ("a", 3): (5, 1.0, True)}


@pytest.mark.parametrize("data", [SMALL, ODD])
def test_carrier_and_route_queries_match_sql(spark, data):
    for query, sql in ((demand.pickup_carrier_share, demand.CARRIER_SHARE_SQL), (shipments.shipment_route_delay_rates, shipments.ROUTE_DELAY_RATES_SQL)):
        assert same_rows(query(spark, data).collect(), duck(data).execute(sql).fetchall())


def test_routes_add_up_to_origin_rates(spark):
    routes = shipments.shipment_route_delay_rates(spark, SMALL).groupBy("OrgState").agg(F.sum("delayed"), F.sum("total"))
    origins = shipments.shipment_delay_rates(spark, SMALL).where("attribute = 'OrgState'").select("value", "delayed", "total")
    assert same_rows(routes.collect(), origins.collect())


def test_without_training_windows_the_last_price_is_repeated(spark, scratch):
    """A made-up market with three days of prices."""
    daily = spark.createDataFrame([("m", f"2019-01-0{i}", 10.0 + i) for i in (1, 2, 3)], "market string, day string, price double")
    scaled = prices.minmax_scaled(prices.chronological_split(daily.withColumn("day", F.to_date("day"))))
    rows, report, _ = prices.train_price_forecaster(spark, scaled, scratch + "/model")
    assert [(r.step, r.value) for r in rows.orderBy("step").collect()] == [(i, 13.0) for i in range(31)] and report.count() == 0
