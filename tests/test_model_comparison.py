"""Comparisons of price and fraud models, and the bootstrap band, on rows made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from tabulon.operators.ranking import ranking_quality
from tabulon.plans import demand, digits, price_models


@pytest.fixture(scope="module")
def windows(spark):
    draw = np.random.default_rng(2)
    prices = np.cumsum(draw.normal(0, 1, 400)).tolist()
    rows = [("train" if i < 250 else "test", prices[i:i + 30], prices[i + 30]) for i in range(370)]
    return spark.createDataFrame(rows, "split string, inputs array<double>, target double").select(
        "split", array_to_vector("inputs").alias("features"), "target", F.element_at("inputs", -1).alias("latest")).cache()


def test_price_models_are_judged_on_held_out_windows(spark, windows, scratch):
    found = {r.model: r for r in price_models.compare_models(windows, scratch + "/model").collect()}
    test = np.array([(r.latest, r.target) for r in windows.where("split = 'test'").collect()])
    error = ((test[:, 0] - test[:, 1]) ** 2).mean()
    repeat = found["repeat"]
    assert (repeat.train_windows, repeat.test_windows, repeat.chosen) == (250, 120, False)
    assert repeat.test_mse == pytest.approx(error) and repeat.test_r2 == pytest.approx(1 - error / test[:, 1].var())
    best = min(("linear", "boosted_trees"), key=lambda name: found[name].test_mse)
    assert [name for name, r in found.items() if r.chosen] == [best] and found[best].test_mse < 2.25 * error
    assert (best == "linear") == ("LinearRegression" in spark.read.text(scratch + "/model/metadata").first()[0])
    assert [r.model for r in price_models.compare_models(windows.where("split = 'test'"), scratch + "/none").collect()] == ["repeat"]
    rows = price_models.compare_models(windows.where("split = 'train'"), scratch + "/train").collect()
    assert len(rows) == 3 and not any(r.chosen for r in rows) and all(r.test_mse is None and r.test_r2 is None for r in rows)


def test_boosting_losses_come_from_one_model(windows):
    rows = price_models.boosting_history(windows).collect()
    losses = [r.train_mse for r in rows]
    assert [r.stage for r in rows] == list(range(1, 31)) and all(b <= a * (1 + 1e-9) for a, b in zip(losses, losses[1:]))
    alone = price_models.boosting_history(windows.where("split = 'train'")).collect()
    assert [r.train_mse for r in alone] == pytest.approx(losses) and alone[0].test_mse is None
    assert price_models.boosting_history(windows.where("split = 'test'")).count() == 0


@pytest.mark.parametrize("kinds", [5, 1000])
def test_ranking_quality_counts_ties_by_key(spark, kinds):
    draw = np.random.default_rng(kinds)
    rows = [(i, float(draw.integers(0, kinds)), int(draw.random() < 0.1)) for i in range(1050)]
    found = ranking_quality(spark.createDataFrame(rows, "id long, score double, late int"), "id", "late", "score")
    hits, misses = ([s for _, s, late in rows if late == flag] for flag in (1, 0))
    area = np.mean([(h > m) + (h == m) / 2 for h in hits for m in misses])
    top = sorted(rows, key=lambda r: (-r[1], r[0]))[:11]
    assert found == (1050, len(hits), pytest.approx(area), pytest.approx(sum(late for *_, late in top) / len(hits)))
    assert ranking_quality(spark.createDataFrame([(1, 0.5, 0)], "id long, score double, late int"), "id", "late", "score") == (1, 0, None, None)


def test_bootstrap_band_is_stable_and_near_the_normal_one(spark):
    draw = np.random.default_rng(3)
    rows = [("a", 1, i, float(draw.gamma(3, 5))) for i in range(200)] + [("b", 1, 0, 7.0)] + [("b", 2, i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "carrier string, month int, day int, quantity double")
    found, again = ({(r.carrier, r.month): tuple(r)[2:] for r in demand.bootstrap_band(df.repartition(n), ["carrier", "month"], "quantity", "day").collect()}
                    for n in (1, 5))
    assert found == again and found["b", 1] == (1, 7.0, 7.0, 7.0)
    values = np.array([q for c, m, _, q in rows if c == "a"])
    error = values.std(ddof=1) / len(values) ** 0.5
    days, mean, lower, upper = found["a", 1]
    assert days == 200 and mean == pytest.approx(values.mean())
    assert abs(lower - mean + 1.96 * error) < 0.5 * error > abs(upper - mean - 1.96 * error)
    assert 0 <= found["b", 2][2] <= 1 <= found["b", 2][3] <= 2


def test_sparse_digit_model_recognises_held_out_digits(spark, scratch):
    model, split = digits.train_digit_pipeline(spark, os.path.join(DATA_ROOT, "sf0.1"), scratch + "/digits", train_rows=400, test_rows=150)
    scored = model.transform(split.where("split = 'test'"))
    right = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert right > 0.7 and (model.stages[-1].coefficientMatrix.toArray() == 0).mean() > 0.3
