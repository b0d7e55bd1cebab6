"""Next-day price models of different kinds, compared on the same windows of daily prices."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans.prices import price_lookback_windows
from tabulon.session import cut_lineage, work_path

STAGES, SEED = 30, 2018


def _boosted_trees() -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="target", lossType="squared", maxIter=STAGES, maxDepth=4, stepSize=0.2, seed=SEED)


def stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-back windows of all markets as (split, features, target, latest)."""
    windows = price_lookback_windows(spark, data_dir).select("split", "inputs", "target")
    return cut_lineage(spark, windows, "price-windows").select(
        "split", array_to_vector("inputs").alias("features"), "target", F.element_at("inputs", -1).alias("latest"))


def compare_models(windows: DataFrame, model_dir: str) -> DataFrame:
    """Errors of a linear model, boosted trees and 'repeat', which predicts the latest price again, on 'train' and 'test' windows.

    Models are fitted on 'train' windows alone. The one with the lowest test error is ``chosen`` and saved. Without 'train'
    windows only 'repeat' is listed; without 'test' windows none is chosen, and the linear model is saved.
    """
    train, spark = windows.where("split = 'train'"), windows.sparkSession
    candidates = {} if train.isEmpty() else {
        "linear": LinearRegression(featuresCol="features", labelCol="target", regParam=1e-4, elasticNetParam=0.0, standardization=False),
        "boosted_trees": _boosted_trees()}
    models = {name: kind.fit(train) for name, kind in candidates.items()}
    predicted = {name: model.transform(windows) for name, model in models.items()} | {"repeat": windows.withColumn("prediction", F.col("latest"))}
    test, error = F.col("split") == "test", F.pow(F.col("prediction") - F.col("target"), 2)
    rows = {name: scored.agg(
        F.count_if(~test), F.count_if(test), F.avg(F.when(~test, error)), F.avg(F.when(test, error)),
        1 - F.try_divide(F.sum(F.when(test, error)), F.var_pop(F.when(test, F.col("target"))) * F.count_if(test))).first() for name, scored in predicted.items()}
    best = min((name for name in models if rows[name][3] is not None), key=lambda name: rows[name][3], default=None)
    if models:
        models[best or "linear"].write().overwrite().save(model_dir)
    return spark.createDataFrame([(name, *row, name == best) for name, row in rows.items()],
                                 "model string, train_windows long, test_windows long, train_mse double, test_mse double, test_r2 double, chosen boolean")


def price_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two kinds of next-day price model against repeating the last price."""
    return compare_models(stored_windows(spark, data_dir), work_path(spark, "models", "price_comparison"))


def boosting_history(windows: DataFrame) -> DataFrame:
    """(stage, train_mse, test_mse): the losses of one boosted model when cut off after each of its trees."""
    train, test = (windows.where(F.col("split") == split) for split in ("train", "test"))
    losses = []
    if not train.isEmpty():
        model = _boosted_trees().fit(train)
        after = [None] * STAGES if test.isEmpty() else model.evaluateEachIteration(test, "squared")
        losses = list(zip(range(1, STAGES + 1), model.evaluateEachIteration(train, "squared"), after))
    return windows.sparkSession.createDataFrame(losses, "stage int, train_mse double, test_mse double")


def price_boosting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the boosted price model's losses fall from stage to stage."""
    return boosting_history(stored_windows(spark, data_dir))
