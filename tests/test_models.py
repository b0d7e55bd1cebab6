import math
import threading

import numpy as np
import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param.shared import HasMaxIter
from pyspark.sql import functions as F

from conftest import SMALL
from tabulon.operators.anomaly import isolation_scores
from tabulon.plans import digits
from tabulon.sources.tables import read_table, table_version


def test_digit_pipeline_reloads_and_predicts_identically(spark, scratch):
    model, split = digits.train_digit_pipeline(spark, SMALL, scratch + "/digits", max_iter=20)
    data = split.withColumn("label", F.col("label").cast("double"))
    a = model.transform(data).select("sample_id", "prediction").collect()
    b = PipelineModel.load(scratch + "/digits").transform(data).select("sample_id", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_standardizer_uses_population_deviation(spark):
    split = spark.createDataFrame([(1, "train", [0] * 783 + [2]), (2, "train", [0] * 783 + [4]),
                                   (3, "test", [1] * 784)], "sample_id int, split string, pixels array<int>")
    z = digits._standardizer(split).transform(split).where("sample_id = 3").first().features.toArray()
    assert z[0] == 1.0 and math.isclose(z[-1], (1 - 3) / 1.0)


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = np.random.default_rng(1)
    rows = [(i, *map(float, rng.normal(size=3))) for i in range(2000)]
    rows += [(10000 + i, 8.0, -8.0, 8.0) for i in range(5)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    scores = isolation_scores(df, "id", ["a", "b", "c"], trees=50, sample_size=128).orderBy(F.desc("score")).collect()
    assert {r.id for r in scores[:5]} == {10000 + i for i in range(5)}
    assert all(0 < r.score <= 1 for r in scores) and len(scores) == 2005


@pytest.mark.parametrize("rows", [3000, 60000])
def test_isolation_forest_finds_outliers_at_any_size(spark, rows):
    base = spark.range(rows).select(F.col("id"), F.randn(3).alias("a"), F.randn(4).alias("b"))
    odd = spark.createDataFrame([(10 ** 7 + i, 9.0, -9.0) for i in range(3)], "id long, a double, b double")
    scores = isolation_scores(base.unionByName(odd), "id", ["a", "b"], trees=50, sample_size=128)
    top = scores.orderBy(F.desc("score")).limit(rows // 100).collect()
    assert {10 ** 7 + i for i in range(3)} <= {r.id for r in top}
    assert scores.count() == rows + 3


class PartCounter(Estimator, HasMaxIter):
    """Stands in for a model: notes the number of partitions that each fit reads."""

    parts = []

    def _fit(self, dataset):
        self.parts.append(dataset.rdd.getNumPartitions())
        return SQLTransformer(statement="SELECT *, label AS rawPrediction FROM __THIS__")


def test_models_are_kept_by_the_files_they_came_from(spark, scratch):
    digits_table = read_table(spark, SMALL, "digit_samples")
    digits_table.write.parquet(f"{scratch}/digit_samples.parquet")
    first = table_version(spark, scratch, "digit_samples")
    assert first == table_version(spark, scratch, "digit_samples") != table_version(spark, SMALL, "digit_samples")
    digits_table.write.mode("overwrite").parquet(f"{scratch}/digit_samples.parquet")
    assert table_version(spark, scratch, "digit_samples") != first


def test_every_iteration_has_a_validation_loss(spark):
    rows = digits.digit_training_history(spark, SMALL, max_iter=4, train_rows=40, test_rows=15).collect()
    assert [r.iteration for r in rows] == list(range(len(rows))) and len(rows) > 2
    assert all(r.validation_loss > 0 for r in rows[1:])
