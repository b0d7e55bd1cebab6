"""Digit classifier jobs over ``digit_samples`` and ``image_uploads``: reproducible fixed-size split,
train-fitted standardisation, L1 multinomial logistic regression, training history and batch scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.hashing import hash_prefix_int
from tabulon.operators import ml
from tabulon.operators.media import image_features
from tabulon.session import is_finished, mark_finished, work_path
from tabulon.sources.tables import read_table, table_version

TRAIN_ROWS = 5000
TEST_ROWS = 10000
SPLIT_SEED = 42
PIXELS = 784
# L1 strength per training row: inverse strength 50 in total over 5,000 rows.
L1_PER_ROW = 0.02


def usable_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled digits with exactly 784 pixels; copies of a sample count once."""
    d = read_table(spark, data_dir, "digit_samples").select("sample_id", "label", "pixels")
    d = d.where(F.col("label").isNotNull() & (F.size("pixels") == PIXELS))
    return d.groupBy("sample_id").agg(F.first("label").alias("label"), F.first("pixels").alias("pixels"))


def fixed_split(digits: DataFrame, train_rows: int = TRAIN_ROWS, test_rows: int = TEST_ROWS,
                seed: int = SPLIT_SEED) -> DataFrame:
    """Shuffle by a key hash and take exactly ``train_rows`` + ``test_rows`` rows (fewer if fewer exist).

    Only ids go through the distributed top-k and the ranking; the bounded list of chosen ids then picks the rows.
    """
    keyed = digits.select(F.col("sample_id").alias("_id")).withColumn("_h", hash_prefix_int("_id", seed))
    order = [F.col("_h").asc(), F.col("_id").asc()]
    top = keyed.orderBy(*order).limit(train_rows + test_rows)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    split = F.when(F.col("rank") <= train_rows, "train").otherwise("test").alias("split")
    return digits.join(F.broadcast(ranked.select("_id", "rank", split)), F.col("sample_id").eqNullSafe(F.col("_id"))).drop("_id")


def digit_fixed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """5,000 training and 10,000 test digits by a reproducible shuffle."""
    return fixed_split(usable_digits(spark, data_dir)).select("sample_id", "rank", "split")


def _standardizer(split: DataFrame) -> ml.ArrayStandardizer:
    stats = ml.position_stats(split.where(F.col("split") == "train"), "pixels").orderBy("pos").collect()
    means = [0.0] * PIXELS
    scales = [0.0] * PIXELS
    for r in stats:  # 784 model parameters
        means[r["pos"]] = float(r["mean"])
        scales[r["pos"]] = float(r["std"] or 0.0)
    return ml.ArrayStandardizer(inputCol="pixels", outputCol="features", means=means, scales=scales)


def digit_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels centred and divided by their population deviation, fitted on training digits."""
    split = fixed_split(usable_digits(spark, data_dir))
    out = _standardizer(split).transform(split)
    return out.select("sample_id", "split", vector_to_array("features").alias("features"))


def train_digit_pipeline(spark: SparkSession, data_dir: str, model_dir: str, max_iter: int = 100,
                         train_rows: int = TRAIN_ROWS, test_rows: int = TEST_ROWS):
    """Fit standardiser + L1 multinomial logistic regression on the training digits and save both as one
    pipeline. Returns (pipeline model, split frame); the model is None without training digits."""
    split = fixed_split(usable_digits(spark, data_dir), train_rows, test_rows).cache()
    train = split.where(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    if train.isEmpty():
        return None, split
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=L1_PER_ROW, elasticNetParam=1.0, standardization=False, maxIter=max_iter,
                            tol=1e-6)
    model = Pipeline(stages=[_standardizer(split), lr]).fit(train)
    model.write().overwrite().save(model_dir)
    return model, split


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the classifier for these very digits is kept."""
    return work_path(spark, "models", "digits", table_version(spark, data_dir, "digit_samples"))


def digit_l1_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the digit classifier; report test accuracy, row counts and the share of zero weights."""
    out = _model_dir(spark, data_dir)
    model, split = train_digit_pipeline(spark, data_dir, out + "/pipeline")
    if model is None:
        return ml.metrics_frame(spark, [("test_accuracy", None), ("train_rows", 0), ("test_rows", 0), ("zero_weight_share", None)])
    mark_finished(spark, out)
    test = split.where(F.col("split") == "test").withColumn("label", F.col("label").cast("double"))
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    weights = model.stages[-1].coefficientMatrix.toArray()
    zero_share = float((weights == 0).sum()) / weights.size
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    split.unpersist()
    return ml.metrics_frame(spark, [("test_accuracy", acc), ("train_rows", counts.get("train", 0)),
                                    ("test_rows", counts.get("test", 0)), ("zero_weight_share", zero_share)])


def digit_training_history(spark: SparkSession, data_dir: str, max_iter: int = 20, train_rows: int = TRAIN_ROWS,
                           test_rows: int = TEST_ROWS) -> DataFrame:
    """Training objective and validation log-loss after every iteration.

    Columns (iteration, training_loss, validation_loss); iteration 0 is the start, before any fitting, and has no
    validation loss, like every iteration when there are no test digits.
    """
    model_dir = work_path(spark, "models", "digits_history")
    model, split = train_digit_pipeline(spark, data_dir, model_dir, max_iter, train_rows, test_rows)
    columns = "iteration int, training_loss double, validation_loss double"
    if model is None:
        return spark.createDataFrame([], columns)
    history = model.stages[-1].summary.objectiveHistory
    test = split.where(F.col("split") == "test").withColumn("label", F.col("label").cast("double"))
    train = split.where(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    has_test = test.limit(1).count() > 0
    val = {}
    if has_test:
        std = model.stages[0]
        for k in range(1, len(history)):
            lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                                    regParam=L1_PER_ROW, elasticNetParam=1.0, standardization=False, maxIter=k)
            m = lr.fit(std.transform(train))
            p = vector_to_array(F.col("probability"))
            loss = m.transform(std.transform(test)).agg(
                F.avg(-F.log(F.greatest(F.get(p, F.col("label").cast("int")), F.lit(1e-15))))).first()[0]
            val[k] = loss
    rows = [(i, float(v), val.get(i)) for i, v in enumerate(history)]
    split.unpersist()
    return spark.createDataFrame(rows, columns)


def score_images(spark: SparkSession, uploads: DataFrame, model_dir: str) -> DataFrame:
    """Predicted digit and its probability for every upload, with the saved pipeline (no refit)."""
    model = PipelineModel.load(model_dir)
    feats = image_features(uploads).select("upload_id", "pixels")
    usable = feats.where(F.col("pixels").isNotNull()).withColumn("pixels", F.col("pixels").cast("array<double>"))
    scored = model.transform(usable).select(
        "upload_id", F.col("prediction").cast("int").alias("prediction"),
        F.array_max(vector_to_array("probability")).alias("probability"))
    return feats.select("upload_id").join(scored, "upload_id", "left")


def digit_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every uploaded image with the pipeline saved for this folder's digits (trained first if there is none)."""
    out = _model_dir(spark, data_dir)
    uploads = read_table(spark, data_dir, "image_uploads").select("upload_id", "image")
    if not is_finished(spark, out):
        if train_digit_pipeline(spark, data_dir, out + "/pipeline")[0] is None:  # no digits to learn from
            return uploads.select("upload_id", F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("probability"))
        mark_finished(spark, out)
    return score_images(spark, uploads, out + "/pipeline")


# ---- DuckDB statement used as an independent check ----

FIXED_SPLIT_SQL = """
WITH u AS (
  SELECT DISTINCT sample_id FROM digit_samples WHERE label IS NOT NULL AND len(pixels) = 784
), r AS (
  SELECT sample_id, ROW_NUMBER() OVER (ORDER BY CAST(('0x' || substr(md5(CAST(sample_id AS VARCHAR) || ':42'), 1, 8))
                                                  AS UBIGINT), sample_id) AS rank
  FROM u
)
SELECT sample_id, CAST(rank AS INTEGER) AS rank, CASE WHEN rank <= 5000 THEN 'train' ELSE 'test' END AS split
FROM r WHERE rank <= 15000
"""
