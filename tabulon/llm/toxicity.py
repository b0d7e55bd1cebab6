"""Toxicity categories predicted by a classifier chain.

Categories are predicted one after another. Each has a linear model over the words of a text and the probabilities of
all earlier categories. Those come from models that haven't seen the row: for training, every fold is predicted by a model
fitted on the other folds, so that later models learn from predictions as uncertain as those they get in use.

Models are fitted on at most SAMPLE labelled documents, of which only the hashed words reach the driver; every document is
scored over its whole text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.llm.word_features import bounded_sample, word_places
from tabulon.sources.tables import read_table

SAMPLE, FOLDS, BITS, STEPS, SHRINK = 10_000, 3, 20, 100, 1e-3

#: The chain, in order. Junk comes first: whether a text is readable tells how to take its words.
CATEGORIES = ("junk", "toxic")


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Linear:
    """Logistic regression over the places of a text and a few more numbers.

    Every place counts as much as its log-count ratio between the classes, so that common words hardly matter and telling
    ones in rare languages do. Fitted by accelerated gradient steps, each weight's step as long as its curvature allows.
    """

    def __init__(self, rows: list[np.ndarray], extra: np.ndarray, truth: np.ndarray):
        n, owner = max(len(rows), 1), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        used, places = np.unique(np.concatenate([*rows, np.empty(0, np.int64)]), return_inverse=True)
        share = lambda kind: (np.bincount(places, kind[owner], len(used)) + 1) / (kind.sum() + 2)
        ratio = np.log(share(truth) / share(1 - truth))
        value, extra = ratio[places], np.c_[extra, np.ones(len(rows))]
        mass = np.bincount(owner, np.abs(value), len(rows)) + extra.sum(axis=1)
        curve = np.r_[np.bincount(places, np.abs(value) * mass[owner], len(used)), extra.T @ mass] / (4 * n) + SHRINK
        weights = ahead = np.zeros(len(curve))
        for step in range(STEPS):
            score = np.bincount(owner, ahead[places] * value, len(rows)) + extra @ ahead[len(used):]
            off = (_sigmoid(score) - truth) / n
            slope = np.r_[np.bincount(places, off[owner] * value, len(used)), off @ extra] + SHRINK * ahead
            new = ahead - slope / curve
            weights, ahead = new, new + step / (step + 3) * (new - weights)
        self.places, self.extra = np.zeros(1 << BITS, np.float32), weights[len(used):]
        self.places[used] = weights[:len(used)] * ratio

    def predict(self, rows: list[np.ndarray], extra: np.ndarray) -> np.ndarray:
        return _sigmoid(np.array([self.places[r].sum() for r in rows]) + np.c_[extra, np.ones(len(rows))] @ self.extra)


def fit_chain(rows: list[np.ndarray], folds: np.ndarray, truths: np.ndarray) -> list[Linear]:
    """A model for each column of ``truths``, in order. Without rows there are no models."""
    models, extra = [], np.empty((len(rows), 0))
    some = lambda chosen: [rows[i] for i in np.flatnonzero(chosen)]
    for truth in truths.T if len(rows) else ():
        models.append(Linear(rows, extra, truth))
        if len(models) < truths.shape[1]:
            unseen = np.zeros(len(rows))
            for fold in np.unique(folds):
                held = folds == fold
                unseen[held] = Linear(some(~held), extra[~held], truth[~held]).predict(some(held), extra[held])
            extra = np.c_[extra, unseen]
    return models


def _places(batches):
    for batch in batches:
        places = [word_places(t.as_py(), BITS) for t in batch.column("text").cast(pa.binary())]
        yield batch.drop_columns(["text"]).append_column("places", pa.array(places, pa.list_(pa.int64())))


def _score(batches, models):
    for batch in batches:
        rows = [word_places(t.as_py(), BITS) for t in batch.column("text").cast(pa.binary())]
        scores = np.empty((len(rows), 0))
        for model in models:
            scores = np.c_[scores, model.predict(rows, scores)]
        scores[[not len(places) for places in rows]] = 0
        made = [pa.array(c) for c in scores.T] or [pa.nulls(len(rows), pa.float64())] * len(CATEGORIES)
        yield pa.RecordBatch.from_arrays([batch.column("document"), *made], names=["document", *(f"p_{c}" for c in CATEGORIES)])


def train_chain(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[Linear]:
    """Models from labels (doc_id, quality, toxic: 0 or 1) and the texts in ``docs``; rows with a null label are left out."""
    chosen = labels.where("doc_id is not null and quality is not null and toxic is not null")
    known = F.broadcast(bounded_sample(chosen, "doc_id", sample).select(  # at most ``sample`` narrow rows
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    texts = docs.join(known, "doc_id").select("doc_id", fold, *(F.col(c).cast("long") for c in CATEGORIES), F.coalesce("text", F.lit("")).alias("text"))
    rows = bounded_sample(texts.mapInArrow(_places, f"doc_id long, fold long, {', '.join(f'{c} long' for c in CATEGORIES)}, places array<long>"),
                          "doc_id", sample).toArrow()  # documents that repeat a key can't exceed the bound either
    places = rows.column("places").combine_chunks()
    places = [p.values.to_numpy() for p in places]
    return fit_chain(places, rows.column("fold").to_numpy(), np.stack([rows.column(c).to_numpy() for c in CATEGORIES], axis=1))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, threshold: float = 0.3) -> DataFrame:
    """(document struct, p_junk, p_toxic double, rejected boolean): every row of ``docs`` with its scores.

    Texts without words, such as null, score 0. Repeated rows and ids are scored each. A text is rejected if its toxic probability exceeds the threshold. Without usable labels all
    scores are null and nothing is rejected.
    """
    models = train_chain(docs.select("doc_id", "text"), labels, sample)
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["document"], *(T.StructField(f"p_{c}", T.DoubleType()) for c in CATEGORIES)])
    return rows.mapInArrow(partial(_score, models=models), schema).withColumn(
        "rejected", F.coalesce(F.col("p_toxic") > threshold, F.lit(False)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of every document, with models trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, read_table(spark, data_dir, "labels")).select("document.doc_id", "p_junk", "p_toxic", "rejected")


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't rejected, unchanged."""
    return score_toxicity(docs, labels).where(~F.col("rejected")).select("document.*")
