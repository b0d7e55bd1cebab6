"""Sample a corpus to target shares of sources, languages and topics.

Tokens are counted by (source, language, topic). Iterative proportional fitting scales these cells in turn until their
sums meet the target of every source, language and topic. No cell grows beyond 1 / KEPT of its tokens, so that drawing
each document with KEPT times its cell's ratio of fitted to counted tokens is possible: the sample is expected to hold KEPT
of all tokens and to meet all targets at once, as far as the corpus has enough of everything.

A topic is the nearest of TOPICS centres of word vectors, found by k-means over all documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.llm.word_features import word_places
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table

TOPICS, BITS, ROUNDS = 8, 11, 10
#: Documents from which different ones are chosen to start the topics.
STARTS = 1000

#: Targets are shares of tokens to this power, scaled to sum to 1: below 1, small groups gain.
SMOOTHING = 0.7
#: Weights are fitted until a round moves at most this share of all tokens.
NEAR = 1e-4
#: So many weights at most are sent to every task. Beyond that, only cells with over a thousandth of the documents are.
CELLS = 50_000
#: Share of all tokens in the sample.
KEPT = 0.5
SEED = 7


def _read(batches):
    """Each document with a bit for every place that its words are hashed to, and its number of tokens."""
    for batch in batches:
        texts = [text.as_py() for text in batch.column("text").cast(pa.binary())]
        table = np.zeros((len(texts), 1 << BITS), bool)
        for row, text in zip(table, texts):
            row[word_places(text, BITS)] = True
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(map(bytes, np.packbits(table, axis=1)), pa.binary()),
                                          pa.array([len(text.split()) for text in texts], pa.int64())], names=["document", "words", "n_tokens"])


def _tables(words: pa.Array):
    """The bits as rows of 0 and 1, for up to a thousand documents at a time."""
    for at in range(0, len(words), 1000):
        packed = np.frombuffer(b"".join(words.slice(at, 1000).to_pylist()), np.uint8)
        yield np.unpackbits(packed.reshape(-1, (1 << BITS) // 8), axis=1).astype(np.float32)


def _add_up(batches, centres):
    """Sums of the documents nearest to each centre. They are whole numbers, so that their order changes nothing."""
    sums = np.zeros(centres.shape)
    for batch in batches:
        for table in _tables(batch.column("words")):
            nearest, scale = (table @ centres.T).argmax(axis=1), np.rint((1 << 20) / np.maximum(table.sum(axis=1), 1) ** 0.5)
            for k in range(len(centres)):
                sums[k] += scale[nearest == k] @ table[nearest == k].astype(float)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(list(sums.astype(np.int64)), pa.list_(pa.int64()))],
                                     names=["centre", "sums"])


def fit_topics(read: DataFrame) -> np.ndarray:
    """Up to TOPICS centres of all documents, by k-means on their ``words``.

    It starts from documents chosen by the hashes of their words. Only centres reach the driver, a few thousand numbers each.
    """
    order = F.xxhash64("words", F.lit(SEED)), "words"
    first = read.where("n_tokens > 0").select("words").orderBy(*order).limit(STARTS).distinct().orderBy(*order).limit(TOPICS)
    centres = np.concatenate([*_tables(first.toArrow().column("words").combine_chunks()), np.zeros((0, 1 << BITS), np.float32)])
    for _ in range(ROUNDS if len(centres) else 0):
        before = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        parts = read.select("words").mapInArrow(partial(_add_up, centres=before.astype(np.float32)), "centre int, sums array<long>")
        sums = parts.select("centre", F.posexplode("sums").alias("place", "sum")).where("sum > 0").groupBy("centre", "place").agg(F.sum("sum")).toArrow()
        centres = np.zeros(centres.shape)
        centres[sums.column(0).to_numpy(), sums.column(1).to_numpy()] = sums.column(2).to_numpy()
    return (centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _topics(batches, centres):
    for batch in batches:
        found = [(table @ centres.T).argmax(axis=1) for table in _tables(batch.column("words"))]
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(np.concatenate([*found, np.empty(0, int)]), pa.int32()),
                                          batch.column("n_tokens")], names=["document", "topic", "n_tokens"])


def add_topics(docs: DataFrame) -> DataFrame:
    """(document struct, topic int, n_tokens long) for every row; tokens are words between white space, none in null text."""
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    document = rows.schema["document"]
    read = cut_lineage(docs.sparkSession, rows.mapInArrow(_read, T.StructType([document, *T.StructType.fromDDL("words binary, n_tokens long")])), "words")
    centres = fit_topics(read)
    return read.mapInArrow(partial(_topics, centres=centres), T.StructType([document, *T.StructType.fromDDL("topic int, n_tokens long")])) if len(
        centres) else read.select("document", F.lit(0).alias("topic"), "n_tokens")


def rake(counts: np.ndarray, targets: list[np.ndarray], most: float = np.inf, steps: int = 1000, near: float = 1e-9) -> np.ndarray:
    """Shares by cell whose sums meet the targets (one for each axis), from ``counts``; or the nearest after ``steps`` rounds.

    No cell gets more than ``most`` times its own share.
    """
    fitted = counts / max(counts.sum(), 1)
    limit = np.where(fitted > 0, fitted * most, 0) if np.isfinite(most) else np.inf
    for _ in range(steps):
        worst = 0.0
        for axis, target in enumerate(targets):
            sums = fitted.sum(axis=tuple(a for a in range(fitted.ndim) if a != axis))
            worst = max(worst, np.abs(sums - target).max(initial=0))
            shape = [-1 if a == axis else 1 for a in range(fitted.ndim)]
            fitted = fitted * np.divide(target, sums, out=np.zeros_like(sums), where=sums > 0).reshape(shape)
            fitted = np.minimum(fitted, limit)
        if worst < near:
            break
    return fitted


def smoothed_targets(counts: np.ndarray, power: float = SMOOTHING) -> list[np.ndarray]:
    """Targets for (language, topic). Topics are smoothed within each language: most belong to one, and targets that
    contradict the languages' could not be met."""
    def smooth(sums):
        raised = sums ** power
        return raised / np.maximum(raised.sum(axis=-1, keepdims=True), 1e-12)
    languages = smooth(counts.sum(axis=1))
    return [languages, languages @ smooth(counts)]


def fit_weights(cells: DataFrame, most: float = 1 / KEPT) -> DataFrame:
    """(source, lang, topic, weight double) for cells (source, lang, topic, tokens), each of which is there once.

    In turn, every source is scaled to its target, and the sums by language and topic to theirs, until a round moves at
    most NEAR of all tokens. Cells stay in Spark; the driver holds only a number for each language and topic.
    """
    spark, of_source = cells.sparkSession, Window.partitionBy("source")
    by_source = cells.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total, raised = by_source.agg(F.sum("tokens"), F.sum(F.pow("tokens", F.lit(SMOOTHING)))).first()
    goal = F.pow(F.sum("tokens").over(of_source), F.lit(SMOOTHING)) * F.lit(float(total or 0) / (raised or 1))
    state = cells.select("*", goal.alias("goal"), F.when(F.col("tokens") > 0, 1.0).otherwise(0.0).alias("weight"))
    factors, targets = None, None
    while True:
        scaled = _scaled(state, factors, most).withColumn("sum", F.sum(F.col("tokens") * F.col("weight")).over(of_source))
        fitted = F.least(F.col("weight") * F.coalesce(F.try_divide("goal", "sum"), F.lit(0.0)), F.lit(most))
        state = cut_lineage(spark, scaled.select("source", "lang", "topic", "tokens", "goal", "before", fitted.alias("weight")), "weights")
        sums = state.groupBy("lang", "topic").agg(
            F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("weight")).alias("fitted"),
            F.sum(F.col("tokens") * F.abs(F.col("weight") - F.col("before"))).alias("moved")).collect()
        langs = {lang: i for i, lang in enumerate(dict.fromkeys(r.lang for r in sums))}
        at = [langs[r.lang] for r in sums], [r.topic for r in sums]
        counts, now = np.zeros((2, len(langs), TOPICS))
        counts[at], now[at] = [r.tokens for r in sums], [r.fitted for r in sums]
        wanted = rake(now, smoothed_targets(counts)) * counts.sum()
        ratio = np.divide(wanted, now, out=np.zeros_like(now), where=now > 0)
        factors = spark.createDataFrame([(r.lang, r.topic, float(ratio[langs[r.lang], r.topic])) for r in sums],
                                        "_lang string, _topic int, factor double")
        if sum(r.moved for r in sums) <= NEAR * counts.sum():
            break
    return _scaled(state, factors, most).select("source", "lang", "topic", "weight")


def _scaled(state: DataFrame, factors: DataFrame | None, most: float) -> DataFrame:
    """The cells with the factors of their language and topic applied, and the weight ``before`` that."""
    state = state.withColumn("before", F.col("weight"))
    if factors is None:
        return state
    joined = state.join(F.broadcast(factors), F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("topic") == F.col("_topic")))
    return joined.withColumn("weight", F.least(F.col("weight") * F.col("factor"), F.lit(most))).drop("_lang", "_topic", "factor")


def _weighted(stored: DataFrame, weights: DataFrame, cells: DataFrame, most: int) -> DataFrame:
    """``stored`` with the weight of each document's cell. No large cell is shuffled, as it would land in one task."""
    known = weights.select(F.struct("source", "lang", "topic").alias("cell"), "weight")
    rows = stored.withColumn("cell", F.struct("document.source", "document.lang", "topic"))
    same = rows.cell.eqNullSafe(known.cell)
    count, total = cells.agg(F.count(F.lit(1)), F.sum("documents")).first()
    if count <= most:
        return rows.join(F.broadcast(known), same, "left").drop("cell")
    large = cells.where(F.col("documents") > total // 1000).select(F.struct("source", "lang", "topic").alias("cell"))  # under 1,000
    in_large = rows.cell.eqNullSafe(large.cell)
    few = known.join(F.broadcast(large), known.cell.eqNullSafe(large.cell), "left_semi")
    return rows.join(F.broadcast(few), rows.cell.eqNullSafe(few.cell)).drop("cell").union(
        rows.join(F.broadcast(large), in_large, "left_anti").join(known, same, "left").drop("cell"))


def sample_mixture(docs: DataFrame, most_cells: int = CELLS) -> DataFrame:
    """(document struct, topic, n_tokens, weight, probability double, selected boolean) for every row of ``docs``.

    Needs doc_id, text, lang and source. Every source and language has its own target, however rare; null is a value like the
    others. Whether a document is drawn depends on its doc_id alone, so repeated ids (and all null ones) are drawn together if
    their cells agree. Documents without tokens take the weight of their cell, or 0 if the cell has no tokens. An empty table
    gives no rows.
    """
    stored = cut_lineage(docs.sparkSession, add_topics(docs), "topics")
    cells = cut_lineage(docs.sparkSession, stored.groupBy(F.col("document.source").alias("source"), F.col("document.lang").alias("lang"), "topic").agg(
        F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")), "cells")
    joined = _weighted(stored, fit_weights(cells.drop("documents")), cells, most_cells)
    draw = F.shiftrightunsigned(F.xxhash64("document.doc_id", F.lit(SEED)), 11) * F.lit(2.0 ** -53)
    probability = F.col("weight") * KEPT
    return joined.select("document", "topic", "n_tokens", "weight", probability.alias("probability"), (draw < probability).alias("selected"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of every document in a mixture with smoothed shares, and whether it was drawn."""
    return sample_mixture(read_table(spark, data_dir, "documents")).select(
        "document.doc_id", "document.source", "document.lang", "topic", "n_tokens", "weight", "probability", "selected")
