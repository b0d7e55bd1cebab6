"""Character-model jobs over ``text_files``: cleaning, vocabulary, encoding, shards, windows, n-gram models,
prediction, generation and a trained interpolated n-gram model with held-out weight fitting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.hashing import unit_draw
from tabulon.operators import text as ops
from tabulon.session import cut_lineage, work_path
from tabulon.sources.tables import read_table

TRAIN_FRACTION = 0.9
WINDOW = 101
STRIDE = 100
ORDER = 3


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files").select("path", "content")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return files(spark, data_dir).select("path", ops.clean_text("content").alias("text"))


def cleaned_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file without ASCII punctuation, lower-cased, without non-ASCII characters."""
    return cleaned(spark, data_dir).withColumn("n_chars", F.length("text").cast("bigint"))


def char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of the cleaned corpus with ids from 1 by descending frequency."""
    return ops.vocabulary(cleaned(spark, data_dir))


def _encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    texts = cleaned(spark, data_dir)
    vocab = ops.vocabulary(texts)
    return ops.encode(texts, vocab), vocab


def encoded_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned file as zero-based character ids."""
    enc, _ = _encoded(spark, data_dir)
    return enc.select("path", "ids")


def text_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 contiguous shards of nearly equal length per encoded file."""
    enc, _ = _encoded(spark, data_dir)
    return ops.shards(enc.select("path", "ids"), "ids", 30).select("path", F.col("shard").cast("int"), "start",
                                                                  "length")


def char_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """101-character windows of the train and valid parts, as 100 inputs and 100 shifted targets."""
    enc, _ = _encoded(spark, data_dir)
    return ops.training_windows(enc.select("path", "ids"), "ids", TRAIN_FRACTION, WINDOW, STRIDE).select(
        "path", "part", "start", "inputs", "targets")


def _train_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = cleaned(spark, data_dir)
    return texts.select("path", ops.chars("text").alias("chars"),
                        F.floor(F.length("text") * F.lit(TRAIN_FRACTION)).cast("int").alias("m"))


def _vocab_size(spark: SparkSession, data_dir: str) -> F.Column:
    return ops.vocabulary(cleaned(spark, data_dir)).agg(F.count(F.lit(1))).scalar()


def char_ngram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-one smoothed next-character probabilities after each observed three-character context."""
    tc = _train_chars(spark, data_dir)
    counts = ops.ngram_counts(ops.context_events(tc, "chars", ORDER, F.col("m")))
    return ops.add_one_probabilities(counts, _vocab_size(spark, data_dir)).select(
        "context", "next", "count", "context_count", "prob")


def next_char_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely next character after each file's last three train characters, backing off to shorter
    contexts (the empty context always counts)."""
    tc = _train_chars(spark, data_dir)
    best = None
    for k in range(ORDER, -1, -1):
        b = ops.best_next(ops.ngram_counts(ops.context_events(tc, "chars", k, F.col("m")))).withColumn(
            "context_len", F.lit(k))
        best = b if best is None else best.unionByName(b)
    prompts = tc.where(F.col("m") > 0).select(
        "path", F.array_join(F.slice("chars", F.greatest(F.col("m") - 2, F.lit(1)),
                                     F.least(F.col("m"), F.lit(ORDER))), "").alias("prompt"))
    cands = prompts.select("path", "prompt", F.explode(F.sequence(F.lit(0), F.least(F.length("prompt"), F.lit(ORDER))))
                           .alias("context_len"))
    cands = cands.withColumn("context", F.when(F.col("context_len") == 0, F.lit("")).otherwise(
        F.expr("substring(prompt, length(prompt) - context_len + 1, context_len)")))
    hits = cands.join(best, ["context_len", "context"])
    return hits.groupBy("path", "prompt").agg(F.max_by(F.struct("context_len", "next_char"), "context_len").alias("b")) \
        .select("path", "prompt", F.col("b.context_len").cast("int").alias("context_len"),
                F.col("b.next_char").alias("next_char"))


def generate_text(spark: SparkSession, data_dir: str, n_chars: int = 20, temperature: float = 1.0,
                  seed: int = 42) -> DataFrame:
    """Extend each file's prompt (its last three train characters) by ``n_chars`` characters drawn from the
    add-one three-character model with temperature-scaled weights. Draws are keyed by file and step, so a rerun
    gives the same text. The state is one row per prompt; its lineage is cut every few steps."""
    tc = _train_chars(spark, data_dir)
    counts = ops.ngram_counts(ops.context_events(tc, "chars", ORDER, F.col("m")))
    model = cut_lineage(spark, ops.context_model(counts), "char_model")
    vocab = ops.vocabulary(cleaned(spark, data_dir))
    varr, vsize = ops.vocabulary_array(vocab), vocab.agg(F.count(F.lit(1))).scalar()
    state = tc.where(F.col("m") > 0).select(
        "path", F.array_join(F.slice("chars", F.greatest(F.col("m") - 2, F.lit(1)),
                                     F.least(F.col("m"), F.lit(ORDER))), "").alias("prompt"))
    state = state.withColumns({"text": F.col("prompt"), "_varr": varr, "_vsize": vsize})
    state = cut_lineage(spark, state, "generation")
    for step in range(n_chars):
        ctx = F.expr(f"substring(text, greatest(length(text) - {ORDER - 1}, 1), {ORDER})")
        joined = state.withColumn("context", ctx).join(model, "context", "left")
        u = unit_draw(F.concat(F.col("path"), F.lit(f"#{step}")), seed)
        nxt = ops.sample_next(F.col("nexts"), F.col("context_count"), F.col("_varr"), F.col("_vsize"),
                              temperature, u)
        state = joined.select("path", "prompt", F.concat("text", nxt).alias("text"), "_varr", "_vsize")
        if step % 5 == 4:
            state = cut_lineage(spark, state, "generation")
    return state.select("path", "prompt", F.expr("substring(text, length(prompt) + 1)").alias("generated"), "text")


# ------------------------------------------------------------ trained model

MAX_ORDER = 4
EM_ROUNDS = 8


def _events(enc: DataFrame, part: str) -> DataFrame:
    """Target positions covered by the part's windows, each with up to MAX_ORDER preceding ids."""
    n = F.size("ids")
    cut = F.floor(n * F.lit(TRAIN_FRACTION)).cast("int")
    length = cut if part == "train" else n - cut
    offset = F.lit(0) if part == "train" else cut
    count = F.when(length >= WINDOW, F.floor((length - WINDOW) / STRIDE) + 1).otherwise(F.lit(0)).cast("int")
    positions = F.when(count > 0, F.sequence(offset + 1, offset + count * STRIDE)).otherwise(
        F.array().cast("array<int>"))

    def event(t):
        hist = F.slice("ids", F.greatest(t - MAX_ORDER + 1, F.lit(1)), F.least(t, F.lit(MAX_ORDER)))
        window_no = F.floor((t - offset - 1) / STRIDE)
        return F.struct(hist.alias("hist"), F.element_at("ids", t + 1).alias("next"), window_no.alias("window_no"))

    return enc.select("path", F.explode(F.transform(positions, event)).alias("e")).select(
        "path", "e.hist", "e.next", "e.window_no")


def _ctx(k: int) -> F.Column:
    return F.when(F.size("hist") >= k, F.array_join(F.slice("hist", -k, k) if k > 0 else F.array(), ",")) \
        if k > 0 else F.lit("")


def _order_models(events: DataFrame) -> list[DataFrame]:
    models = []
    for k in range(MAX_ORDER + 1):
        ev = events.select(_ctx(k).alias("context"), "next").where(F.col("context").isNotNull())
        counts = ev.groupBy("context", "next").agg(F.count(F.lit(1)).alias("count"))
        models.append(counts.groupBy("context").agg(
            F.map_from_entries(F.collect_list(F.struct("next", "count"))).alias(f"m{k}"),
            F.sum("count").alias(f"t{k}")).withColumnRenamed("context", f"c{k}"))
    return models


def _with_order_probs(events: DataFrame, models: list[DataFrame], vsize: F.Column) -> DataFrame:
    """The probability of ``next`` by each order for every different (history, next), and how many ``times`` it occurs."""
    pairs = events.groupBy("hist", "next").agg(F.count(F.lit(1)).alias("times"))
    out = pairs.select("next", "times", *[_ctx(k).alias(f"c{k}") for k in range(MAX_ORDER + 1)])
    for k, m in enumerate(models):
        out = out.join(m if k else F.broadcast(m), f"c{k}", "left")  # without a context there is a single row
    cols = []
    for k in range(MAX_ORDER + 1):
        cnt = F.coalesce(F.element_at(F.col(f"m{k}"), F.col("next")), F.lit(0))
        if k == 0:
            cols.append(((cnt + 1) / (F.coalesce(F.col("t0"), F.lit(0)) + vsize)).alias("p0"))
        else:
            cols.append(F.when(F.col(f"t{k}") > 0, cnt / F.col(f"t{k}")).alias(f"p{k}"))
    return out.select("times", *cols)


def _mean(c: F.Column) -> F.Column:
    return F.try_divide(F.sum(c * F.col("times")), F.sum("times"))


def _mixture(lams: list[float]) -> F.Column:
    num = sum(F.coalesce(F.col(f"p{k}") * lams[k], F.lit(0.0)) for k in range(len(lams)))
    den = sum(F.when(F.col(f"p{k}").isNotNull(), F.lit(lams[k])).otherwise(F.lit(0.0)) for k in range(len(lams)))
    return num / den


def train_interpolated_model(spark: SparkSession, enc: DataFrame, vocab: DataFrame, out_dir: str) -> dict:
    """Interpolated n-gram model (orders 0..4) trained on train windows only.

    Interpolation weights are fitted by EM on every tenth train window held out from the counts; the loss of
    each EM round is recorded. Final counts use all train windows. Returns the metrics and writes the vocabulary,
    the per-order count tables, the weights and the round losses below ``out_dir``.
    """
    vsize = vocab.agg(F.count(F.lit(1))).scalar()
    train = cut_lineage(spark, _events(enc, "train"), "char_train_events")
    held = train.where(F.col("window_no") % 10 == 9)
    fit = train.where(F.col("window_no") % 10 != 9)
    held_p = cut_lineage(spark, _with_order_probs(held, _order_models(fit), vsize), "char_heldout_probs")
    lams = [1.0 / (MAX_ORDER + 1)] * (MAX_ORDER + 1)
    rounds = []
    for r in range(EM_ROUNDS):
        mix = _mixture(lams)
        resp = [_mean(F.coalesce(F.col(f"p{k}") * lams[k] / mix, F.lit(0.0))).alias(f"r{k}")
                for k in range(MAX_ORDER + 1)]
        row = held_p.agg(_mean(-F.log(mix)).alias("loss"), *resp).first()
        if row["loss"] is None:
            break
        rounds.append((r, float(row["loss"])))
        total = sum(row[f"r{k}"] for k in range(MAX_ORDER + 1))
        if total <= 0:
            break
        lams = [max(row[f"r{k}"] / total, 1e-6) for k in range(MAX_ORDER + 1)]
    models = _order_models(train)
    for k, m in enumerate(models):
        m.write.mode("overwrite").parquet(f"{out_dir}/order_{k}")
    vocab.write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    saved = [spark.read.parquet(f"{out_dir}/order_{k}") for k in range(MAX_ORDER + 1)]
    valid = _events(enc, "valid")
    valid_p = _with_order_probs(valid, saved, vsize)
    ce_row = valid_p.agg(_mean(-F.log(_mixture(lams))).alias("ce"), F.coalesce(F.sum("times"), F.lit(0)).alias("n")).first()
    spark.createDataFrame([(k, float(l)) for k, l in enumerate(lams)], "order int, weight double") \
        .write.mode("overwrite").parquet(f"{out_dir}/weights")
    spark.createDataFrame(rounds or [(0, float("nan"))], "round int, heldout_cross_entropy double") \
        .write.mode("overwrite").parquet(f"{out_dir}/rounds")
    return {"valid_cross_entropy": ce_row["ce"], "valid_targets": ce_row["n"], "weights": lams}


def char_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole character-model job: clean, encode, window, train, report validation cross-entropy."""
    enc, vocab = _encoded(spark, data_dir)
    enc = cut_lineage(spark, enc.select("path", "ids"), "char_encoded")
    vocab = cut_lineage(spark, vocab, "char_vocabulary")
    windows = ops.training_windows(enc, "ids", TRAIN_FRACTION, WINDOW, STRIDE)
    counts = windows.groupBy("part").count().collect()
    n_windows = {r["part"]: r["count"] for r in counts}
    result = train_interpolated_model(spark, enc, vocab, work_path(spark, "models", "char_model"))
    vocab_size = vocab.count()
    rows = [("vocab_size", float(vocab_size)), ("train_windows", float(n_windows.get("train", 0))),
            ("valid_windows", float(n_windows.get("valid", 0))),
            ("valid_cross_entropy", float(result["valid_cross_entropy"])
             if result["valid_cross_entropy"] is not None else math.nan)]
    return spark.createDataFrame(rows, "metric string, value double")


# ---- DuckDB statements used as independent checks ----

_CLEAN_SQL = ("regexp_replace(lower(regexp_replace(content, '[!-/:-@\\[-`{-~]', '', 'g')), '[^\\x00-\\x7F]', '', 'g')")

CLEANED_TEXT_SQL = f"SELECT path, {_CLEAN_SQL} AS text, CAST(length({_CLEAN_SQL}) AS BIGINT) AS n_chars FROM text_files"

VOCABULARY_SQL = f"""
SELECT ch, n, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, unicode(ch)) AS INTEGER) AS char_id FROM (
  SELECT ch, COUNT(*) AS n FROM (SELECT unnest(string_split({_CLEAN_SQL}, '')) AS ch FROM text_files) t
  WHERE ch <> '' GROUP BY ch) c
"""

SHARDS_SQL = f"""
SELECT path, CAST(s.range AS INTEGER) AS shard,
       CAST(s.range * (n // 30) + LEAST(s.range, n % 30) AS BIGINT) AS start,
       CAST(n // 30 + CASE WHEN s.range < n % 30 THEN 1 ELSE 0 END AS BIGINT) AS length
FROM (SELECT path, length({_CLEAN_SQL}) AS n FROM text_files) t, range(0, 30) s
"""

ENCODED_TEXT_SQL = f"""
WITH v AS ({VOCABULARY_SQL}), t AS (SELECT path, {_CLEAN_SQL} AS text FROM text_files)
SELECT t.path, COALESCE((SELECT CAST(list(v.char_id - 1 ORDER BY g.i) AS INTEGER[])
                         FROM (SELECT unnest(range(1, length(t.text) + 1)) AS i) g
                         JOIN v ON v.ch = substr(t.text, g.i, 1)), CAST([] AS INTEGER[])) AS ids
FROM t
"""

NGRAM_MODEL_SQL = f"""
WITH t AS (SELECT {_CLEAN_SQL} AS text FROM text_files),
tr AS (SELECT substr(text, 1, CAST(FLOOR(length(text) * 0.9) AS INTEGER)) AS tt FROM t),
ev AS (SELECT substr(tt, g.i - 3, 3) AS context, substr(tt, g.i, 1) AS next
       FROM tr, LATERAL (SELECT unnest(range(4, length(tt) + 1)) AS i) g),
c AS (SELECT context, next, COUNT(*) AS count FROM ev GROUP BY 1, 2),
vs AS (SELECT COUNT(*) AS v FROM ({VOCABULARY_SQL}) x)
SELECT context, next, count, SUM(count) OVER (PARTITION BY context) AS context_count,
       (count + 1) / (SUM(count) OVER (PARTITION BY context) + (SELECT v FROM vs)) AS prob
FROM c
"""
