"""Character-level corpus work: cleaning, vocabulary, id encoding, shards, training windows, n-gram models,
next-character prediction and sampled generation.

Texts stay one row per document. Per-character work uses array higher-order functions on the split text
(constant-time element access), so a long document costs time linear in its length. The vocabulary of cleaned
text is ASCII-only (at most 128 entries), so it travels inside the plan as a scalar-subquery map, never through
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, as a Java regex class.
ASCII_PUNCTUATION = r"\p{Punct}"
NON_ASCII = r"[^\x00-\x7F]"


def clean_text(c) -> Column:
    """Delete ASCII punctuation, lower-case, delete every character above code point 127 (in that order)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(F.regexp_replace(c, ASCII_PUNCTUATION, "")), NON_ASCII, "")


def chars(c) -> Column:
    """The characters of a text as an array (empty text gives an empty array)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(c) == 0, F.array().cast("array<string>")).otherwise(F.split(c, ""))


def vocabulary(texts: DataFrame, text: str = "text") -> DataFrame:
    """(ch, n, char_id): character counts, ids from 1 by count descending, ties by code point."""
    counts = (texts.select(F.explode(chars(text)).alias("ch"))
              .groupBy("ch").agg(F.count(F.lit(1)).alias("n")))
    order = Window.orderBy(F.col("n").desc(), F.ascii("ch").asc(), F.col("ch").asc())
    return counts.withColumn("char_id", F.row_number().over(order).cast("int"))


def vocabulary_map(vocab: DataFrame) -> Column:
    """Scalar-subquery column: map from character to char_id."""
    return vocab.agg(F.map_from_entries(F.collect_list(F.struct("ch", "char_id")))).scalar()


def vocabulary_array(vocab: DataFrame) -> Column:
    """Scalar-subquery column: characters ordered by char_id (index i holds char_id i + 1)."""
    return vocab.agg(F.transform(F.sort_array(F.collect_list(F.struct("char_id", "ch"))),
                                 lambda s: s["ch"])).scalar()


def encode(texts: DataFrame, vocab: DataFrame, text: str = "text") -> DataFrame:
    """Adds ids: zero-based character ids (char_id - 1); characters outside the vocabulary are dropped."""
    # the map is computed once (scalar subquery) and attached as a column, since lambdas cannot hold subqueries
    staged = texts.withColumn("_vmap", vocabulary_map(vocab))
    ids = F.filter(F.transform(chars(text), lambda ch: F.element_at(F.col("_vmap"), ch) - 1),
                   lambda x: x.isNotNull())
    return staged.withColumn("ids", ids).drop("_vmap")


def decode(df: DataFrame, ids: str, vocab: DataFrame, name: str = "decoded") -> DataFrame:
    """Adds the text of zero-based ids."""
    staged = df.withColumn("_varr", vocabulary_array(vocab))
    return staged.withColumn(name, F.array_join(F.transform(ids, lambda i: F.get(F.col("_varr"), i)), "")) \
        .drop("_varr")


def shards(df: DataFrame, ids: str = "ids", parts: int = 30) -> DataFrame:
    """``parts`` contiguous shards per row: the first n mod parts are one longer. (shard, start, length)."""
    n = F.size(ids)
    q, r = F.floor(n / parts), n % parts
    s = F.col("shard")
    return (df.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("shard"))
            .withColumns({"start": (s * q + F.least(s, r)).cast("bigint"),
                          "length": (q + F.when(s < r, 1).otherwise(0)).cast("bigint")}))


def _window_starts(offset: Column, length: Column, size: int, stride: int) -> Column:
    count = F.when(length >= size, F.floor((length - size) / stride) + 1).otherwise(F.lit(0))
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), (count - 1).cast("int")),
                                         lambda k: offset + k * stride)).otherwise(F.array().cast("array<int>"))


def training_windows(df: DataFrame, ids: str = "ids", train_fraction: float = 0.9, size: int = 101,
                     stride: int = 100) -> DataFrame:
    """Windows of ``size`` ids at offsets 0, stride, ... inside the train part (first floor(f*n) ids) and the
    valid part (the rest), separately; a short tail is dropped. (part, start, inputs, targets)."""
    n = F.size(ids)
    cut = F.floor(n * F.lit(train_fraction)).cast("int")
    parts = F.array(
        F.struct(F.lit("train").alias("part"), _window_starts(F.lit(0), cut, size, stride).alias("starts")),
        F.struct(F.lit("valid").alias("part"), _window_starts(cut, n - cut, size, stride).alias("starts")))
    exploded = (df.select("*", F.explode(parts).alias("_p"))
                .select("*", F.explode("_p.starts").alias("start")).withColumn("part", F.col("_p.part")))
    return exploded.select(*df.columns, "part", F.col("start").cast("bigint").alias("start"),
                           F.slice(ids, F.col("start") + 1, size - 1).alias("inputs"),
                           F.slice(ids, F.col("start") + 2, size - 1).alias("targets"))


def context_events(df: DataFrame, chars_col: str, order: int, limit: Column | None = None) -> DataFrame:
    """(context, next) for every position with ``order`` preceding characters (contexts stay in their row).

    ``limit`` caps the positions used (e.g. the train part); default is the whole array.
    """
    arr = F.col(chars_col)
    m = limit if limit is not None else F.size(arr)
    positions = F.when(m > order, F.sequence(F.lit(order + 1), m)).otherwise(F.array().cast("array<int>"))

    def event(i):
        ctx = F.lit("") if order == 0 else F.concat(*[F.element_at(arr, i - order + j) for j in range(order)])
        return F.struct(ctx.alias("context"), F.element_at(arr, i).alias("next"))

    return df.select(F.explode(F.transform(positions, event)).alias("e")).select("e.context", "e.next")


def ngram_counts(events: DataFrame) -> DataFrame:
    """(context, next, count, context_count)."""
    counts = events.groupBy("context", "next").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("context_count", F.sum("count").over(Window.partitionBy("context")))


def add_one_probabilities(counts: DataFrame, vocab_size: Column) -> DataFrame:
    """prob = (count + 1) / (context_count + V)."""
    return counts.withColumn("prob", (F.col("count") + 1) / (F.col("context_count") + vocab_size))


def best_next(counts: DataFrame) -> DataFrame:
    """Most frequent next character per context, ties by code point: (context, next_char, count)."""
    key = F.struct(F.col("count"), (-F.ascii("next")).alias("neg_code"))
    return counts.groupBy("context").agg(F.max_by("next", key).alias("next_char"))


def context_model(counts: DataFrame) -> DataFrame:
    """(context, nexts map<next, count>, context_count): one row per context, at most V entries each."""
    return counts.groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("next", "count"))).alias("nexts"),
                                         F.sum("count").alias("context_count"))


def sample_next(model_map: Column, context_count: Column, vocab_arr: Column, vocab_size: Column,
                temperature: float, u: Column) -> Column:
    """Draw a character with weight ((count + 1) / (context_count + V))^(1/T) using the uniform ``u``."""
    weights = F.transform(vocab_arr, lambda ch: F.pow(
        (F.coalesce(F.element_at(model_map, ch), F.lit(0)) + 1) / (F.coalesce(context_count, F.lit(0)) + vocab_size),
        F.lit(1.0 / temperature)))
    total = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
    target = u * total
    init = F.struct(F.lit(0.0).alias("acc"), F.lit(-1).alias("idx"), F.lit(0).alias("i"))
    pick = F.aggregate(weights, init, lambda s, w: F.struct(
        (s["acc"] + w).alias("acc"),
        F.when((s["idx"] < 0) & (s["acc"] + w > target), s["i"]).otherwise(s["idx"]).alias("idx"),
        (s["i"] + 1).alias("i")))
    idx = F.when(pick["idx"] < 0, F.size(vocab_arr) - 1).otherwise(pick["idx"])
    return F.get(vocab_arr, idx)
