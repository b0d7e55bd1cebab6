import math
from collections import Counter

from pyspark.sql import functions as F

from conftest import ODD, SMALL, duck, same_rows
from tabulon.operators import text as ops
from tabulon.plans import corpus

# Made-up documents with punctuation, accents, emoji, an empty one and a short one.
DOCS = [("a", "¡Hola, Mundo! Árbol; café 😀 ABC-def."), ("b", ""), ("c", "xyz"), ("d", "ab" * 260)]


def texts(spark):
    df = spark.createDataFrame(DOCS, "path string, content string")
    return df.select("path", ops.clean_text("content").alias("text"))


def py_clean(s):
    s = "".join(ch for ch in s if ch not in '!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~')
    return "".join(ch for ch in s.lower() if ord(ch) < 128)


def test_clean_text(spark):
    got = {r.path: r.text for r in texts(spark).collect()}
    assert got == {p: py_clean(c) for p, c in DOCS}


def test_vocabulary_and_round_trip(spark):
    t = texts(spark)
    vocab = ops.vocabulary(t)
    rows = vocab.collect()
    counts = Counter("".join(py_clean(c) for _, c in DOCS))
    assert {r.ch: r.n for r in rows} == dict(counts)
    order = sorted(counts, key=lambda ch: (-counts[ch], ord(ch)))
    assert [r.ch for r in sorted(rows, key=lambda r: r.char_id)] == order
    enc = ops.encode(t, vocab)
    back = ops.decode(enc, "ids", vocab).collect()
    assert all(r.decoded == r.text for r in back)
    assert [r.ids for r in back if r.path == "b"] == [[]]


def test_shards_cover_text_without_gaps(spark):
    df = spark.createDataFrame([("x", list(range(n))) for n in (0, 7, 30, 61)], "path string, ids array<int>")
    df = df.withColumn("n", F.size("ids"))
    rows = ops.shards(df, "ids", 30).collect()
    for n in (0, 7, 30, 61):
        parts = sorted((r.shard, r.start, r.length) for r in rows if r.n == n)
        assert len(parts) == 30 and sum(p[2] for p in parts) == n
        assert all(parts[i][1] + parts[i][2] == parts[i + 1][1] for i in range(29))
        assert [p[2] for p in parts] == [n // 30 + (1 if s < n % 30 else 0) for s in range(30)]


def test_training_windows(spark):
    n = 1000
    df = spark.createDataFrame([("x", list(range(n)))], "path string, ids array<int>")
    rows = ops.training_windows(df).collect()
    cut = math.floor(0.9 * n)
    train = sorted(r.start for r in rows if r.part == "train")
    valid = sorted(r.start for r in rows if r.part == "valid")
    assert train == list(range(0, cut - 100, 100)) and valid == [] if n - cut < 101 else True
    for r in rows:
        assert r.inputs == list(range(r.start, r.start + 100)) and r.targets == list(range(r.start + 1, r.start + 101))


def test_validation_windows_start_behind_the_training_part(spark):
    df = spark.createDataFrame([("x", list(range(3011)))], "path string, ids array<int>")
    rows = ops.training_windows(df).where("part = 'valid'").orderBy("start").collect()
    assert [(r.start, r.inputs[0], r.targets[-1]) for r in rows] == [(2709, 2709, 2809), (2809, 2809, 2909), (2909, 2909, 3009)]


def test_next_char_prediction_follows_the_longest_known_context(spark, scratch):
    """Made-up files: 'bca' is known, and of 'zab' only 'ab'."""
    files = [("one", "ABC abcabcabcabcabcabcaXYZ".replace(" ", ""), None), ("two", "zab!q", None), ("none", "", None)]
    spark.createDataFrame(files, "path string, content string, modified_at timestamp").write.parquet(scratch + "/text_files.parquet")
    found = {r.path: tuple(r)[1:] for r in corpus.next_char_prediction(spark, scratch).collect()}
    assert found == {"one": ("bca", 3, "b"), "two": ("zab", 2, "c")}


def test_ngram_probabilities_sum_to_one(spark):
    rows = corpus.char_ngram_model(spark, SMALL).collect()
    v = corpus.char_vocabulary(spark, SMALL).count()
    by_ctx = {}
    for r in rows:
        by_ctx.setdefault(r.context, []).append(r)
    for ctx, rs in by_ctx.items():
        total = sum(r.prob for r in rs) + (v - len(rs)) / (rs[0].context_count + v)
        assert math.isclose(total, 1.0, rel_tol=1e-9)


def test_generation_is_reproducible(spark):
    a = corpus.generate_text(spark, SMALL, n_chars=6).collect()
    b = corpus.generate_text(spark, SMALL, n_chars=6).collect()
    assert same_rows(a, b) and all(len(r.generated) == 6 for r in a)


def test_next_char_prediction_backs_off(spark):
    rows = corpus.next_char_prediction(spark, ODD).collect()
    assert rows and all(0 <= r.context_len <= 3 and len(r.next_char) == 1 for r in rows)


def test_char_model_beats_single_letter_frequencies(spark):
    """Knowing the letters before must help: the loss is below that of guessing by how often each letter occurs."""
    got = dict(corpus.char_model_training(spark, ODD).collect())
    counts = [r.n for r in corpus.char_vocabulary(spark, ODD).collect()]
    entropy = -sum(n / sum(counts) * math.log(n / sum(counts)) for n in counts)
    assert got["valid_cross_entropy"] < 0.95 * entropy < math.log(got["vocab_size"])


def test_text_queries_match_sql(spark):
    for fn, sql in ((corpus.cleaned_text, corpus.CLEANED_TEXT_SQL), (corpus.char_vocabulary, corpus.VOCABULARY_SQL),
                    (corpus.text_shards, corpus.SHARDS_SQL), (corpus.encoded_text, corpus.ENCODED_TEXT_SQL),
                    (corpus.char_ngram_model, corpus.NGRAM_MODEL_SQL)):
        assert same_rows(fn(spark, SMALL).collect(), duck(SMALL).sql(sql).fetchall())
