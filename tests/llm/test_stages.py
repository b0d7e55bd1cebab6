"""The corpus pipeline and its stages against brute force, on rows made up for the tests."""

import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from tabulon.llm import chat, decontamination, sharding, token_counts, toxicity

DOCS = "doc_id long, text string, lang string, source string, items long"  # the last name is also a result's
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(12)
    known = [f"{a}{b}" for a in "bcdfghkl" for b in ("an", "ör", "im", "us")]
    texts = [" ".join(draw.choices(known, k=draw.randint(1, 300))) for _ in range(150)] + [None, "", " ., ", "x " * 60_000]
    texts += [texts[3]] * 4
    return [(i, text, draw.choice(["en", "fr"]), draw.choice("abc"), i) for i, text in enumerate(texts)] + [(3, "a repeated id", None, None, 0), (None, "no id", "en", "a", 0)]


def test_overlap_with_test_items_matches_brute_force(spark, rows):
    draw = random.Random(13)
    items = []
    for n in range(60):
        some = words(draw.choice(rows[:150])[1])
        at = draw.randrange(len(some))
        items.append((f"i{n}", " , ".join(some[at:at + draw.randint(1, 30)]).upper().replace("Ö", "ö")))
    items += [("null", None), ("none", "?"), ("same", items[0][1])]
    windows = {}
    for name, text in items:
        some = words(text)
        for at in range(max(len(some) - 12, 1) if some else 0):
            windows.setdefault(tuple(some[at:at + 13]), set()).add(name)
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id string, text string")
    want = Counter()
    for row in rows:
        some, hit, names = words(row[1]), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(some) - size + 1):
                if found := windows.get(tuple(some[at:at + size])):
                    hit |= set(range(at, at + size))
                    names |= found
        want[row[0], row[1], len(some), len(hit), tuple(sorted(names)), bool(hit) and 20 * len(hit) >= len(some)] += 1
    for block_bytes in (400, 1 << 20):
        found = decontamination.contamination(decontamination.find_passages(docs, tests, block_bytes=block_bytes)).collect()
        assert Counter((r.document.doc_id, r.document.text, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found) == want


def test_without_documents_or_test_items_nothing_is_found(spark, rows):
    docs, tests = spark.createDataFrame(rows, DOCS), spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert decontamination.find_passages(docs.limit(0), tests).count() == 0
    assert decontamination.remove_contaminated(docs, tests.limit(0)).count() == len(rows)


def test_shards_are_cut_at_equal_bytes(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(9)
    found = sharding.assign_shards(docs, 7, sharding.text_bytes(), ["doc_id"]).collect()
    order = sorted(found, key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.document.doc_id is None else r.document.doc_id for r in order]
    assert ids == sorted(-1 if row[0] is None else row[0] for row in rows)
    total, before = sum(len((row[1] or "").encode()) + 16 for row in rows), 0
    slots = Counter()
    for r in order:
        assert r.size == len((r.document.text or "").encode()) + 16
        assert r.shard == min(6, (2 * before + r.size) * 7 // (2 * total)) and r.slot == slots[r.shard]
        before += r.size
        slots[r.shard] += 1


def test_toxicity_of_long_and_missing_texts(spark):
    made = [(i, "you vile rotten fool " * 5 if i % 3 == 0 else "a calm day by the sea " * 5, "en", "a", i) for i in range(300)]
    made += [(1000, None, "en", "a", 0), (1001, "vile rotten fool " * 50_000, "en", "a", 0), (1002, "the calm sea " * 50_000, "en", "a", 0)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)] + [(None, 1, 1), (5000, None, 1)], "doc_id long, quality long, toxic long")
    docs = spark.createDataFrame(made, DOCS).withColumnRenamed("items", "p_toxic")
    rejected = {r.document.doc_id: r.rejected for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(rejected) == len(made) and rejected[1001] and not rejected[1000] and not rejected[1002]
    assert all(rejected[i] == (i % 3 == 0) for i in range(300))
    assert toxicity.remove_toxic(docs.limit(0), labels).count() == 0 and toxicity.remove_toxic(docs, labels.limit(0)).count() == len(made)


def test_chat_with_odd_conversations(spark):
    """Made-up turns: no conversation id, equal turn numbers and a very long text."""
    schema = "conv_id long, turn long, role string, text string"
    turns = [(None, 0, "user", "a"), (None, 0, "assistant", "b"), (1, 5, "assistant", "long " * 200_000), (1, 5, "assistant", "another")]
    found = {r.conv_id: r for r in chat.read_back(chat.expand_replies(spark.createDataFrame(turns, schema))).collect()}
    assert found[None].n_turns == found[1].n_turns == 2
    assert (found[None].loss_chars, found[1].loss_chars) == (1, 1_000_007)
    assert chat.expand_replies(spark.createDataFrame([], schema)).count() == 0


def test_pipeline_keeps_clean_documents(spark, scratch):
    """Made-up documents with toxic ones, near copies and a passage of the benchmark among them."""
    draw = random.Random(14)
    known = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "lmnrst"]
    clean = [(i, " ".join(draw.choices(known, k=80)), "en", f"s{i % 3}", 7) for i in range(400)]
    toxic = [(1000 + i, " ".join(draw.choices(known, k=20) + ["vile", "rotten", "fool"] * 5), "en", "s1", 7) for i in range(100)]
    copies = [(2000 + i, clean[i][1], "en", "s1", 7) for i in range(50)]
    leaked = [(3000, clean[60][1][:40] + " " + " ".join(f"exam{i}" for i in range(40)), "en", "s1", 7)]
    docs = spark.createDataFrame(clean + toxic + copies + leaked, DOCS)
    docs.write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(200)] + [(1000 + i, 1, 1) for i in range(80)], "doc_id long, quality long, toxic long").write.parquet(
        scratch + "/labels.parquet")
    spark.createDataFrame([("t", " ".join(f"exam{i}" for i in range(40)))], "item_id string, text string").write.parquet(scratch + "/benchmark.parquet")
    kept, left = docs, []
    for _, stage in corpus_pipeline.STAGES:
        path = f"{scratch}/{len(left)}"
        stage(spark, kept, scratch).write.parquet(path)
        kept = spark.read.parquet(path)
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
        assert kept.columns[:5] == docs.columns
    ids = {row[0] for row in clean}
    assert left[0] == ids | {2000 + i for i in range(50)} | {3000} and left[1] == ids | {3000} and left[2] == ids
    assert left[3] < ids and 100 < len(left[3]) < 300 and left[4] == left[3]
    for n in range(5):
        empty = corpus_pipeline.STAGES[n][1](spark, docs.limit(0), scratch)
        assert empty.count() == 0 and empty.columns[:5] == docs.columns


def test_no_texts_have_no_token_counts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert token_counts.count_tokens(spark.createDataFrame([], DOCS), model).count() == 0
