"""Corpus operators against brute force and exact round trips, on small rows made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm import (chat, decontamination, exact_dedup, mixing, repeated_passages, sharding, simhash, token_counts,
                         token_files, toxicity, word_features)
from tabulon.llm.fm_index import FMIndex
from tabulon.llm.radix_trie import RadixTrie

DOCS = "doc_id long, text string, lang string, source string, row long"
FILES = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random words, copies in other case, near copies, null, empty, blank and very long texts."""
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeñö"), 4)) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary, size)) for size in rng.integers(1, 150, 60)]
    texts += [texts[3].upper(), texts[3], texts[3], texts[7] + " end", "start  of\n" + texts[9] + "  ", texts[9] + " " + texts[9]]
    texts += [None, None, "", "   ", " \n x", "<|endoftext|> </s> a▁b ▁ c", " ".join(rng.choice(vocabulary, 30_000))]
    kinds = [("en", "a"), ("de", "b"), (None, "c"), ("en", None)]
    made = [(i + 1, text, *kinds[i % 4], i) for i, text in enumerate(texts)]
    return made + [(None, texts[3], "en", "a", 900), (None, "only here", "en", "a", 901), (5, "a repeated key", "en", "a", 902)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return (text or "").encode().lower()


def test_trie_holds_every_string():
    keys = [b"", b"a", b"ab", b"abc", b"abd", b"b" * 1000, b"b" * 999 + b"c"]
    trie = RadixTrie()
    for key in keys * 2:
        node = trie.terminal(key)
        node.value = (node.value or 0) + 1
    assert dict(trie.items()) == {key: 2 for key in keys}


def test_equal_texts_have_one_owner(docs, rows, none):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    for keep, best in (("largest", max), ("smallest", min)):
        found = exact_dedup.find_owners(docs, keep=keep).collect()
        assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
        for text, ids in groups.items():
            same = [r for r in found if r.text_sha256 == hashlib.sha256(text).hexdigest()]
            want = best((i for i in ids if i is not None), default=None)
            assert {(r.keep_id, r.group_size) for r in same} == {(want, len(ids))}
    assert exact_dedup.find_owners(none).count() == 0


def test_shards_are_contiguous_and_balanced(docs, rows, none):
    small = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 2000)
    found = sharding.assign_shards(small, 7, sharding.text_bytes(), ["doc_id"]).collect()
    assert sorted(r.document.row for r in found) == sorted(r[4] for r in rows if len(r[1] or "") < 2000)
    found.sort(key=lambda r: (r.shard, r.slot))
    ids = [r.document.doc_id or 0 for r in found]
    assert ids == sorted(ids)
    for shard in range(7):
        assert [r.slot for r in found if r.shard == shard] == list(range(sum(r.shard == shard for r in found)))
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    assert sharding.assign_shards(none, 7, sharding.text_bytes(), ["doc_id"]).count() == 0


def test_token_counts_equal_the_tokenizer(docs, rows):
    model = os.path.join(FILES, "piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=model).encode
    found = token_counts.count_tokens(docs, model).collect()
    assert Counter(map(tuple, found)) == Counter((i, len((t or "").encode()), len(encode(t or ""))) for i, t, *_ in rows)


def test_token_files_round_trip(docs, rows, none, spark, scratch):
    file = os.path.join(FILES, "byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    token_files.write_token_files(docs, f"{scratch}/ids", file, bits=True)
    found = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert Counter((r.key, r.n_tokens) for r in found) == Counter(
        (i, len(encode(t or "", add_special_tokens=False).ids) + 1) for i, t, *_ in rows)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1001).astype("<u4")
    for bits in (False, True):
        assert (token_files.join_planes(token_files.shuffle_planes(ids, bits), len(ids)) == ids).all()
    token_files.write_token_files(none, f"{scratch}/none", file)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_remembered_words_encode_as_the_whole_text_does():
    file = os.path.join(FILES, "byte_bpe_50k.json")
    encode, whole = token_files.Encoder(file).encode, Tokenizer.from_file(file).encode
    rng = np.random.default_rng(2)
    parts = [*"abZ'r.,!$19 \n\t\u0301\u3000", " the", " ", "  ", " \n", "\xe9", "\xd7", "\u0130", "\u65e5", "'re", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(rng.choice(parts, rng.integers(0, 30)))
        assert encode(text) == np.array(whole(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_fingerprint_follows_its_definition():
    for text in ("", "one", "one two three", "A b  c\td e f e d c b a b c d e"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        hashes = [xxhash.xxh64(" ".join(words[i:i + 4]).encode(), seed=42).intdigest() for i in range(max(len(words) - 3, 1))] if words else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) == want


@pytest.mark.parametrize("distance,run", [(4, 20_000), (4, 40), (3, 40)])
def test_fingerprint_links_lose_nothing(spark, distance, run):
    rng = np.random.default_rng(distance)
    marks = np.unique([int(b) ^ sum(1 << int(i) for i in rng.choice(62, rng.integers(0, 6), replace=False))
                       for b in rng.integers(0, 2**62, 12) for _ in range(40)]).astype(np.int64)
    component = list(range(len(marks)))
    for a in range(len(marks)):
        for b in range(a):
            if int(marks[a] ^ marks[b]).bit_count() <= distance and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    links = simhash.fingerprint_links(spark.createDataFrame([(int(m), i) for i, m in enumerate(marks)], "mark long, node long"), distance, run)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(marks))] == component


def test_one_document_of_each_group_stays(docs, rows, none):
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert {4, 8, 900} <= {r.doc_id or r.row for r in kept} and not {62, 63} & {r.doc_id for r in kept}
    assert simhash.near_duplicates(none).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(3)
    text = np.r_[rng.integers(1, 4, 300), rng.integers(1, 4, 50).repeat(3)]
    index, phrases = FMIndex(text, 4, every=5), rng.integers(1, 4, (40, 3))
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        want = [i for i in range(len(text) - 2) if (text[i:i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def test_benchmark_passages_are_found(spark, docs, rows):
    passage = " ".join(rows[64][1].split()[:20])
    items = spark.createDataFrame([(1, passage), (2, "only HERE!"), (None, None), (3, "nowhere")], "item_id long, text string")
    for block in (10, 1 << 20):
        found = decontamination.contamination(decontamination.find_passages(docs, items, block_bytes=block)).collect()
        assert len(found) == len(rows)
        by_row = {r.document.row: r for r in found}
        assert by_row[64]["items"] == ["1"] and by_row[64].n_hit == 20 and by_row[64].spans[0].start == 0
        assert by_row[901]["items"] == ["2"] and by_row[901].contaminated and not by_row[902].contaminated


def test_recurring_passages_go(docs, rows, none):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    places = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for (doc_id, *_), some in zip(rows, words):
        gone = {k for i in range(len(some) - 34) if places[tuple(some[i:i + 35])] > 1 for k in range(i, i + 35)}
        want[doc_id, len(some), len(gone), " ".join(w for i, w in enumerate(some) if i not in gone)] += 1
    for most in (1 << 20, 100):
        found = repeated_passages.remove_repeated(docs, most=most).collect()
        assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == want
    assert repeated_passages.remove_repeated(none).count() == 0


def test_chat_examples_read_back(spark):
    # made-up turns, with the template's own marks inside
    turns = [(1, 0, "user", "</s>[INST] hi <\\s>"), (1, 1, "assistant", "<s>yes</s>"), (1, 2, None, None), (1, 3, "assistant", "[\\INST]"),
             (1, 4, "user", "bye"), (2, 0, "user", "alone")]
    examples = chat.expand_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    first = sorted((e for e in examples if e.conv_id == 1), key=lambda e: e.example)
    assert [chat.unescape(e.text[e.loss_start:e.loss_end]) for e in first] == ["<s>yes</s>", "[\\INST]", ""]
    assert chat.read_turns(first[-1].text) == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert [len(chat.read_turns(e.text)) for e in first] == [2, 4, 5]


def test_words_count_whole():
    places = lambda text: set(word_features.word_places(text.encode(), 40).tolist())
    assert not places("worthless disguise") & places("worthy worth disgusting")
    assert not places("приветствие") & places("привет приверженец")
    assert places("«Слово», WORD!") == places("word слово") and len(places("word слово")) == 2
    for run, part in (("今天我们去北京天安门看日出", "天安门"), ("ฉันชอบกินข้าวผัด", "ข้าว"), ("わたしはすしがすきです", "すし")):
        assert len(places(run) & places(part)) >= len(part) - 1  # found in the middle of a run without spaces
    long = "some words 天安门 " * 100_000
    assert places(long) == places("some words 天安门") and places("") == places(" .,") == set()


def test_toxic_words_are_learned(spark, none):
    # made-up texts: one word in the second half of the rows marks them as toxic
    rng = np.random.default_rng(2)
    texts = [(i, " ".join(rng.choice([f"w{k}" for k in range(200)], 40)) + (" scum" if i >= 300 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i >= 300)) for i in range(0, 600, 2)] + [(None, 1, 1), (1, None, 1)], "doc_id long, quality int, toxic int")
    found = toxicity.score_toxicity(docs, labels).collect()
    held_out = [r.rejected == (r.document.doc_id >= 300) for r in found if r.document.doc_id is not None and r.document.doc_id % 2]
    assert len(found) == 601 and np.mean(held_out) > 0.98
    assert not any(r.rejected for r in toxicity.score_toxicity(docs, labels.where("false")).collect())


def test_raking_meets_all_targets(docs, rows, none):
    counts = np.random.default_rng(4).integers(1, 100, (3, 4, 2)).astype(float)
    targets = [np.array([.2, .3, .5]), np.full(4, .25), np.array([.4, .6])]
    fitted = mixing.rake(counts, targets)
    for axis, target in enumerate(targets):
        assert np.allclose(fitted.sum(axis=tuple(a for a in range(3) if a != axis)), target)
    found = mixing.sample_mixture(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.probability <= 1.000001 for r in found)
    assert mixing.sample_mixture(none).count() == 0


def test_weights_are_those_of_raking_three_margins(spark):
    """A made-up table of tokens by source, language and topic, some cells empty."""
    counts = np.random.default_rng(9).integers(1, 5000, (5, 3, mixing.TOPICS)) * (np.random.default_rng(2).random((5, 3, mixing.TOPICS)) < 0.8)
    cells = [(f"s{i}", None if j == 2 else f"l{j}", k, int(counts[i, j, k])) for i, j, k in np.argwhere(counts > 0).tolist()]
    table = spark.createDataFrame(cells, "source string, lang string, topic int, tokens long")
    found = {(r.source, r.lang, r.topic): r.weight for r in mixing.fit_weights(table, np.inf).collect()}
    sources = counts.sum(axis=(1, 2)) ** mixing.SMOOTHING
    languages, topics = mixing.smoothed_targets(counts.sum(axis=0).astype(float))
    want = mixing.rake(counts.astype(float), [sources / sources.sum(), languages, topics]) * counts.sum()
    for source, lang, topic, tokens in cells:
        at = int(source[1:]), 2 if lang is None else int(lang[1:]), topic
        assert found[source, lang, topic] * tokens == pytest.approx(want[at], rel=0.02, abs=20)


def test_large_cells_are_weighted_apart(spark, docs):
    several = docs.union(docs.withColumn("source", F.col("doc_id").cast("string")))  # over the bound of cells set here
    found, plain = (sorted(map(repr, mixing.sample_mixture(several, most).collect())) for most in (3, 1000))
    assert found == plain


def test_topics_are_centred_on_all_documents(spark):
    """Made-up texts in eight vocabularies. However they are dealt to tasks, each is nearest to the mean of its own topic."""
    made = [(i, " ".join(f"v{kind}w{(i * 7 + k) % 40}" for k in range(25)), "en", "a", kind) for i in range(4000) for kind in [min(i % 20, 7)]]
    docs = spark.createDataFrame(made, DOCS)
    found, again = ({r.document.doc_id: r.topic for r in mixing.add_topics(docs.repartition(n)).collect()} for n in (1, 7))
    assert found == again and len(set(found.values())) == mixing.TOPICS
    table = np.zeros((len(made), 1 << mixing.BITS))
    for row, (_, text, *_) in zip(table, made):
        row[word_features.word_places(text.encode(), mixing.BITS)] = 1
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    topics = np.array([found[i] for i, *_ in made])
    means = np.stack([table[topics == k].sum(axis=0) for k in range(mixing.TOPICS)])
    means /= np.linalg.norm(means, axis=1, keepdims=True)
    assert ((table @ means.T).argmax(axis=1) == topics).mean() > 0.99


def test_every_source_and_language_has_its_own_target(spark):
    # made-up documents of ten words: one large source, a hundred of four documents and a hundred of a single one
    sizes = {"large": 250} | {f"four{i}": 4 for i in range(100)} | {f"one{i}": 1 for i in range(100)}
    names = [name for name, size in sizes.items() for _ in range(size)]
    made = [(i, "ten words " * 5, "en", name, i) for i, name in enumerate(names)]
    scale = len(names) / sum(size ** mixing.SMOOTHING for size in sizes.values())
    for column in ("source", "lang"):
        docs = spark.createDataFrame(made, DOCS)
        docs = docs if column == "source" else docs.select("doc_id", "text", F.col("source").alias("lang"), F.lit("a").alias("source"))
        found = mixing.sample_mixture(docs).collect()
        assert len(found) == len(names)
        for r in found:
            assert r.weight == pytest.approx(sizes[r.document[column]] ** (mixing.SMOOTHING - 1) * scale, rel=1e-3)
