"""Ranked search against scores worked out document by document, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tabulon.llm import lexical_search
from tabulon.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score long", "item_id string, text string, rank int"


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, best):
    counted = [(doc_id, terms(text)) for doc_id, text, _ in docs]
    sizes = [sum(found.values()) for _, found in counted]
    n, total = sum(size > 0 for size in sizes), sum(sizes)
    df = Counter(term for _, found in counted for term in found)
    for name, text in {(name, text) for name, text, _ in items}:
        scores = []
        for (doc_id, found), size in zip(counted, sizes):
            m = 100 - 25 + 25 * size * n // max(total, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (10 ** 9 * found[term] // (1000 * found[term] + 12 * m))
                        for term, times in terms(text).items() if term in found)
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        yield from ((name, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Über", "naïve", "x-y", "10%", "İ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(0, 120))), 0) for i in range(3000)]
    docs += [(5000 + i, docs[7][1].upper(), 0) for i in range(40)]  # ties
    docs += [(None, docs[7][1], 0), (6000, None, 0), (6001, "", 0), (6002, " .,\n", 0), (6003, "w1 " * 50_000, 0), (7, docs[7][1], 0)]
    items = [(f"q{i}", " ".join(draw.choices(words, k=draw.randint(1, 40))), 0) for i in range(30)]
    items += [("copy", docs[7][1], 0), ("copy", docs[7][1], 0), ("null", None, 0), ("none", "never seen", 0), ("one", "w399", 0), ("twice", "w5 w5 W9", 0), (None, "w3", 0)]
    return docs, items


@pytest.mark.parametrize("best, block_bytes, postings", [(20, 8 << 20, 1 << 21), (3, 200, 2000), (5000, 8 << 20, 30_000)])
def test_ranks_match_brute_force(spark, rows, best, block_bytes, postings):
    docs, items = rows
    items = items if block_bytes > 200 else items[-12:]  # each block is a pass over the documents
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), best, block_bytes=block_bytes,
                           shard_postings=postings)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, ranked(docs, items, best)))


def test_accumulators_stop_and_scores_stay_exact():
    draw = np.random.default_rng(6)
    for _ in range(300):
        docs = int(draw.integers(1, 200))
        postings = {}
        for term in range(12):
            places = np.flatnonzero(draw.random(docs) < draw.choice([0.02, 0.3, 0.9]))
            if len(places):
                postings[term] = places, draw.integers(0, 2 if term % 2 else 1000, len(places))
        query = [(term, int(draw.integers(1, 4))) for term in sorted(range(13), key=lambda t: len(postings.get(t, ([],))[0]))]
        scores = np.zeros(docs, np.int64)
        for term, times in query:
            if term in postings:
                scores[postings[term][0]] += postings[term][1] * times
        want = sorted((-s, i) for i, s in enumerate(scores.tolist()) if s)[:5]
        places, found = lexical_search.best_documents(query, postings, docs, 5)
        assert [(-s, i) for s, i in zip(found.tolist(), places.tolist())] == want


def test_empty_tables(spark, rows):
    docs, items = (spark.createDataFrame(r[:20], schema) for r, schema in zip(rows, (DOCS, ITEMS)))
    assert rank_documents(docs.limit(0), items).collect() == rank_documents(docs, items.limit(0)).collect() == []
