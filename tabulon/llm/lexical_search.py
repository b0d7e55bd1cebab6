"""Rank documents for text queries, term at a time with a limited number of accumulators.

Tasks turn the documents they read into inverted indexes of about SHARD_POSTINGS postings, which hold only terms that a query
has. The indexes are stored, one row each, so that document frequencies can be summed before any score is known. Then every
index is searched by itself. A query's terms are taken rarest first, and each document with one of them gets an accumulator
for its partial score. Once all remaining terms together can't lift a new document to the score that the k-th best has
already, no accumulators are added; the remaining terms only update those that exist, so that scores stay exact. The best k
of each index are merged in two steps.

Queries are taken in blocks of at most BLOCK_BYTES of text; every block is a pass of its own over the documents.
"""

from __future__ import annotations

from collections import Counter
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.decontamination import words
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table

BEST, BLOCK_BYTES = 20, 8 << 20
#: Postings and documents of an index, at most one document more.
SHARD_POSTINGS, SHARD_DOCS = 1 << 21, 1 << 16
#: Groups of indexes whose best documents are merged first.
GROUPS = 64

_NO_ID = -1 << 63
_INDEX = "docs long, terms_all long, ids binary, lengths binary, terms array<int>, df array<int>, posted binary, tf binary"
_SHARD = pa.schema([("docs", pa.int64()), ("terms_all", pa.int64()), ("ids", pa.binary()), ("lengths", pa.binary()), ("terms", pa.list_(pa.int32())),
                    ("df", pa.list_(pa.int32())), ("posted", pa.binary()), ("tf", pa.binary())])


def _shard(ids: list[int], lengths: list[int], numbers: list[np.ndarray]) -> pa.RecordBatch:
    """An inverted index: postings by term, then by document, with the ids and term counts of the documents."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")  # so that of equal scores the lower place wins
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    terms = np.concatenate(numbers)
    keys, tf = np.unique(terms * len(ids) + np.repeat(place, [len(n) for n in numbers]), return_counts=True)
    found, df = np.unique(keys // len(ids), return_counts=True)
    row = (int(np.count_nonzero(lengths)), sum(lengths), np.array(ids, np.int64)[order].tobytes(), np.array(lengths, np.int64)[order].tobytes(),
           found, df, (keys % len(ids)).astype(np.int32).tobytes(), tf.astype(np.int32).tobytes())
    return pa.RecordBatch.from_arrays([pa.array([value], f.type) for value, f in zip(row, _SHARD)], schema=_SHARD)


def _index(batches, vocabulary, most):
    number, ids, lengths, numbers, size = vocabulary.get, [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary())):
            terms = words(text.as_py())
            known = np.fromiter(map(number, terms, repeat(-1)), np.int64, len(terms))
            known = known[known >= 0]
            ids.append(doc)
            lengths.append(len(terms))
            numbers.append(known)
            size += len(known)
            if size >= most or len(ids) >= SHARD_DOCS:
                yield _shard(ids, lengths, numbers)
                ids, lengths, numbers, size = [], [], [], 0
    if ids:
        yield _shard(ids, lengths, numbers)


def best_documents(query: list[tuple[int, int]], postings: dict[int, tuple[np.ndarray, np.ndarray]], docs: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the ``best`` highest scores above 0, equal ones by place.

    ``query`` lists (term, repeats), rarest first. ``postings`` has a term's places, ascending, and what it adds to a score there.
    """
    terms = [(*postings[term], times) for term, times in query if term in postings]
    left = np.cumsum([int(added.max()) * times for _, added, times in terms][::-1])[::-1].tolist()  # what these terms can add at most
    scores, held = np.zeros(docs, np.int64), None
    for (places, added, times), rest in zip(terms, left):
        if held is None and np.count_nonzero(scores > rest) >= best:  # the k-th best is out of reach for new documents
            held = np.flatnonzero(scores)
        if held is None:
            scores[places] += added * times
        elif len(held) < len(places) // 8:
            at = np.minimum(np.searchsorted(places, held), len(places) - 1)
            hit = places[at] == held
            scores[held[hit]] += added[at[hit]] * times
        else:
            hit = scores[places] > 0
            scores[places[hit]] += added[hit] * times
    found = np.flatnonzero(scores) if held is None else held
    if len(found) > best:
        found = found[scores[found] >= np.partition(scores[found], -best)[-best]]
    found = found[np.lexsort((found, -scores[found]))][:best]
    return found, scores[found]


def _search(batches, queries, weights, docs_all, terms_all, best):
    schema = pa.schema([("query", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths"))
            places, tf = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("posted", "tf"))
            damping = 12 * (100 - 25 + 25 * lengths * docs_all // max(terms_all, 1))
            shares = 1_000_000_000 * tf // (1000 * tf + damping[places])
            ends = np.cumsum(row["df"]).tolist()
            postings = {term: (places[a:b], weights[term] * shares[a:b]) for term, a, b in zip(row["terms"], [0, *ends], ends)}
            made = [(number, *best_documents(query, postings, len(ids), best)) for number, query in queries]
            columns = [np.repeat([n for n, _, _ in made], [len(p) for _, p, _ in made]), *(np.concatenate([m[i] for m in made]) for i in (1, 2))]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0].astype(np.int64)), pa.array(ids[columns[1]]), pa.array(columns[2])], schema=schema)


def _top(rows: DataFrame, keys: list[str], best: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search_block(rows: DataFrame, block: list[tuple[str, str]], best: int, most: int) -> DataFrame:
    """(query number, rank, id, score) for the queries of a block."""
    spark, vocabulary = rows.sparkSession, {}
    queries = [Counter(vocabulary.setdefault(w, len(vocabulary)) for w in words(text.encode())) for _, text in block]
    index = cut_lineage(spark, rows.mapInArrow(partial(_index, vocabulary=vocabulary, most=most), _INDEX), "search-index")
    docs_all, terms_all = (int(x or 0) for x in index.agg(F.sum("docs"), F.sum("terms_all")).first())
    frequency = np.zeros(len(vocabulary), np.int64)  # a number for each term of the block
    for term, df in index.select(F.explode(F.arrays_zip("terms", "df")).alias("t")).groupBy("t.terms").agg(F.sum("t.df")).collect():
        frequency[term] = df
    weights = np.floor(1000 * np.log((2 * docs_all + 2) / (2 * frequency + 1))).astype(np.int64)
    ordered = [(number, sorted(query.items(), key=lambda t: (frequency[t[0]], t[0]))) for number, query in enumerate(queries)]
    found = index.mapInArrow(partial(_search, queries=ordered, weights=weights.tolist(), docs_all=docs_all, terms_all=terms_all, best=best),
                             "query long, id long, score long")
    grouped = found.withColumn("group", F.pmod(F.spark_partition_id(), F.lit(GROUPS)))
    return _top(_top(grouped, ["query", "group"], best).drop("rank", "group"), ["query"], best)


def _blocks(queries: DataFrame, limit: int):
    block, size = [], 0
    for row in queries.toLocalIterator():
        if block and size + len(row[1].encode()) > limit:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1].encode())
    if block:
        yield block


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, key: str = "doc_id", text: str = "text", query: str = "item_id",
                   query_text: str = "text", block_bytes: int = BLOCK_BYTES, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """(query, rank int, key, score long): for each query the ``best`` documents with the highest scores above 0.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A rare term weighs more, its repeats add
    less and less, and long documents need more of them. Equal scores are ranked by key, null keys first. Null and blank texts
    have no terms: such documents are never found, such queries find nothing, and neither do queries against an empty table.
    Repeated documents are ranked each. Queries that are equal in name and text are one; those equal in name only are each ranked.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    named = queries.select(F.col(query).alias("name"), F.coalesce(query_text, F.lit("")).alias("text")).distinct()
    found = []
    for block in _blocks(named, block_bytes):
        names = spark.createDataFrame([(number, name) for number, (name, _) in enumerate(block)],
                                      f"query long, name {named.schema['name'].dataType.simpleString()}")
        ranked = _search_block(rows, block, best, shard_postings).join(F.broadcast(names), "query")  # names: bounded by the block
        found.append(cut_lineage(spark, ranked, "ranked"))
    none = spark.createDataFrame([], f"query long, id long, score long, rank int, name {named.schema['name'].dataType.simpleString()}")
    return reduce(DataFrame.unionByName, found or [none]).select(
        F.col("name").alias(query), "rank", F.when(F.col("id") != _NO_ID, F.col("id")).alias(key), "score")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are lexically nearest to each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
